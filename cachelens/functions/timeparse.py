"""Parsing of wall-clock window bounds given by the user."""

from __future__ import annotations

from datetime import datetime, timezone

WALL_CLOCK_FORMAT = "%Y/%m/%d %H:%M:%S"


def wall_clock_to_epoch(text: str | None) -> float | None:
    """'yyyy/MM/dd HH:mm:ss' read in UTC as epoch seconds; ``None`` stays ``None``.

    A malformed bound raises ``ValueError`` rather than silently defaulting.
    """
    if text is None:
        return None
    dt = datetime.strptime(text, WALL_CLOCK_FORMAT).replace(tzinfo=timezone.utc)
    return float(int(dt.timestamp()))
