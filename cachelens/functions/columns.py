"""Column expressions: token parsing, binning, string filters, command classes.

Everything here returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cachelens.schema import UPDATE_PREFIXES

_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# 2**52: above this magnitude every double is already a whole number.
_EXACT_WHOLE = float(2 ** 52)


def int_token(tok: Column, kind: str = "bigint") -> Column:
    """Parse an integer token: optional sign and digits within range, else 0."""
    return F.coalesce(
        F.when(tok.rlike(_INT_PATTERN), tok.try_cast(kind)), F.lit(0).cast(kind)
    )


def _floor_double(x: Column) -> Column:
    # floor() of a double gives BIGINT in Spark; keep the double domain so very
    # large magnitudes are not clamped.
    return F.when(F.abs(x) < F.lit(_EXACT_WHOLE), F.floor(x).cast("double")).otherwise(x)


def floor_at(x: Column, precision: int = 1) -> Column:
    """floor(x * 10^p) / 10^p in double arithmetic (floor toward minus infinity)."""
    scale = float(10 ** precision)
    return _floor_double(x * F.lit(scale)) / F.lit(scale)


def ceil_at(x: Column, precision: int = 4) -> Column:
    """ceil(x * 10^p) / 10^p; used to round hit rates up."""
    scale = float(10 ** precision)
    y = x * F.lit(scale)
    return F.when(F.abs(y) < F.lit(_EXACT_WHOLE), F.ceil(y).cast("double")).otherwise(y) / F.lit(scale)


def round_at(x: Column, precision: int = 1) -> Column:
    """Half-up rounding at p decimals: floor(x * 10^p + 0.5) / 10^p."""
    scale = float(10 ** precision)
    return _floor_double(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def str_match(col: Column, pattern: str | None) -> Column:
    """String filter rule of the tool.

    ``''``, ``'all'`` or ``None`` keep everything; ``/re/`` (length >= 2) is a
    regular expression the whole value must match; anything else is a
    case-sensitive substring test.
    """
    if pattern is None or pattern == "" or pattern == "all":
        return F.lit(True)
    if len(pattern) >= 2 and pattern.startswith("/") and pattern.endswith("/"):
        body = pattern[1:-1]
        return col.rlike(r"\A(?:" + body + r")\z")
    return F.instr(col, F.lit(pattern)) > 0


def _starts_any(col: Column, prefixes) -> Column:
    cond = None
    for p in prefixes:
        c = col.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def is_get(command: Column | None = None) -> Column:
    """Get or gets, any original case (command is stored lower case)."""
    return (command if command is not None else F.col("command")).startswith("get")


def is_set(command: Column | None = None) -> Column:
    return (command if command is not None else F.col("command")).startswith("set")


def is_delete(command: Column | None = None) -> Column:
    return (command if command is not None else F.col("command")).startswith("delete")


def is_update(command: Column | None = None) -> Column:
    """set, add, incr, decr, cas or replace; append, prepend and touch are not."""
    return _starts_any(command if command is not None else F.col("command"), UPDATE_PREFIXES)


def is_hit(result: Column | None = None) -> Column:
    """A get hit: the result starts with VALUE."""
    return (result if result is not None else F.col("result")).startswith("VALUE")


def has_error(result: Column | None = None) -> Column:
    """Any result that reports an error, e.g. SERVER_ERROR."""
    return F.instr(result if result is not None else F.col("result"), F.lit("ERROR")) > 0


def epoch_to_timestamp(seconds: Column) -> Column:
    """Whole or fractional epoch seconds as a TIMESTAMP (microsecond precision)."""
    return F.timestamp_micros(_floor_double(seconds * F.lit(1e6)).cast("bigint"))


def floor_seconds(time: Column, width: int) -> Column:
    """Start of the ``width``-second bucket holding ``time``, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(time / F.lit(float(width))) * F.lit(width))
