"""Results-over-time jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators.timeline import result_timeline as timeline
from cachelens.plans.log_sql import with_log
from cachelens.sources.tables import access_log

# The 48 hours of the capture span, in epoch seconds.
SPAN_START = 1778457600
SPAN_END = 1778630400


def error_timeline(spark: SparkSession, root: str, start: float = SPAN_START,
                   end: float = SPAN_END) -> DataFrame:
    """Error results per tenth-second bin from ``start``."""
    return timeline(access_log(spark, root, hours_of=(start, end)), start, end)


def result_timeline(spark: SparkSession, root: str, start: float = SPAN_START, end: float = SPAN_END,
                    command: str = "get", result: str = "END") -> DataFrame:
    """Rows of one command with one result (default: get misses) per tenth-second bin."""
    return timeline(access_log(spark, root, hours_of=(start, end)), start, end, command=command, result=result)


def _timeline_sql(where: str) -> str:
    return with_log(
        f"SELECT floor((b - {SPAN_START}) * 10) / 10e0 AS \"offset\", cnt FROM ("
        f"SELECT floor(time * 10) / 10e0 AS b, count(*)::BIGINT AS cnt FROM cache_log "
        f"WHERE {where} AND time BETWEEN {SPAN_START} AND {SPAN_END} GROUP BY 1) ORDER BY 1")


ERROR_TIMELINE_SQL = _timeline_sql("contains(result, 'ERROR')")
RESULT_TIMELINE_SQL = _timeline_sql("contains(command, 'get') AND contains(result, 'END')")
