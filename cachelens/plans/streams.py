"""Streaming and incremental jobs; each drains its input and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.operators.incremental import IncrementalLog
from cachelens.session import new_output_dir
from cachelens.sources.tables import capture_files, capture_lines, pool_file, table_path
from cachelens.plans.log_sql import HAS_ERROR, IS_GET, IS_HIT, IS_UPDATE, LOG_SELECT, with_log
from cachelens.streaming import jobs


def ingest_capture_incremental(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Load closed, arrived capture files into the typed log in runs, each file exactly once.

    A first run loads the files that had arrived by the earliest arrival of a
    closed file; a second run loads the rest up to ``as_of``.
    """
    state = IncrementalLog(spark, new_output_dir(spark, "ingest_capture_incremental"))
    lines, files, pools = capture_lines(spark, root), capture_files(spark, root), pool_file(spark, root)
    arrived = F.lit(True) if as_of is None else F.col("arrived_at") <= F.lit(as_of)
    first = files.where(F.col("closed_at").isNotNull() & arrived).agg(F.min("arrived_at")).first()[0]
    if first is not None:
        state.load(lines, files, pools, as_of=first)
    state.load(lines, files, pools, as_of=as_of)
    return state.table()


def ingest_capture_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream capture lines into the typed log table and read the table back."""
    out = new_output_dir(spark, "ingest_capture_stream")
    jobs.ingest_stream(jobs.line_stream(spark, table_path(root, "capture_lines")), pool_file(spark, root),
                       f"{out}/log", f"{out}/checkpoint")
    return jobs.read_stream_log(spark, f"{out}/log")


def stream_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute counters per pool, maintained from the capture stream."""
    out = new_output_dir(spark, "stream_minute_stats")
    jobs.minute_stats_stream(jobs.line_stream(spark, table_path(root, "capture_lines")),
                             pool_file(spark, root), f"{out}/stats", f"{out}/checkpoint")
    return jobs.read_minute_stats(spark, f"{out}/stats")


def stream_error_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Server minutes with a high error share, from the capture stream."""
    out = new_output_dir(spark, "stream_error_alerts")
    jobs.error_alert_stream(jobs.line_stream(spark, table_path(root, "capture_lines")),
                            pool_file(spark, root), f"{out}/alerts", f"{out}/checkpoint")
    return jobs.read_error_alerts(spark, f"{out}/alerts")


def stream_update_segments(spark: SparkSession, root: str) -> DataFrame:
    """Update segments per key, maintained across micro-batches."""
    out = new_output_dir(spark, "stream_update_segments")
    jobs.segment_stream(jobs.line_stream(spark, table_path(root, "capture_lines")),
                        pool_file(spark, root), f"{out}/segments", f"{out}/checkpoint")
    return jobs.read_segments(spark, f"{out}/segments")


INGEST_CAPTURE_INCREMENTAL_SQL = with_log(
    f"SELECT {LOG_SELECT} FROM located_log WHERE file_id IN "
    "(SELECT file_id FROM capture_files WHERE closed_at IS NOT NULL)")
INGEST_CAPTURE_STREAM_SQL = with_log(f"SELECT {LOG_SELECT} FROM cache_log")
STREAM_MINUTE_STATS_SQL = with_log(
    f"""SELECT "poolName", make_timestamp((floor(time / 60) * 60)::BIGINT * 1000000) AS minute,
          count(*)::BIGINT AS requests, count_if({IS_GET})::BIGINT AS gets,
          count_if({IS_GET} AND {IS_HIT})::BIGINT AS hits, count_if({IS_UPDATE})::BIGINT AS updates,
          count_if({HAS_ERROR})::BIGINT AS errors FROM cache_log GROUP BY 1, 2""")
STREAM_ERROR_ALERTS_SQL = with_log(
    f"""SELECT * FROM (SELECT "serverIp", "serverPort", make_timestamp((floor(time / 60) * 60)::BIGINT * 1000000) AS minute,
          count_if({HAS_ERROR})::BIGINT AS errors, count(*)::BIGINT AS requests FROM cache_log GROUP BY 1, 2, 3)
        WHERE errors >= 3 AND errors >= 0.2 * requests""")
