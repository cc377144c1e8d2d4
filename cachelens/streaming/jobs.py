"""Streaming ingestion and continuously maintained aggregates.

Capture lines arrive as a stream (any split into micro-batches); each is
parsed exactly like the batch loader and tagged with pools by a
stream-static join against the (size-checked, broadcast) pool members.
Nothing is dropped for lateness: aggregates keep their groups in the state
store and emit updated groups every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_seconds, has_error, is_get, is_hit, is_update
from cachelens.operators.ingest import STORED_COLUMNS, hour_of
from cachelens.operators.ordered import time_bucket
from cachelens.operators.profiles import bad_minute
from cachelens.operators.segments import SPAN_COLUMNS, link_spans, update_spans
from cachelens.schema import CAPTURE_LINES_SCHEMA, LOG_COLUMNS, ORDER_COLUMNS, STORED_SCHEMA
from cachelens.session import stored
from cachelens.sources.capture import parse_lines
from cachelens.sources.pools import assign_pools, pool_members
from cachelens.streaming.batches import latest_per_key, read_batches, write_batch


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Capture lines from a Parquet folder (or a single Parquet file), read as a stream.

    A file stream watches folders; a single file is watched through its
    folder with a file-name filter.
    """
    from cachelens.operators.incremental import _fs
    reader = spark.readStream.schema(CAPTURE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def typed_stream(lines: DataFrame, pools: DataFrame) -> DataFrame:
    """The typed log of a line stream, with file_id and line_no."""
    parsed = parse_lines(lines).where(F.col("reason") == "ok")
    return assign_pools(parsed, pool_members(pools)).select(*STORED_COLUMNS)


def _run(writer, checkpoint: str, timeout_s: float | None):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"the input was not drained within {timeout_s} s; a restart goes on from {checkpoint}")
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


# ---------------------------------------------------------------- ingestion

def ingest_stream(lines: DataFrame, pools: DataFrame, out_dir: str, checkpoint: str,
                  timeout_s: float | None = None):
    """Append the typed log to a Parquet table (partitioned by hour) until the input is drained.

    The file sink records committed files in its own log, so a restart from
    ``checkpoint`` neither duplicates nor loses lines.
    """
    typed = typed_stream(lines, pools).withColumn("hour", hour_of())
    writer = typed.writeStream.format("parquet").partitionBy("hour").option("path", out_dir)
    return _run(writer, checkpoint, timeout_s)


def read_stream_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(out_dir).select(*LOG_COLUMNS)


# ---------------------------------------------------------- minute counters

MINUTE_KEYS = ["poolName", "minute"]
MINUTE_VALUES = ["requests", "gets", "hits", "updates", "errors"]


def minute_counts(typed: DataFrame) -> DataFrame:
    return typed.groupBy("poolName", floor_seconds(F.col("time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_get()).alias("gets"),
        F.count_if(is_get() & is_hit()).alias("hits"), F.count_if(is_update()).alias("updates"),
        F.count_if(has_error()).alias("errors"))


def minute_stats_stream(lines: DataFrame, pools: DataFrame, out_dir: str, checkpoint: str,
                        timeout_s: float | None = None):
    """Maintain per-(pool, minute) counters; every batch writes the groups it changed."""
    counts = minute_counts(typed_stream(lines, pools))

    def sink(df, batch_id):
        write_batch(df, out_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(writer, checkpoint, timeout_s)


def read_minute_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_batches(spark, out_dir, "poolName string, minute timestamp, requests bigint, "
                                          "gets bigint, hits bigint, updates bigint, errors bigint")
    return latest_per_key(deltas, MINUTE_KEYS, MINUTE_VALUES)


# ------------------------------------------------------------ error alerts

SERVER_KEYS = ["serverIp", "serverPort", "minute"]
_ALERT_SCHEMA = "serverIp string, serverPort int, minute timestamp, errors bigint, requests bigint"


def error_alert_stream(lines: DataFrame, pools: DataFrame, out_dir: str, checkpoint: str,
                       min_errors: int = 3, min_share: float = 0.2, timeout_s: float | None = None):
    """Per server minute counts in state; alert rows for minutes that are bad after each batch.

    ``out_dir/state`` keeps the changed counts of every batch and
    ``out_dir/alerts`` receives one alert row per bad minute, written by the
    first batch after which it is bad.
    """
    spark = lines.sparkSession
    typed = typed_stream(lines, pools)
    counts = typed.groupBy("serverIp", "serverPort", floor_seconds(F.col("time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(has_error()).alias("errors"))

    def sink(df, batch_id):
        df = df.persist()
        try:
            write_batch(df, f"{out_dir}/state", batch_id)
            bad = df.where(bad_minute(F.col("errors"), F.col("requests"), min_errors, min_share))
            told = read_batches(spark, f"{out_dir}/alerts", _ALERT_SCHEMA, upto=batch_id - 1).select(*SERVER_KEYS)
            same = [bad[c].eqNullSafe(told[c]) for c in SERVER_KEYS]
            write_batch(bad.join(told, same, "left_anti").select(*SERVER_KEYS, "errors", "requests"), f"{out_dir}/alerts", batch_id)
        finally:
            df.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(writer, checkpoint, timeout_s)


def sent_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert rows as they were sent: one for each minute that was bad after some batch."""
    return read_batches(spark, f"{out_dir}/alerts", _ALERT_SCHEMA)


def read_error_alerts(spark: SparkSession, out_dir: str, min_errors: int = 3,
                      min_share: float = 0.2) -> DataFrame:
    """Minutes that are bad in their final counts."""
    deltas = read_batches(spark, f"{out_dir}/state", "serverIp string, serverPort int, minute timestamp, "
                                                     "requests bigint, errors bigint")
    final = latest_per_key(deltas, SERVER_KEYS, ["errors", "requests"])
    return final.where(bad_minute(F.col("errors"), F.col("requests"), min_errors, min_share))


# --------------------------------------------------------- update segments

_HISTORY_SCHEMA = ("key string, time double, command string, result string, len int, value bigint, "
                   "expire bigint, poolName string, b bigint, hour bigint")
_SPAN_SCHEMA = ("key string, b bigint, s bigint, ut double, u boolean, gets bigint, lg double, nu double, nuu boolean")


def segment_stream(lines: DataFrame, pools: DataFrame, out_dir: str, checkpoint: str,
                   bucket_seconds: float = 1.0, timeout_s: float | None = None):
    """Maintain update segments per key across batches, however late rows arrive.

    The keyed state is the history of gets and updates (``out_dir/history``, by hour) and
    the stretches between updates in each key's time buckets (``out_dir/spans``). A stretch
    depends on the rows of its bucket only, so a batch computes anew just the
    buckets that it brings rows for, from the hours that hold them. Even a key that every
    batch touches costs no more than its recent buckets. :func:`read_segments` links the buckets.
    """
    bucket = time_bucket(bucket_seconds)
    typed = typed_stream(lines, pools).where(is_get() | is_update()).select(
        "key", *ORDER_COLUMNS, "poolName", bucket.alias("b"), F.floor(bucket * bucket_seconds / 3600.0).alias("hour"))
    spark = lines.sparkSession

    def sink(df, batch_id):
        new = write_batch(df, f"{out_dir}/history", batch_id, partition_by="hour")
        hours = [r.hour for r in new.select("hour").distinct().collect()]
        earlier = read_batches(spark, f"{out_dir}/history", _HISTORY_SCHEMA, upto=batch_id - 1).where(F.col("hour").isin(hours))
        earlier = earlier.join(new.select("key", "b").distinct(), ["key", "b"], "left_semi")
        rows = new.unionByName(earlier.select(*new.columns))
        write_batch(update_spans(rows, bucket_seconds), f"{out_dir}/spans", batch_id)

    writer = typed.writeStream.outputMode("append").foreachBatch(sink)
    return _run(writer, checkpoint, timeout_s)


def read_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The segments after all batches: the latest spans of every bucket, linked along each key."""
    spans = read_batches(spark, f"{out_dir}/spans", _SPAN_SCHEMA)
    latest = F.max("batch_id").over(Window.partitionBy("key", "b"))
    spans = spans.withColumn("latest", latest).where("batch_id = latest").select(*SPAN_COLUMNS)
    return link_spans(stored(spans, "segment_spans"))
