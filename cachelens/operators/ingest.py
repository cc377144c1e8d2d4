"""Writing the typed access log as a table partitioned by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.schema import LOG_COLUMNS, STORED_SCHEMA
from cachelens.sources.capture import parse_lines, spread
from cachelens.sources.pools import assign_pools, pool_members

LOG_VIEW = "cache_log"
REJECT_COLUMNS = ["line_id", "file_id", "line_no", "line", "reason"]
# Files that one task of a log write keeps open.
OPEN_FILES = 100
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Bytes of input for one task of a log write, few enough to sort its parsed rows in memory.
TASK_BYTES = 32 << 20
TASK_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
STORED_COLUMNS = LOG_COLUMNS[:1] + ["file_id", "line_no"] + LOG_COLUMNS[1:]


def hour_of(time_col: str = "time"):
    """Epoch second of the hour holding ``time``: the partition value of the log table."""
    return (F.floor(F.col(time_col) / F.lit(3600.0)) * F.lit(3600)).cast("bigint")


def parse_with_pools(lines: DataFrame, pools: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows with pools and location columns, dropped lines with reason)."""
    parsed = parse_lines(spread(lines))
    typed = assign_pools(parsed.where(F.col("reason") == "ok"), pool_members(pools))
    rejects = parsed.where(F.col("reason") != "ok").select(*REJECT_COLUMNS)
    return typed.select(*STORED_COLUMNS), rejects


def write_log(typed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed rows partitioned by hour."""
    write_partitions(typed.withColumn("hour", hour_of()), path, ["hour"], mode)


def write_partitions(rows: DataFrame, path: str, columns: list, mode: str = "errorifexists") -> None:
    """Write rows partitioned by ``columns``, each task its own ones.

    A task keeps one file open for each partition, so rows are neither moved nor sorted;
    only those beyond its first ``OPEN_FILES`` partitions are sorted. Parsed rows are many
    times larger than the compressed input, so a task reads little of it and sorts without spilling.
    """
    conf = rows.sparkSession.conf
    before = {name: conf.get(name) for name in (OPEN_FILES_SETTING, TASK_BYTES_SETTING)}
    conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    conf.set(TASK_BYTES_SETTING, TASK_BYTES)
    try:
        rows.write.mode(mode).partitionBy(*columns).parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def read_log(spark: SparkSession, path: str, keep_location: bool = False) -> DataFrame:
    df = spark.read.schema(STORED_SCHEMA).parquet(path)
    return df.select(*(STORED_COLUMNS if keep_location else LOG_COLUMNS))


def ingest(spark: SparkSession, lines: DataFrame, pools: DataFrame, out_dir: str,
           view: str = LOG_VIEW) -> DataFrame:
    """Parse, tag and write the log, the dropped lines and the per-file reason counts.

    Layout under ``out_dir``: ``lines/`` (partitioned by whether the line was kept and
    by hour), written in one pass, and ``reasons/``. The log is registered as
    temporary view ``view`` (replacing an older one) and returned.
    """
    kept = F.col("reason") == "ok"
    rows = assign_pools(parse_lines(spread(lines)), pool_members(pools)).select(
        *STORED_COLUMNS, F.when(~kept, F.col("line")).alias("line"), "reason", kept.alias("kept"), F.when(kept, hour_of()).alias("hour"))
    write_partitions(rows, f"{out_dir}/lines", ["kept", "hour"])
    written = spark.read.schema(rows.schema).parquet(f"{out_dir}/lines")
    written.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{out_dir}/reasons")
    out = written.where("kept").select(*LOG_COLUMNS)
    out.createOrReplaceTempView(view)
    return out


def reason_counts(lines: DataFrame) -> DataFrame:
    """Lines per (file_id, reason), reason 'ok' for kept lines."""
    return (parse_lines(spread(lines)).groupBy("file_id", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))
