"""Capture and pool files as raw text, plain or compressed.

Of a large archive, a load can open only the files that have lines of a time
window: a small table keeps the time range of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.operators.filters import time_window
from cachelens.schema import LOG_COLUMNS
from cachelens.sources.capture import kept, parse_lines
from cachelens.sources.tables import typed_log


def _names(paths: str | list[str]) -> list[str]:
    return [p.strip() for p in paths.split(",") if p.strip()] if isinstance(paths, str) else paths


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file, line) of the text files named by a list, or a comma-separated text, of paths and globs.

    Files ending in .gz or .bz2 are read as gzip or bzip2.
    """
    names = _names(paths)
    return spark.read.option("recursiveFileLookup", "true").text(names).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def load_capture_files(spark: SparkSession, paths: str | list[str], pool_path: str, failfast: bool = False) -> DataFrame:
    """The typed access log of capture text files, with the ``file`` of every line.

    ``failfast`` stops the load at a bad time or address; by default such
    lines are dropped or keep an empty port.
    """
    nowhere = F.lit(None).cast("bigint")
    lines = text_lines(spark, paths).select(
        nowhere.alias("line_id"), F.col("file").alias("file_id"), nowhere.alias("line_no"), "line")
    pools = text_lines(spark, pool_path).select(F.monotonically_increasing_id().alias("line_no"), "line")
    log = typed_log(lines, pools, keep_location=True, failfast=failfast)
    return log.select(F.col("file_id").alias("file"), *[c for c in LOG_COLUMNS if c != "line_id"])


_FILES = "file string, path string, length bigint, changed timestamp"
_RANGES = f"{_FILES}, first double, last double"


def add_time_ranges(spark: SparkSession, paths: str | list[str], ranges: str) -> DataFrame:
    """The files of the archive with the times of their first and last usable line, from the table in folder ``ranges``.

    Files that are new or have changed since the last call are read once and
    added to the table; the others are only listed.
    """
    names = _names(paths)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(names).select(
        F.col("_metadata.file_path").alias("file"), "path", "length", F.col("modificationTime").alias("changed"))
    spark.createDataFrame([], _RANGES).write.mode("append").parquet(ranges)
    same = ["file", "path", "length", "changed"]
    new = files.join(spark.read.schema(_RANGES).parquet(ranges), same, "left_anti").collect()
    if new:
        nowhere = F.lit(None).cast("bigint")
        lines = text_lines(spark, [r.path for r in new]).select(
            nowhere.alias("line_id"), F.col("file").alias("file_id"), nowhere.alias("line_no"), "line")
        times = kept(parse_lines(lines)).groupBy(F.col("file_id").alias("file")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
        spark.createDataFrame(new, _FILES).join(times, "file", "left").write.mode("append").parquet(ranges)
    return files.join(spark.read.schema(_RANGES).parquet(ranges), same)


def load_capture_window(spark: SparkSession, paths: str | list[str], pool_path: str, ranges: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """The lines of :func:`load_capture_files` with start <= time <= end ('yyyy/MM/dd HH:mm:ss' in UTC, or None).

    Only files whose time range meets the window are opened, wherever late lines were written.
    """
    met = time_window(add_time_ranges(spark, paths, ranges).withColumn("time", F.col("last")), start).withColumn("time", F.col("first"))
    found = [r.path for r in time_window(met, None, end).select("path").distinct().collect()]
    if not found:
        return load_capture_files(spark, pool_path, pool_path).limit(0)
    return time_window(load_capture_files(spark, found, pool_path), start, end)
