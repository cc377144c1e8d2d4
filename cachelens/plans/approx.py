"""Approximate sizing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators import sketches, unique_counts
from cachelens.operators.segments import first_get_delays
from cachelens.session import new_output_dir
from cachelens.sources.tables import access_log


def approx_distinct_keys_by_pool_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per pool and hour (within 5%, exact below 100)."""
    return sketches.distinct_keys_by_pool_hour(access_log(spark, root))


def approx_value_len_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value length per pool."""
    return sketches.value_len_quantiles(access_log(spark, root))


def approx_first_get_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the delay from an update to its first get, per pool."""
    return sketches.delay_quantiles(first_get_delays(access_log(spark, root)))


def approx_top_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding more than about 0.1% of all accesses, with their counts."""
    return sketches.heavy_hitters(access_log(spark, root))


def unique_counts_any_range(spark: SparkSession, root: str, hours: tuple[int, ...] = unique_counts.HOURS) -> DataFrame:
    """Per pool, distinct keys and values of the last 1, 6, 24 and 48 hours before each hour, from a stored summary."""
    table = new_output_dir(spark, "unique_counts")
    unique_counts.add_lines(access_log(spark, root), table)
    return unique_counts.counts_by_range(spark.read.parquet(table), hours)
