"""Distinct keys and values of any range of hours, from a small table instead of the log.

The table has one row per pool, hour and load: the number of rows and two
HyperLogLog sketches. Sketches of several hours merge into that of their union, so a
key that was seen in many hours counts once. New lines add rows to the table;
old ones are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_seconds

#: Registers per sketch, as a power of two: a standard error of 0.8 %; some hundred values are counted exactly.
REGISTERS = 14
HOURS = (1, 6, 24, 48)


def summary(log: DataFrame) -> DataFrame:
    """(poolName, hour, rows, keys, values) of some lines; values are pairs of checksum and length."""
    # a sketch passes over empty strings, but the empty key counts
    key = F.concat(F.lit(":"), "key")
    value = F.when(F.col("len") > 0, F.concat_ws(":", "value", "len"))
    return log.groupBy("poolName", floor_seconds(F.col("time"), 3600).alias("hour")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg(key, REGISTERS).alias("keys"), F.hll_sketch_agg(value, REGISTERS).alias("values"))


def add_lines(log: DataFrame, table: str) -> None:
    """Add the summary of new lines to the table in folder ``table``; late lines count in their own hour."""
    summary(log).write.mode("append").parquet(table)


def counts_by_range(table: DataFrame, hours: list[int] | tuple[int, ...] = HOURS) -> DataFrame:
    """(poolName, last_hour, hours, rows, keys_est, values_est) for each hour that a pool has rows in and each length of range.

    A range has ``hours`` whole hours and ends with ``last_hour``.
    """
    ranges = F.explode(F.array(*map(F.lit, hours))).alias("hours")
    after = F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("after")
    spread = table.select("*", ranges).select("*", after).withColumn(
        "last_hour", F.timestamp_seconds(F.unix_seconds("hour") + F.col("after") * 3600))
    ends = table.select("poolName", F.col("hour").alias("last_hour")).distinct()
    return spread.join(ends, ["poolName", "last_hour"], "left_semi").groupBy("poolName", "last_hour", "hours").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys_est"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("values_est"))


def counts_between(table: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """(poolName, rows, keys_est, values_est) of the hours from ``first_hour`` to ``last_hour``, both included."""
    return table.where(F.col("hour").between(F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp"))).groupBy("poolName").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys_est"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("values_est"))
