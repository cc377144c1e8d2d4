"""Results over time: rows of chosen commands and results per tenth-second bin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_at, str_match
from cachelens.operators.filters import time_between


def result_timeline(log: DataFrame, start: float, end: float, pool="all", key="all",
                    command="all", result="ERROR", precision: int = 1) -> DataFrame:
    """Rows passing the four string filters with start <= time <= end, per time bin.

    ``offset`` is the bin measured from ``start``.
    """
    rows = log.where(
        str_match(F.col("poolName"), pool) & str_match(F.col("key"), key)
        & str_match(F.col("command"), command) & str_match(F.col("result"), result)
        & time_between(start, end))
    bins = rows.groupBy(floor_at(F.col("time"), precision).alias("bin")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return (bins.select(floor_at(F.col("bin") - F.lit(float(start)), precision).alias("offset"), "cnt")
            .orderBy("offset"))
