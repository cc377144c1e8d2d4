"""Approximate aggregates for sizing at scale: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_seconds
from cachelens.operators.joins import bounded_broadcast
from cachelens.session import new_output_dir

QUANTILES = [0.5, 0.9, 0.99]


def distinct_keys_by_pool_hour(log: DataFrame, rsd: float = 0.01, exact_below: int = 1000,
                               max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per (pool, hour); small groups are counted exactly.

    Groups whose estimate is below ``exact_below`` (far above the size where
    an estimate could err by one) are recounted exactly from their own rows
    only, so the exact pass touches just the small groups. The estimates (one
    row per group) are stored once under the shared folder, so the sketches
    are built in one pass for both the size check and the result.
    """
    spark = log.sparkSession
    rows = log.select("poolName", floor_seconds(F.col("time"), 3600).alias("hour"), "key")
    path = new_output_dir(spark, "distinct_keys_estimate")
    (rows.groupBy("poolName", "hour").agg(F.approx_count_distinct("key", rsd).alias("est"))
     .write.parquet(path))
    est = spark.read.parquet(path)
    small = bounded_broadcast(est.where(F.col("est") < exact_below).select("poolName", "hour"),
                              max_broadcast_rows)
    exact = (rows.join(small, ["poolName", "hour"], "left_semi").groupBy("poolName", "hour")
             .agg(F.count_distinct("key").alias("exact")))
    return est.join(exact, ["poolName", "hour"], "left").select(
        "poolName", "hour", F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("keys_est"))


def value_len_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("len", QUANTILES, accuracy)
    out = log.where(F.col("len") > 0).groupBy("poolName").agg(q.alias("q"))
    return out.select("poolName", *[F.col("q")[i].cast("int").alias(n)
                                    for i, n in enumerate(["p50", "p90", "p99"])])


def delay_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    out = delays.groupBy("poolName").agg(F.percentile_approx("d", QUANTILES, accuracy).alias("q"))
    return out.select("poolName", *[F.col("q")[i].cast("double").alias(n)
                                    for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(log: DataFrame, share: float = 0.00075) -> DataFrame:
    """Keys with more than ``share`` of all rows, with their row counts.

    Counting is a partial aggregate (map-side combine), so each task ships
    one count per distinct key it saw; the threshold is one scalar.
    """
    per_key = log.groupBy("key").agg(F.count(F.lit(1)).alias("est_rows"))
    n = log.count()
    return per_key.where(F.col("est_rows") > F.lit(share * n))
