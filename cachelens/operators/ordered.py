"""Running totals along an ordered key without one task per key.

A window ``PARTITION BY key ORDER BY t`` puts every row of a key into one
task, so a key holding a third of the log would run on one core. Here the
rows of a key are cut into buckets of its ordering (time buckets of the
access log, line-number ranges of a file), which keep the order across
buckets:

1. within each (key, bucket) a window gives the running total of the bucket;
2. per (key, bucket) the bucket totals are aggregated (no new shuffle, the
   rows are already partitioned by key and bucket);
3. a window over the bucket totals of a key (one row per bucket, far fewer
   than rows) gives each bucket the total of all earlier buckets;
4. an equi-join on (key, bucket) adds that offset to every row.

A bucket holds one key's rows of one bucket span only, so a hot key spreads
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Seconds of a bucket in orders of one key: most keys have few rows, so that narrow buckets would give nearly as many totals as rows.
KEY_BUCKET = 3600.0


def running_totals(df: DataFrame, keys: list, order: list, bucket: Column,
                   sums: dict | None = None, maxes: dict | None = None,
                   include_current: bool = True, keep_bucket: bool = False) -> DataFrame:
    """Add running sums / maxima per ``keys`` in ``order``.

    ``bucket`` must be nondecreasing in ``order`` within a key. ``sums`` and
    ``maxes`` map new column names to the Column summed or maximised. The
    current row is included unless ``include_current`` is false (then a
    key's first row gets 0 for sums and null for maxima). With ``keep_bucket`` the
    bucket stays as column ``b``; rows are then partitioned by ``keys`` and ``b``.
    """
    sums = sums or {}
    maxes = maxes or {}
    base_cols = [F.col(f"`{c}`") for c in df.columns]
    staged = df.select(
        *base_cols, bucket.alias("_b"),
        *[c.cast("long").alias(f"_fs_{n}") for n, c in sums.items()],
        *[c.alias(f"_fm_{n}") for n, c in maxes.items()],
    )
    w = (Window.partitionBy(*keys, "_b").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1))
    local = staged.select(
        "*",
        *[F.sum(f"_fs_{n}").over(w).alias(f"_ls_{n}") for n in sums],
        *[F.max(f"_fm_{n}").over(w).alias(f"_lm_{n}") for n in maxes],
    )
    totals = local.groupBy(*keys, "_b").agg(
        *[F.sum(f"_fs_{n}").alias(f"_ts_{n}") for n in sums],
        *[F.max(f"_fm_{n}").alias(f"_tm_{n}") for n in maxes],
    )
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_b",
        *[F.coalesce(F.sum(f"_ts_{n}").over(wb), F.lit(0)).alias(f"_os_{n}") for n in sums],
        *[F.max(f"_tm_{n}").over(wb).alias(f"_om_{n}") for n in maxes],
    )
    joined = local.join(offsets, on=[*keys, "_b"])
    return joined.select(
        *base_cols, *[F.col("_b").alias("b")] * keep_bucket,
        *[(F.col(f"_os_{n}") + F.coalesce(F.col(f"_ls_{n}"), F.lit(0))).alias(n) for n in sums],
        *[F.greatest(F.col(f"_om_{n}"), F.col(f"_lm_{n}")).alias(n) for n in maxes],
    )


def time_bucket(width_seconds: float = 1.0, time_col: str = "time") -> Column:
    """Bucket of a row by time, for orders that start with time."""
    return F.floor(F.col(time_col) / F.lit(float(width_seconds)))
