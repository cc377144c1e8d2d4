"""Histograms of value length, key length and expire time.

Each is a grouped count (partial aggregation before the shuffle) sorted by
bin. The "unique" variants deduplicate on a hash-partitioned key first, which
spreads even a hot value or key over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.operators.filters import len_between, pool_key_filter
from cachelens.schema import MAX_RELATIVE_EXPIRE, MAX_VALUE_LEN, PROTOCOL_KEY_LIMIT


def _finish(counts: DataFrame, bin_col: str, limit: int | None) -> DataFrame:
    out = counts.orderBy(bin_col)
    return out.limit(limit) if limit is not None else out


def value_len_dist(log: DataFrame, pool="all", key="all", min_len=0, max_len=MAX_VALUE_LEN,
                   unique: bool = False, limit: int | None = None) -> DataFrame:
    """Rows per value length over rows carrying a value; ``unique`` counts distinct (checksum, len)."""
    rows = log.where((F.col("len") > 0) & len_between(min_len, max_len) & pool_key_filter(pool, key))
    if unique:
        rows = rows.select("value", "len").distinct()
    return _finish(rows.groupBy("len").agg(F.count(F.lit(1)).alias("cnt")), "len", limit)


def key_len_dist(log: DataFrame, pool="all", key="all", min_key_len=0,
                 max_key_len=PROTOCOL_KEY_LIMIT, unique: bool = False,
                 limit: int | None = None) -> DataFrame:
    """Rows (or distinct keys) per key length in characters, within inclusive bounds."""
    rows = log.where(pool_key_filter(pool, key)).select("key")
    if unique:
        rows = rows.distinct()
    rows = rows.select(F.length("key").alias("key_len"))
    rows = rows.where((F.col("key_len") >= min_key_len) & (F.col("key_len") <= max_key_len))
    return _finish(rows.groupBy("key_len").agg(F.count(F.lit(1)).alias("cnt")), "key_len", limit)


def expire_rows(log: DataFrame, pool="all", key="all", min_exp=0, max_exp=MAX_RELATIVE_EXPIRE) -> DataFrame:
    cond = (F.col("expire") > 0) & pool_key_filter(pool, key)
    if min_exp is not None:
        cond = cond & (F.col("expire") >= min_exp)
    if max_exp is not None:
        cond = cond & (F.col("expire") <= max_exp)
    return log.where(cond)


def expire_dist(log: DataFrame, pool="all", key="all", min_exp=0, max_exp=MAX_RELATIVE_EXPIRE,
                limit: int | None = None) -> DataFrame:
    rows = expire_rows(log, pool, key, min_exp, max_exp)
    return _finish(rows.groupBy("expire").agg(F.count(F.lit(1)).alias("cnt")), "expire", limit)


def unique_expire_last(log: DataFrame, pool="all", key="all", min_exp=0,
                       max_exp=MAX_RELATIVE_EXPIRE, limit: int | None = None) -> DataFrame:
    """Keys per last expire time, last in the per-key order (time, command, result, len, value, expire).

    ``max_by`` is a partial aggregate, so a hot key is reduced map-side.
    """
    from cachelens.schema import ORDER_COLUMNS
    rows = expire_rows(log, pool, key, min_exp, max_exp)
    last = rows.groupBy("key").agg(
        F.max_by("expire", F.struct(*ORDER_COLUMNS)).alias("expire"))
    return _finish(last.groupBy("expire").agg(F.count(F.lit(1)).alias("cnt")), "expire", limit)
