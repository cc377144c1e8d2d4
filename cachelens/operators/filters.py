"""Row selections of the access log: string filters, length bounds, command classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import (
    is_delete, is_get, is_set, is_update, str_match,
)
from cachelens.functions.timeparse import wall_clock_to_epoch
from cachelens.schema import MAX_VALUE_LEN


def len_between(min_len: int | None = 0, max_len: int | None = MAX_VALUE_LEN) -> Column:
    cond = F.lit(True)
    if min_len is not None:
        cond = cond & (F.col("len") >= F.lit(min_len))
    if max_len is not None:
        cond = cond & (F.col("len") <= F.lit(max_len))
    return cond


def pool_key_filter(pool: str | None = "all", key: str | None = "all") -> Column:
    return str_match(F.col("poolName"), pool) & str_match(F.col("key"), key)


def combined_filter(pool="all", key="all", min_len=0, max_len=MAX_VALUE_LEN) -> Column:
    """Pool and key filters and inclusive value-length bounds."""
    return pool_key_filter(pool, key) & len_between(min_len, max_len)


def filter_key(log: DataFrame, key: str) -> DataFrame:
    return log.where(str_match(F.col("key"), key))


def filter_pool(log: DataFrame, pool: str) -> DataFrame:
    return log.where(str_match(F.col("poolName"), pool))


def filter_len(log: DataFrame, min_len: int = 0, max_len: int = MAX_VALUE_LEN) -> DataFrame:
    return log.where(len_between(min_len, max_len))


def time_window(log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with start <= time <= end; bounds are 'yyyy/MM/dd HH:mm:ss' in UTC or None."""
    lo, hi = wall_clock_to_epoch(start), wall_clock_to_epoch(end)
    return log.where(time_between(lo, hi))


def time_between(lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("time") >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (F.col("time") <= F.lit(float(hi)))
    return cond


_CLASSES = {
    "gets": is_get,
    "sets": is_set,
    "updates": is_update,
    "deletes": is_delete,
    "expire": lambda: F.col("expire") > 0,
    "with_value": lambda: F.col("len") > 0,
}


def select_rows(log: DataFrame, what: str, pool="all", key="all", min_len=0,
                max_len=MAX_VALUE_LEN) -> DataFrame:
    """Rows of one class (gets, sets, updates, deletes, expire, with_value) passing the filters."""
    return log.where(_CLASSES[what]() & combined_filter(pool, key, min_len, max_len))
