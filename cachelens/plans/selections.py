"""Jobs that select rows of the typed log: filters and command classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.functions.timeparse import wall_clock_to_epoch
from cachelens.operators import filters
from cachelens.plans.log_sql import (
    IS_DELETE, IS_GET, IS_SET, IS_UPDATE, LOG_SELECT, with_log,
)
from cachelens.sources.tables import access_log

WINDOW_START = "2026/05/11 06:00:00"
WINDOW_END = "2026/05/11 18:00:00"


def time_window(spark: SparkSession, root: str, start: str | None = WINDOW_START,
                end: str | None = WINDOW_END) -> DataFrame:
    """Rows whose time lies in an inclusive wall-clock window (UTC)."""
    span = (wall_clock_to_epoch(start), wall_clock_to_epoch(end))
    return filters.time_window(access_log(spark, root, hours_of=span), start, end)


TIME_WINDOW_SQL = with_log(
    f"SELECT {LOG_SELECT} FROM cache_log WHERE time BETWEEN 1778479200 AND 1778522400")


def filter_key_substring(spark: SparkSession, root: str, key: str = "cart:") -> DataFrame:
    """Rows whose key contains a substring."""
    return filters.filter_key(access_log(spark, root), key)


FILTER_KEY_SUBSTRING_SQL = with_log(f"SELECT {LOG_SELECT} FROM cache_log WHERE contains(key, 'cart:')")


def filter_key_regex(spark: SparkSession, root: str, key: str = "/item:[0-9]+:detail/") -> DataFrame:
    """Rows whose whole key matches a regular expression written between slashes."""
    return filters.filter_key(access_log(spark, root), key)


FILTER_KEY_REGEX_SQL = with_log(
    f"SELECT {LOG_SELECT} FROM cache_log WHERE regexp_full_match(key, 'item:[0-9]+:detail')")


def filter_pool(spark: SparkSession, root: str, pool: str = "session") -> DataFrame:
    """Rows whose pool name matches a pool filter."""
    return filters.filter_pool(access_log(spark, root), pool)


FILTER_POOL_SQL = with_log(f"SELECT {LOG_SELECT} FROM cache_log WHERE contains(\"poolName\", 'session')")


def filter_len(spark: SparkSession, root: str, min_len: int = 100, max_len: int = 10000) -> DataFrame:
    """Rows whose value length lies in an inclusive range."""
    return filters.filter_len(access_log(spark, root), min_len, max_len)


FILTER_LEN_SQL = with_log(f"SELECT {LOG_SELECT} FROM cache_log WHERE len BETWEEN 100 AND 10000")


def _rows_job(what: str):
    def job(spark: SparkSession, root: str, pool="all", key="all", min_len=0, max_len=4194304) -> DataFrame:
        return filters.select_rows(access_log(spark, root), what, pool, key, min_len, max_len)
    job.__name__ = f"rows_{what}"
    job.__doc__ = f"Rows of class '{what}' passing pool, key and length filters."
    return job


rows_gets = _rows_job("gets")
rows_sets = _rows_job("sets")
rows_expire = _rows_job("expire")
rows_updates = _rows_job("updates")
rows_deletes = _rows_job("deletes")
rows_with_value = _rows_job("with_value")


def _rows_sql(cond: str) -> str:
    return with_log(f"SELECT {LOG_SELECT} FROM cache_log WHERE ({cond}) AND len BETWEEN 0 AND 4194304")


ROWS_GETS_SQL = _rows_sql(IS_GET)
ROWS_SETS_SQL = _rows_sql(IS_SET)
ROWS_EXPIRE_SQL = _rows_sql("expire > 0")
ROWS_UPDATES_SQL = _rows_sql(IS_UPDATE)
ROWS_DELETES_SQL = _rows_sql(IS_DELETE)
ROWS_WITH_VALUE_SQL = _rows_sql("len > 0")
