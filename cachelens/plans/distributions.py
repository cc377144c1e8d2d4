"""Histogram jobs: value length, key length and expire time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators import histograms
from cachelens.operators.expire_fold import unique_expire_dist as folded_dist
from cachelens.plans.log_sql import ORDER_T, with_log
from cachelens.schema import MAX_RELATIVE_EXPIRE, MAX_VALUE_LEN, PROTOCOL_KEY_LIMIT
from cachelens.sources.tables import access_log


def value_len_dist(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_len: int = 0, max_len: int = MAX_VALUE_LEN,
                   limit: int | None = None) -> DataFrame:
    """Rows per value length over rows carrying a value."""
    return histograms.value_len_dist(access_log(spark, root), pool, key, min_len, max_len, limit=limit)


def unique_value_len_dist(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_len: int = 0, max_len: int = MAX_VALUE_LEN,
                          limit: int | None = None) -> DataFrame:
    """Distinct (checksum, length) values per value length."""
    return histograms.value_len_dist(access_log(spark, root), pool, key, min_len, max_len, unique=True, limit=limit)


def key_len_dist(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_key_len: int = 0, max_key_len: int = PROTOCOL_KEY_LIMIT,
                 limit: int | None = None) -> DataFrame:
    """Rows per key length (0 to 250 characters)."""
    return histograms.key_len_dist(access_log(spark, root), pool, key, min_key_len, max_key_len, limit=limit)


def unique_key_len_dist(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_key_len: int = 0, max_key_len: int = PROTOCOL_KEY_LIMIT,
                        limit: int | None = None) -> DataFrame:
    """Distinct keys per key length (0 to 250 characters)."""
    return histograms.key_len_dist(access_log(spark, root), pool, key, min_key_len, max_key_len, unique=True, limit=limit)


def expire_dist(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_exp: int = 0, max_exp: int = MAX_RELATIVE_EXPIRE,
                limit: int | None = None) -> DataFrame:
    """Rows per relative expire time (1 second to 30 days)."""
    return histograms.expire_dist(access_log(spark, root), pool, key, min_exp, max_exp, limit=limit)


def unique_expire_dist(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_exp: int = 0, max_exp: int = MAX_RELATIVE_EXPIRE,
                       limit: int | None = None) -> DataFrame:
    """Keys per expire time folded in time order as the original tool did."""
    return folded_dist(access_log(spark, root), pool, key, min_exp, max_exp, limit=limit)


def unique_expire_last(spark: SparkSession, root: str, pool: str = "all", key: str = "all", min_exp: int = 0, max_exp: int = MAX_RELATIVE_EXPIRE,
                       limit: int | None = None) -> DataFrame:
    """Keys per last expire time."""
    return histograms.unique_expire_last(access_log(spark, root), pool, key, min_exp, max_exp, limit=limit)


VALUE_LEN_DIST_SQL = with_log(
    "SELECT len, count(*)::BIGINT AS cnt FROM cache_log WHERE len > 0 AND len <= 4194304 GROUP BY len ORDER BY len")
UNIQUE_VALUE_LEN_DIST_SQL = with_log(
    "SELECT len, count(*)::BIGINT AS cnt FROM (SELECT DISTINCT value, len FROM cache_log "
    "WHERE len > 0 AND len <= 4194304) GROUP BY len ORDER BY len")
KEY_LEN_DIST_SQL = with_log(
    "SELECT length(key)::INTEGER AS key_len, count(*)::BIGINT AS cnt FROM cache_log "
    "WHERE length(key) BETWEEN 0 AND 250 GROUP BY 1 ORDER BY 1")
UNIQUE_KEY_LEN_DIST_SQL = with_log(
    "SELECT length(key)::INTEGER AS key_len, count(*)::BIGINT AS cnt FROM (SELECT DISTINCT key FROM cache_log) "
    "WHERE length(key) BETWEEN 0 AND 250 GROUP BY 1 ORDER BY 1")
_EXP = "expire > 0 AND expire BETWEEN 0 AND 2592000"
EXPIRE_DIST_SQL = with_log(
    f"SELECT expire, count(*)::BIGINT AS cnt FROM cache_log WHERE {_EXP} GROUP BY expire ORDER BY expire")
UNIQUE_EXPIRE_DIST_SQL = with_log(
    "SELECT e AS expire, count(*)::BIGINT AS cnt FROM (SELECT key, "
    f"list_reduce(list(expire ORDER BY {ORDER_T}), lambda acc, x: (acc + x) // 2) AS e "
    f"FROM cache_log WHERE {_EXP} GROUP BY key) GROUP BY e ORDER BY e")
UNIQUE_EXPIRE_LAST_SQL = with_log(
    "SELECT e AS expire, count(*)::BIGINT AS cnt FROM (SELECT key, "
    f"list(expire ORDER BY {ORDER_T})[-1] AS e FROM cache_log WHERE {_EXP} GROUP BY key) "
    "GROUP BY e ORDER BY e")
