"""Counter, hit-rate and command-class jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators import metrics
from cachelens.plans.log_sql import HAS_ERROR, IS_DELETE, IS_GET, IS_HIT, IS_UPDATE, with_log
from cachelens.sources.tables import access_log


def command_classes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per command class (twelve classes, always present)."""
    return metrics.command_classes(access_log(spark, root))


_CLASS_NAMES = ["get", "set", "add", "replace", "cas", "delete", "incr", "decr", "touch", "stats"]
COMMAND_CLASSES_SQL = with_log(
    "SELECT class, rows FROM (" + " UNION ALL ".join(
        [f"SELECT '{c}' AS class, count_if(starts_with(command, '{c}'))::BIGINT AS rows FROM cache_log"
         for c in _CLASS_NAMES]
        + [f"SELECT 'update' AS class, count_if({IS_UPDATE})::BIGINT AS rows FROM cache_log",
           "SELECT 'with_value' AS class, count_if(len > 0)::BIGINT AS rows FROM cache_log"]) + ")")


def _counter_job(name: str):
    def job(spark: SparkSession, root: str, pool="all", key="all", min_len=0, max_len=4194304) -> DataFrame:
        return metrics.counters(access_log(spark, root), [name], pool, key, min_len, max_len)
    job.__name__ = name
    job.__doc__ = f"The '{name}' counter of the access log as a one-row table."
    return job


gets = _counter_job("gets")
gets_hits = _counter_job("gets_hits")
gets_fail = _counter_job("gets_fail")
updates = _counter_job("updates")
updates_fail = _counter_job("updates_fail")
deletes = _counter_job("deletes")
delete_hits = _counter_job("delete_hits")
deletes_fail = _counter_job("deletes_fail")
deletes_hits = _counter_job("deletes_hits")

_G = f"{IS_GET} AND len BETWEEN 0 AND 4194304"
_U = f"{IS_UPDATE} AND len BETWEEN 0 AND 4194304"
_COUNTER_SQL_EXPR = {
    "gets": f"count_if({_G})",
    "gets_hits": f"count_if({_G} AND {IS_HIT})",
    "gets_fail": f"count_if({_G} AND {HAS_ERROR})",
    "updates": f"count_if({_U})",
    "updates_fail": f"count_if({_U} AND {HAS_ERROR})",
    "deletes": f"count_if({IS_DELETE})",
    "delete_hits": f"count_if({IS_DELETE})",
    "deletes_fail": f"count_if({IS_DELETE} AND {HAS_ERROR})",
    "deletes_hits": f"count_if({IS_DELETE} AND contains(result, 'DELETED'))",
}


def _counter_sql(name: str) -> str:
    return with_log(f"SELECT {_COUNTER_SQL_EXPR[name]}::BIGINT AS {name} FROM cache_log")


GETS_SQL = _counter_sql("gets")
GETS_HITS_SQL = _counter_sql("gets_hits")
GETS_FAIL_SQL = _counter_sql("gets_fail")
UPDATES_SQL = _counter_sql("updates")
UPDATES_FAIL_SQL = _counter_sql("updates_fail")
DELETES_SQL = _counter_sql("deletes")
DELETE_HITS_SQL = _counter_sql("delete_hits")
DELETES_FAIL_SQL = _counter_sql("deletes_fail")
DELETES_HITS_SQL = _counter_sql("deletes_hits")


def gets_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of gets that returned a value (no rounding; null without gets)."""
    return metrics.gets_hit_rate(access_log(spark, root))


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN NULL ELSE {n}::DOUBLE / {d} END"


GETS_HIT_RATE_SQL = with_log(
    f"SELECT {_rate('h', 'g')} AS gets_hit_rate FROM (SELECT {_COUNTER_SQL_EXPR['gets_hits']} AS h, "
    f"{_COUNTER_SQL_EXPR['gets']} AS g FROM cache_log)")


def delete_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """The original delete hit rate (always 1.0 with deletes) and the share of deletes that removed a key."""
    return metrics.delete_hit_rate(access_log(spark, root))


DELETE_HIT_RATE_SQL = with_log(
    f"SELECT {_rate('dh', 'd')} AS delete_hit_rate, {_rate('dd', 'd')} AS deleted_rate FROM ("
    f"SELECT {_COUNTER_SQL_EXPR['delete_hits']} AS dh, {_COUNTER_SQL_EXPR['deletes_hits']} AS dd, "
    f"{_COUNTER_SQL_EXPR['deletes']} AS d FROM cache_log)")


def stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of every counter and rate."""
    return metrics.stats(access_log(spark, root))


def stats_by_pool(spark: SparkSession, root: str) -> DataFrame:
    """The counter report per pool."""
    return metrics.stats(access_log(spark, root), by_pool=True)


STATS_FILTER = {"pool": "catalog", "key": "/item:.*/", "min_len": 1, "max_len": 10000}


def stats_filtered(spark: SparkSession, root: str, pool: str = STATS_FILTER["pool"],
                   key: str = STATS_FILTER["key"], min_len: int = STATS_FILTER["min_len"],
                   max_len: int = STATS_FILTER["max_len"]) -> DataFrame:
    """The counter report restricted by pool, key and value-length filters."""
    return metrics.stats(access_log(spark, root), pool, key, min_len, max_len)


def _stats_sql(where: str, lo: int, hi: int, by_pool: bool) -> str:
    g = f"{IS_GET} AND len BETWEEN {lo} AND {hi}"
    u = f"{IS_UPDATE} AND len BETWEEN {lo} AND {hi}"
    inner = (
        f"SELECT {'\"poolName\", ' if by_pool else ''}"
        f"count_if({g})::BIGINT AS gets, count_if({g} AND {IS_HIT})::BIGINT AS gets_hits, "
        f"count_if({u})::BIGINT AS updates, count_if({IS_DELETE})::BIGINT AS deletes, "
        f"count_if({IS_DELETE})::BIGINT AS delete_hits, count_if({g} AND {HAS_ERROR})::BIGINT AS gets_fail, "
        f"count_if({u} AND {HAS_ERROR})::BIGINT AS updates_fail, "
        f"count_if({IS_DELETE} AND {HAS_ERROR})::BIGINT AS deletes_fail, "
        f"count_if({IS_DELETE} AND contains(result, 'DELETED'))::BIGINT AS deletes_hits "
        f"FROM cache_log WHERE {where}" + (' GROUP BY "poolName"' if by_pool else ""))
    return with_log(
        f"SELECT {'\"poolName\", ' if by_pool else ''}gets, gets_hits, "
        f"CASE WHEN gets = 0 THEN NULL ELSE ceil(gets_hits::DOUBLE / gets * 10000) / 10000 END AS gets_hit_rate, "
        f"updates, deletes, delete_hits, {_rate('delete_hits', 'deletes')} AS delete_hit_rate, "
        f"{_rate('deletes_hits', 'deletes')} AS deleted_rate, gets_fail, updates_fail, deletes_fail, deletes_hits "
        f"FROM ({inner})")


STATS_SQL = _stats_sql("true", 0, 4194304, False)
STATS_BY_POOL_SQL = _stats_sql("true", 0, 4194304, True)
STATS_FILTERED_SQL = _stats_sql(
    "contains(\"poolName\", 'catalog') AND regexp_full_match(key, 'item:.*')", 1, 10000, False)
