"""Ad-hoc SQL jobs over the registered access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators.sqlview import register, run_sql
from cachelens.plans.log_sql import with_log
from cachelens.sources.tables import access_log

GROUP_BY_QUERY = "select poolName, command, count(*) as n from cache_log group by poolName, command"
CAPPED_QUERY = "select * from cache_log"
FUNCTIONS_QUERY = (
    "select poolName, count(*) as gets, ceilAt(avg(case when result like 'VALUE%' then 1 else 0 end), 4) as hit_rate from cache_log "
    "where isGet(command) and strMatch(key, '/(item|price|sess):.*/') and time >= str2ts('2026/05/11 12:00:00') group by poolName")


def sql_group_by(spark: SparkSession, root: str, query: str = GROUP_BY_QUERY) -> DataFrame:
    """An aggregate SQL statement over the log view."""
    register(access_log(spark, root))
    return run_sql(spark, query)


def sql_capped(spark: SparkSession, root: str, query: str = CAPPED_QUERY) -> DataFrame:
    """A SQL statement whose result is capped at 1000 rows unless it asks for a limit."""
    register(access_log(spark, root))
    return run_sql(spark, query)


def sql_functions(spark: SparkSession, root: str, query: str = FUNCTIONS_QUERY) -> DataFrame:
    """A SQL statement that calls the log's own functions."""
    register(access_log(spark, root))
    return run_sql(spark, query)


SQL_FUNCTIONS_SQL = with_log(
    "SELECT \"poolName\", count(*)::BIGINT AS gets, ceil(avg(CASE WHEN starts_with(result, 'VALUE') THEN 1 ELSE 0 END) * 1e4) / 1e4 AS hit_rate "
    "FROM cache_log WHERE starts_with(command, 'get') AND regexp_full_match(key, '(item|price|sess):.*') AND time >= 1778500800 GROUP BY 1")
SQL_GROUP_BY_SQL = with_log(
    'SELECT "poolName", command, count(*)::BIGINT AS n FROM cache_log GROUP BY "poolName", command')
