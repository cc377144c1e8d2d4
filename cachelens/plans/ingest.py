"""Jobs that load capture lines and the pool file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.operators.ingest import ingest
from cachelens.plans.log_sql import LOG_SELECT, with_log
from cachelens.session import new_output_dir
from cachelens.sources.capture import parse_lines, spread
from cachelens.sources.pools import assign_pools_substring, pool_members
from cachelens.sources.tables import access_log, capture_lines, pool_file


def ingest_capture_log(spark: SparkSession, root: str) -> DataFrame:
    """Parse, pool-tag and write the typed log (partitioned by hour) and register it for SQL."""
    out = new_output_dir(spark, "ingest_capture_log")
    return ingest(spark, capture_lines(spark, root), pool_file(spark, root), out)


INGEST_CAPTURE_LOG_SQL = with_log(f"SELECT {LOG_SELECT} FROM cache_log")


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Kept and dropped lines per file and reason; the dropped lines are stored with their reason."""
    out = new_output_dir(spark, "malformed_lines")
    parsed = parse_lines(spread(capture_lines(spark, root)))
    (parsed.where(F.col("reason") != "ok")
     .select("line_id", "file_id", "line_no", "line", "reason").write.parquet(f"{out}/rejects"))
    return parsed.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


MALFORMED_LINES_SQL = with_log(
    "SELECT file_id, reason, count(*)::BIGINT AS lines FROM parsed_lines GROUP BY file_id, reason")


def pool_members_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per member address of the pool file."""
    return pool_members(pool_file(spark, root))


POOL_MEMBERS_SQL = with_log("SELECT line_no, pool, member FROM pool_members")


def pool_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Pool of every kept row, by exact server match, then client IP, then 'default'."""
    return access_log(spark, root).select("line_id", "poolName")


POOL_LOOKUP_SQL = with_log('SELECT line_id, "poolName" FROM cache_log')


def pool_lookup_substring(spark: SparkSession, root: str) -> DataFrame:
    """Pool of every kept row by substring search in the raw member lists."""
    parsed = parse_lines(spread(capture_lines(spark, root))).where(F.col("reason") == "ok")
    return assign_pools_substring(parsed, pool_file(spark, root)).select("line_id", "poolName")


POOL_LOOKUP_SUBSTRING_SQL = with_log(
    'SELECT line_id, coalesce(sp2, cp2, \'default\') AS "poolName" FROM located_log '
    'LEFT JOIN srv_sub ON server = a LEFT JOIN cli_sub ON "clientIp" = c',
    extra_ctes="""srv_sub AS (SELECT a, arg_min(pool, line_no) AS sp2 FROM (SELECT DISTINCT server AS a FROM located_log) s
                  JOIN pool_lines ON contains(members, a) GROUP BY a),
cli_sub AS (SELECT c, arg_min(pool, line_no) AS cp2 FROM (SELECT DISTINCT "clientIp" AS c FROM located_log) s
            JOIN pool_lines ON contains(members, c || ':') GROUP BY c)""")
