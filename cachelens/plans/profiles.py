"""Traffic profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.functions.timeparse import wall_clock_to_epoch
from cachelens.operators import profiles
from cachelens.plans.log_sql import HAS_ERROR, IS_DELETE, IS_GET, IS_HIT, IS_SET, IS_UPDATE, ORDER_T, with_log
from cachelens.sources.tables import access_log


def hit_rate_by_pool_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly requests, gets, hits, hit rate and errors per pool."""
    return profiles.hit_rate_by_pool_hour(access_log(spark, root))


def top_keys(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most accessed keys of each pool."""
    return profiles.top_keys(access_log(spark, root), k)


def key_family_profile(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, distinct keys, hits and value sizes per key family (prefix before ':')."""
    return profiles.key_family_profile(access_log(spark, root))


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per key."""
    return profiles.key_profile(access_log(spark, root))


def client_command_mix(spark: SparkSession, root: str) -> DataFrame:
    """Command counts per client IP and pool."""
    return profiles.client_command_mix(access_log(spark, root))


def server_load_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per server instance and minute: requests, gets, updates, errors, distinct keys."""
    return profiles.server_minutes(access_log(spark, root))


def error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of adjacent minutes in which a server instance failed many requests."""
    return profiles.error_bursts(access_log(spark, root))


def large_values(spark: SparkSession, root: str) -> DataFrame:
    """Keys storing or returning values of 1 MiB or more, per pool."""
    return profiles.large_values(access_log(spark, root))


def long_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys longer than the protocol's 250-character limit."""
    return profiles.long_keys(access_log(spark, root))


def hot_key_share_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per server instance and minute, the busiest key and the share of requests it took."""
    return profiles.hot_key_share_by_minute(access_log(spark, root))


def client_error_share(spark: SparkSession, root: str) -> DataFrame:
    """Per client IP and pool, the share of its requests that failed."""
    return profiles.client_error_share(access_log(spark, root))


def _hour(width: int) -> str:
    return f"make_timestamp((floor(time / {width}) * {width})::BIGINT * 1000000)"


HIT_RATE_BY_POOL_HOUR_SQL = with_log(
    f"""SELECT "poolName", hour, requests, gets, hits,
          CASE WHEN gets = 0 THEN NULL ELSE hits::DOUBLE / gets END AS hit_rate, errors FROM (
        SELECT "poolName", {_hour(3600)} AS hour, count(*)::BIGINT AS requests,
          count_if({IS_GET})::BIGINT AS gets, count_if({IS_GET} AND {IS_HIT})::BIGINT AS hits,
          count_if({HAS_ERROR})::BIGINT AS errors FROM cache_log GROUP BY 1, 2)""")

TOP_KEYS_SQL = with_log(
    f"""SELECT "poolName", key, rank::INTEGER AS rank, accesses, gets, updates FROM (
        SELECT *, row_number() OVER (PARTITION BY "poolName" ORDER BY accesses DESC, key ASC) AS rank FROM (
          SELECT "poolName", key, count(*)::BIGINT AS accesses, count_if({IS_GET})::BIGINT AS gets,
            count_if({IS_UPDATE})::BIGINT AS updates FROM cache_log GROUP BY 1, 2)) WHERE rank <= 100""")

KEY_FAMILY_PROFILE_SQL = with_log(
    f"""SELECT split_part(key, ':', 1) AS family, count(*)::BIGINT AS rows, count(DISTINCT key)::BIGINT AS distinct_keys,
          count_if({IS_GET})::BIGINT AS gets, count_if({IS_GET} AND {IS_HIT})::BIGINT AS hits,
          count_if({HAS_ERROR})::BIGINT AS errors, count_if({IS_UPDATE})::BIGINT AS updates,
          count_if({IS_DELETE})::BIGINT AS deletes,
          avg(CASE WHEN {IS_SET} AND len > 0 THEN len END) AS avg_set_len,
          max(length(key))::INTEGER AS max_key_len
        FROM cache_log GROUP BY 1""")

KEY_PROFILE_SQL = with_log(
    f"""SELECT key, count(*)::BIGINT AS rows, count_if({IS_GET})::BIGINT AS gets,
          count_if({IS_GET} AND {IS_HIT})::BIGINT AS hits, count_if({IS_UPDATE})::BIGINT AS updates,
          count_if({IS_DELETE})::BIGINT AS deletes,
          count(DISTINCT CASE WHEN {IS_UPDATE} AND len > 0 THEN (value, len) END)::BIGINT AS distinct_values,
          min(time) AS first_time, max(time) AS last_time,
          list(expire ORDER BY {ORDER_T}) FILTER (WHERE {IS_UPDATE})[-1] AS last_expire
        FROM cache_log GROUP BY key""")

CLIENT_COMMAND_MIX_SQL = with_log(
    f"""SELECT "clientIp", "poolName", command, count(*)::BIGINT AS rows, count_if({HAS_ERROR})::BIGINT AS errors
        FROM cache_log GROUP BY 1, 2, 3""")

SERVER_LOAD_PER_MINUTE_SQL = with_log(
    f"""SELECT "serverIp", "serverPort", {_hour(60)} AS minute, count(*)::BIGINT AS requests,
          count_if({IS_GET})::BIGINT AS gets, count_if({IS_UPDATE})::BIGINT AS updates,
          count_if({HAS_ERROR})::BIGINT AS errors, count(DISTINCT key)::BIGINT AS distinct_keys
        FROM cache_log GROUP BY 1, 2, 3""")

ERROR_BURSTS_SQL = with_log(
    """SELECT "serverIp", "serverPort", make_timestamp((min(m) * 60)::BIGINT * 1000000) AS start,
         make_timestamp((max(m) * 60 + 60)::BIGINT * 1000000) AS "end", count(*)::BIGINT AS minutes,
         sum(errors)::BIGINT AS errors, sum(requests)::BIGINT AS requests
       FROM (SELECT *, m - row_number() OVER (PARTITION BY "serverIp", "serverPort" ORDER BY m) AS grp FROM bm)
       GROUP BY "serverIp", "serverPort", grp""",
    f"""bm AS (SELECT * FROM (SELECT "serverIp", "serverPort", floor(time / 60)::BIGINT AS m, count(*) AS requests,
                  count_if({HAS_ERROR}) AS errors FROM cache_log GROUP BY 1, 2, 3)
           WHERE errors >= 3 AND errors >= 0.2 * requests)""")

LARGE_VALUES_SQL = with_log(
    f"""SELECT "poolName", key, count(*)::BIGINT AS rows, max(len)::INTEGER AS max_len,
          count_if({HAS_ERROR})::BIGINT AS failed FROM cache_log WHERE len >= 1048576 GROUP BY 1, 2""")

LONG_KEYS_SQL = with_log(
    """SELECT key, length(key)::INTEGER AS key_len, octet_length(encode(key))::INTEGER AS key_bytes,
         count(*)::BIGINT AS rows FROM cache_log WHERE length(key) > 250 GROUP BY key""")

HOT_KEY_SHARE_BY_MINUTE_SQL = with_log(
    """SELECT hm."serverIp", hm."serverPort", make_timestamp((hm.m * 60)::BIGINT * 1000000) AS minute,
         hm.requests, hm.keys, ht.key AS top_key, ht.n::BIGINT AS top_key_requests,
         CASE WHEN hm.requests = 0 THEN NULL ELSE ht.n::DOUBLE / hm.requests END AS top_key_share
       FROM hm LEFT JOIN ht ON hm."serverIp" = ht."serverIp" AND hm."serverPort" = ht."serverPort" AND hm.m = ht.m""",
    """hk AS (SELECT "serverIp", "serverPort", floor(time / 60)::BIGINT AS m, key, count(*) AS n
           FROM cache_log GROUP BY 1, 2, 3, 4),
hm AS (SELECT "serverIp", "serverPort", m, sum(n)::BIGINT AS requests, count_if(key <> '')::BIGINT AS keys
       FROM hk GROUP BY 1, 2, 3),
ht AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "serverIp", "serverPort", m ORDER BY n DESC, key) AS r
                      FROM hk WHERE key <> '') WHERE r = 1)""")

CLIENT_ERROR_SHARE_SQL = with_log(
    f"""SELECT "clientIp", "poolName", requests, errors,
          CASE WHEN requests = 0 THEN NULL ELSE errors::DOUBLE / requests END AS error_share,
          gets, get_errors, updates, update_errors, first_error, last_error FROM (
        SELECT "clientIp", "poolName", count(*)::BIGINT AS requests, count_if({HAS_ERROR})::BIGINT AS errors,
          count_if({IS_GET})::BIGINT AS gets, count_if({IS_GET} AND {HAS_ERROR})::BIGINT AS get_errors,
          count_if({IS_UPDATE})::BIGINT AS updates, count_if({IS_UPDATE} AND {HAS_ERROR})::BIGINT AS update_errors,
          min(CASE WHEN {HAS_ERROR} THEN time END) AS first_error,
          max(CASE WHEN {HAS_ERROR} THEN time END) AS last_error
        FROM cache_log GROUP BY 1, 2)""")


def hit_rate_change(spark: SparkSession, root: str, change: str = "2026/05/12 00:00:00") -> DataFrame:
    """Which key families changed each pool's hit rate at a moment, such as a release."""
    return profiles.hit_rate_change(access_log(spark, root), wall_clock_to_epoch(change))


HIT_RATE_CHANGE_SQL = with_log(
    """SELECT "poolName", family, g1 AS gets_before, h1 AS hits_before, g2 AS gets_after, h2 AS hits_after,
       (g1 / p1 + g2 / p2) / 2 * (r2 - r1) AS rate_effect, (g2 / p2 - g1 / p1) * ((r1 + r2) / 2 - (q1 / p1 + q2 / p2) / 2) AS mix_effect
FROM (SELECT *, CASE WHEN g1 > 0 THEN h1 / g1 ELSE h2 / g2 END AS r1, CASE WHEN g2 > 0 THEN h2 / g2 ELSE h1 / g1 END AS r2 FROM hf)
JOIN (SELECT "poolName", sum(g1) AS p1, sum(g2) AS p2, sum(h1) AS q1, sum(h2) AS q2 FROM hf GROUP BY 1) USING ("poolName") WHERE p1 > 0 AND p2 > 0""",
    f"""hf AS (SELECT "poolName", split_part(key, ':', 1) AS family, count(*) FILTER (time < 1778544000)::BIGINT AS g1,
       count(*) FILTER (time < 1778544000 AND {IS_HIT})::BIGINT AS h1, count(*) FILTER (time >= 1778544000)::BIGINT AS g2,
       count(*) FILTER (time >= 1778544000 AND {IS_HIT})::BIGINT AS h2 FROM cache_log WHERE {IS_GET} GROUP BY 1, 2)""")
