"""Jobs on the lives of cached values and on server instances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators import servers, stores, value_lives
from cachelens.plans.log_sql import IS_GET, IS_HIT, IS_UPDATE, LOG_CTES, ORDER_T, with_log
from cachelens.sources.tables import access_log, session_log


def access_pattern_report(spark: SparkSession, root: str) -> DataFrame:
    """Per key family, unread values, rewrites of the same value and misses of expired values."""
    return value_lives.access_patterns(access_log(spark, root))


def miss_refills(spark: SparkSession, root: str) -> DataFrame:
    """Every gap in which a cached value was missing: misses, clients and time until it was back."""
    return value_lives.miss_refills(access_log(spark, root))


def live_bytes_by_server_hour(spark: SparkSession, root: str) -> DataFrame:
    """Keys and bytes that each server instance holds at the end of every hour."""
    return value_lives.live_bytes_by_server_hour(access_log(spark, root))


def touch_ttl_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per key family, how often touch extends a value's life and how many gets that saves."""
    return value_lives.touch_ttl_refresh(session_log(spark, root))


def flush_misses(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Per server instance, misses in each minute after a flush, next to the usual miss rate."""
    return servers.flush_misses(access_log(spark, root), minutes)


def split_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys sent to several server instances, and the instances left with an outdated copy."""
    return servers.split_keys(access_log(spark, root))


def capture_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per server instance and hour, how many stores the capture must have lost."""
    return stores.capture_loss(access_log(spark, root))


def stale_refills(spark: SparkSession, root: str) -> DataFrame:
    """Stores that may have put an outdated value back, with the hits it served."""
    return stores.stale_refills(access_log(spark, root))


_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MISS = f"({IS_GET} AND starts_with(result, 'END'))"
_SERVER = '"serverIp", "serverPort"'


def _end(time: str, expire: str) -> str:
    return (f"(CASE WHEN {expire} = 0 THEN 'inf'::DOUBLE WHEN {expire} < 0 THEN {time} "
            f"WHEN {expire} > 2592000 THEN {expire}::DOUBLE ELSE {time} + {expire} END)")


ACCESS_PATTERN_REPORT_SQL = with_log(
    f"""SELECT split_part(key, ':', 1) AS family, count(*) FILTER (g)::BIGINT AS gets, count(*) FILTER (g AND {IS_HIT})::BIGINT AS hits,
      CASE WHEN count(*) FILTER (g) > 0 THEN count(*) FILTER (g AND {IS_HIT})::DOUBLE / count(*) FILTER (g) END AS hit_rate,
      count(*) FILTER (u)::BIGINT AS updates, count(*) FILTER (u AND used)::BIGINT AS unread_updates,
      count(*) FILTER (u AND value = old_value AND len = old_len)::BIGINT AS same_updates,
      count(*) FILTER ({_MISS} AND old_result = 'STORED' AND old_end <= time)::BIGINT AS expired_misses
    FROM pb GROUP BY 1""",
    f"""pa AS (SELECT *, {IS_UPDATE} AS u, {IS_GET} AS g, result IN ('STORED', 'DELETED') AS c FROM cache_log),
pb AS (SELECT *, last_value(CASE WHEN u OR g THEN u END IGNORE NULLS) OVER w AS used,
    last_value(CASE WHEN u THEN value END IGNORE NULLS) OVER w AS old_value,
    last_value(CASE WHEN u THEN len END IGNORE NULLS) OVER w AS old_len,
    last_value(CASE WHEN c THEN result END IGNORE NULLS) OVER w AS old_result,
    last_value(CASE WHEN c THEN {_end('time', 'expire')} END IGNORE NULLS) OVER w AS old_end
  FROM pa WINDOW w AS (PARTITION BY key ORDER BY {ORDER_T} {_BEFORE}))""")

MISS_REFILLS_SQL = with_log(
    f"""SELECT arg_min(line_id, (time, line_id)) FILTER (miss) AS line_id, arg_min("poolName", (time, line_id)) FILTER (miss) AS "poolName",
      {_SERVER}, key, count(*) FILTER (miss)::BIGINT AS misses, count(DISTINCT CASE WHEN miss THEN "clientIp" END)::BIGINT AS clients,
      max(CASE WHEN NOT miss THEN time END) - min(CASE WHEN miss THEN time END) AS refill_seconds
    FROM rb GROUP BY {_SERVER}, key, gap HAVING count(*) FILTER (miss) > 0""",
    f"""ra AS (SELECT *, {_MISS} AS miss FROM cache_log
  WHERE key <> '' AND ({_MISS} OR result = 'STORED' OR ({IS_GET} AND {IS_HIT}))),
rb AS (SELECT *, coalesce(sum(CASE WHEN miss THEN 0 ELSE 1 END) OVER (
    PARTITION BY {_SERVER}, key ORDER BY time, line_id {_BEFORE}), 0) AS gap FROM ra)""")

# Looks at every value at the end of every hour of its instance.
LIVE_BYTES_BY_SERVER_HOUR_SQL = with_log(
    f"""SELECT h."serverIp", h."serverPort", make_timestamp((h.h * 1000000)::BIGINT) AS hour,
      count(DISTINCT CASE WHEN v.st THEN v.line_id END)::BIGINT AS live_keys, coalesce(sum(v.len), 0)::BIGINT AS live_bytes
    FROM lh h LEFT JOIN lv v ON h."serverIp" = v."serverIp" AND h."serverPort" = v."serverPort" AND v.time < h.h + 3600
      AND v.fin > h.h + 3600 AND (v.closed IS NULL OR v.closed >= h.h + 3600) GROUP BY 1, 2, 3""",
    f"""lh AS (SELECT DISTINCT {_SERVER}, floor(time / 3600) * 3600 AS h FROM cache_log),
la AS (SELECT *, result = 'STORED' AND command IN ('set', 'add', 'replace', 'cas') AS st, result = 'DELETED' AS dl,
    result = 'STORED' AND command IN ('append', 'prepend') AS ap, command = 'flush_all' AS fl FROM cache_log),
lf AS (SELECT *, sum(fl::INT) OVER (PARTITION BY {_SERVER} ORDER BY time, line_id) AS ep,
    min(CASE WHEN fl THEN time END) OVER (PARTITION BY {_SERVER} ORDER BY time, line_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nf FROM la WHERE st OR dl OR ap OR fl),
lo AS (SELECT *, last_value(CASE WHEN st THEN {_end('time', 'expire')} WHEN dl THEN '-inf'::DOUBLE END IGNORE NULLS) OVER (
      PARTITION BY {_SERVER}, ep, key ORDER BY time, line_id) AS fin,
    min(CASE WHEN st OR dl THEN time END) OVER (PARTITION BY {_SERVER}, ep, key ORDER BY time, line_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nx FROM lf WHERE NOT fl),
lv AS (SELECT *, least(nx, nf) AS closed FROM lo WHERE st OR (ap AND time < fin))""")

FLUSH_MISSES_SQL = with_log(
    f"""SELECT s."serverIp", s."serverPort", m::INTEGER AS minute,
      count(*) FILTER (minute = m)::BIGINT AS gets, count(*) FILTER (minute = m AND miss)::BIGINT AS misses,
      CASE WHEN count(*) FILTER (usual) > 0 THEN count(*) FILTER (usual AND miss)::DOUBLE / count(*) FILTER (usual) END AS usual_miss_rate
    FROM fs s CROSS JOIN range(5) r(m) LEFT JOIN fm g ON s."serverIp" = g."serverIp" AND s."serverPort" = g."serverPort"
    GROUP BY 1, 2, 3""",
    f"""ff AS (SELECT {_SERVER}, time AS ft FROM cache_log WHERE command = 'flush_all'),
fs AS (SELECT DISTINCT {_SERVER} FROM ff),
fg AS (SELECT line_id, any_value(l."serverIp") AS "serverIp", any_value(l."serverPort") AS "serverPort",
    any_value({_MISS}) AS miss, floor((any_value(time) - max(ft)) / 60) AS minute
  FROM cache_log l LEFT JOIN ff ON l."serverIp" = ff."serverIp" AND l."serverPort" = ff."serverPort" AND ft <= time
  WHERE {IS_GET} GROUP BY line_id),
fm AS (SELECT *, coalesce(minute >= 5, true) AS usual FROM fg)""")

SPLIT_KEYS_SQL = with_log(
    f"""SELECT key, {_SERVER}, rows, updates, last_time, shown <> latest AS outdated FROM kb WHERE instances > 1""",
    f"""ka AS (SELECT *, len > 0 AND (result = 'STORED' OR {IS_HIT}) AS sh, concat(value, '/', len) AS v
  FROM cache_log WHERE key <> '' AND "serverPort" <> 0),
kk AS (SELECT key, count(DISTINCT ({_SERVER})) AS instances, arg_max(v, (time, line_id)) FILTER (sh) AS latest FROM ka GROUP BY key),
ki AS (SELECT key, {_SERVER}, count(*)::BIGINT AS rows, count(*) FILTER ({IS_UPDATE})::BIGINT AS updates, max(time) AS last_time,
    arg_max(v, (time, line_id)) FILTER (sh) AS shown FROM ka GROUP BY ALL),
kb AS (SELECT * FROM ki JOIN kk USING (key))""")

CAPTURE_LOSS_SQL = with_log(
    f"""SELECT {_SERVER}, hour, stores, hits, lost_stores,
      CASE WHEN stores + lost_stores > 0 THEN lost_stores::DOUBLE / (stores + lost_stores) END AS lost_share
    FROM (SELECT h."serverIp", h."serverPort", make_timestamp((floor(h.time / 3600) * 3600000000)::BIGINT) AS hour,
      count(*) FILTER (h.result = 'STORED')::BIGINT AS stores, count(*) FILTER (h.hit)::BIGINT AS hits,
      count(*) FILTER (h.hit AND s.command NOT IN ('append', 'prepend') AND h.counted = s.counted
        AND (h.value <> s.value OR h.len <> s.len OR h.deleted > s.deleted))::BIGINT AS lost_stores
    FROM cc h LEFT JOIN cc s ON h.seen = s.line_id GROUP BY 1, 2, 3)""",
    f"""ca AS (SELECT *, len > 0 AND (result = 'STORED' OR {IS_HIT}) AS sh FROM cache_log WHERE key <> '' AND "serverPort" <> 0),
cc AS (SELECT *, {IS_GET} AND sh AS hit, count(*) FILTER (result = 'DELETED') OVER w AS deleted,
    count(*) FILTER (command IN ('incr', 'decr')) OVER w AS counted,
    last_value(CASE WHEN sh THEN line_id END IGNORE NULLS) OVER (PARTITION BY {_SERVER}, key ORDER BY time, line_id {_BEFORE}) AS seen
  FROM ca WINDOW w AS (PARTITION BY {_SERVER}, key ORDER BY time, line_id))""")

# Looks at every row between a client's miss and its store.
STALE_REFILLS_SQL = with_log(
    f"""SELECT r.line_id, r."poolName", r."serverIp", r."serverPort", r.key, r."clientIp", count(*)::BIGINT AS changes,
      r.time - r.miss_time AS read_seconds, coalesce(any_value(hits), 0)::BIGINT AS hits_after
    FROM sb r JOIN sb b ON r."serverIp" = b."serverIp" AND r."serverPort" = b."serverPort" AND r.key = b.key
      AND (b.time, b.line_id) > (r.miss_time, r.miss_line) AND (b.time, b.line_id) < (r.time, r.line_id)
      AND (b.result = 'DELETED' OR (b.result = 'STORED' AND (b.value <> r.value OR b.len <> r.len)))
    LEFT JOIN sh h ON r."serverIp" = h."serverIp" AND r."serverPort" = h."serverPort" AND r.key = h.key AND r.life = h.life
    WHERE r.command IN ('set', 'add') AND r.result = 'STORED' AND r.missed GROUP BY ALL""",
    f"""sb AS (SELECT *, lag({_MISS}) OVER c AS missed, lag(time) OVER c AS miss_time, lag(line_id) OVER c AS miss_line,
    count(*) FILTER (result IN ('STORED', 'DELETED')) OVER (PARTITION BY {_SERVER}, key ORDER BY time, line_id) AS life
  FROM cache_log WHERE key <> '' WINDOW c AS (PARTITION BY {_SERVER}, key, "clientIp" ORDER BY time, line_id)),
sh AS (SELECT {_SERVER}, key, life, count(*) AS hits FROM sb WHERE {IS_GET} AND {IS_HIT} GROUP BY ALL)""")

_SESSION_CTES = LOG_CTES.replace(
    "SELECT line_id, file_id, line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM capture_lines",
    "SELECT line_id, 0 AS file_id, line_id AS line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM session_lines")
TOUCH_TTL_REFRESH_SQL = f"""WITH {_SESSION_CTES},
ta AS (SELECT l.*, command = 'touch' AS tc, command = 'touch' AND result = 'TOUCHED' AS td, result IN ('STORED', 'DELETED') AS op,
    CASE WHEN command <> 'touch' THEN expire WHEN regexp_full_match(t[7], '[+-]?[0-9]+') THEN coalesce(try_cast(t[7] AS BIGINT), 0)
      ELSE 0 END AS ex FROM cache_log l JOIN tok USING (line_id)),
tb AS (SELECT *, {_end('time', 'ex')} AS fin, sum(op::INT) OVER (PARTITION BY key ORDER BY time, line_id) - op::INT AS life FROM ta),
td AS (SELECT *, last_value(CASE WHEN op THEN result END IGNORE NULLS) OVER w AS opened,
    last_value(CASE WHEN op THEN fin END IGNORE NULLS) OVER w AS own_end,
    last_value(CASE WHEN op OR td THEN fin END IGNORE NULLS) OVER w AS cur_end,
    last_value(CASE WHEN op OR td THEN td END IGNORE NULLS) OVER w AS renewed
  FROM tb WINDOW w AS (PARTITION BY key ORDER BY time, line_id {_BEFORE}))
SELECT split_part(key, ':', 1) AS family, count(*) FILTER (tc)::BIGINT AS touches, count(*) FILTER (td)::BIGINT AS touched,
  count(*) FILTER (td AND opened = 'STORED' AND fin > cur_end)::BIGINT AS extended,
  count(*) FILTER ({IS_GET} AND {IS_HIT} AND opened = 'STORED' AND renewed AND time >= own_end)::BIGINT AS saved_gets
FROM td GROUP BY 1 HAVING count(*) FILTER (tc) > 0"""
