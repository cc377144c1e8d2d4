"""Update-to-get and repeated-update jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators import reuse, runs, segments
from cachelens.operators.filters import pool_key_filter
from cachelens.plans.log_sql import IS_GET, IS_UPDATE, ORDER_T, with_log
from cachelens.sources.tables import access_log


def _selected(spark: SparkSession, root: str, pool: str, key: str) -> DataFrame:
    return access_log(spark, root).where(pool_key_filter(pool, key))


def update_segments(spark: SparkSession, root: str, pool: str = "all", key: str = "all") -> DataFrame:
    """Per key and segment: update time, gets, last get time, next update time."""
    return segments.update_segments(_selected(spark, root, pool, key))


def nth_get_interval(spark: SparkSession, root: str, n: int = 2, pool: str = "all", key: str = "all",
                     start: float | None = None, end: float | None = None) -> DataFrame:
    """Histogram of the time from an update to its n-th get."""
    return segments.nth_get_interval(_selected(spark, root, pool, key), n, start, end)


def first_n_get_interval(spark: SparkSession, root: str, first_n: int = 3, pool: str = "all", key: str = "all",
                         start: float | None = None, end: float | None = None) -> DataFrame:
    """Update-to-get histograms of the 1st to n-th get, stacked."""
    return segments.first_n_get_interval(_selected(spark, root, pool, key), first_n, start, end)


def last_get_interval(spark: SparkSession, root: str, pool: str = "all", key: str = "all",
                      start: float | None = None, end: float | None = None) -> DataFrame:
    """Histogram of the time from a value's last get to the next update."""
    return segments.last_get_interval(_selected(spark, root, pool, key), start, end)


def life_span(spark: SparkSession, root: str, pool: str = "all", key: str = "all", start: float | None = None, end: float | None = None) -> DataFrame:
    """Life span of values that were never read."""
    return segments.life_span(_selected(spark, root, pool, key), start=start, end=end)


def life_span_all(spark: SparkSession, root: str, pool: str = "all", key: str = "all", start: float | None = None, end: float | None = None) -> DataFrame:
    """Life span of every value until its key's next update."""
    return segments.life_span(_selected(spark, root, pool, key), start=start, end=end, all_segments=True)


def life_benefit(spark: SparkSession, root: str, pool: str = "all", key: str = "all", start: float | None = None, end: float | None = None) -> DataFrame:
    """Gets served per life-span bin."""
    return segments.life_benefit(_selected(spark, root, pool, key), start=start, end=end)


def life_benefit_delete_ends(spark: SparkSession, root: str, pool: str = "all", key: str = "all",
                             start: float | None = None, end: float | None = None) -> DataFrame:
    """Gets served per life-span bin when a delete ends a value's life."""
    return segments.life_benefit(_selected(spark, root, pool, key), start=start, end=end, delete_ends_life=True)


def update_runs(spark: SparkSession, root: str, pool: str = "all", key: str = "all") -> DataFrame:
    """Per key, runs of same-value rewrites with their repeat counts."""
    return runs.update_runs(_selected(spark, root, pool, key))


def update_same_count(spark: SparkSession, root: str, pool: str = "all", key: str = "all",
                      min_cnt: int | None = None, max_cnt: int | None = None) -> DataFrame:
    """Histogram of repeat counts of closed same-value runs."""
    return runs.update_same_count(_selected(spark, root, pool, key), min_cnt, max_cnt)


def key_ttl_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per key family, how the expire times set compare with how long values are read."""
    return segments.key_ttl_fit(access_log(spark, root))


def get_miss_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per pool, get misses split into cold, deleted, expired and evicted."""
    return segments.get_miss_causes(access_log(spark, root))


def reuse_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per pool, the hit rate that a cache of 1, 2, 4, ... keys would have had."""
    return reuse.reuse_distance(access_log(spark, root))


def update_same_count_skip_first(spark: SparkSession, root: str, pool: str = "all", key: str = "all",
                                 min_cnt: int | None = None, max_cnt: int | None = None) -> DataFrame:
    """Repeat-count histogram without the first-update sentinel."""
    return runs.update_same_count(_selected(spark, root, pool, key), min_cnt, max_cnt, skip_first=True)


def update_same_interval(spark: SparkSession, root: str, pool: str = "all", key: str = "all",
                         start: float | None = None, end: float | None = None) -> DataFrame:
    """Histogram of the gap between a same-value rewrite and the previous update."""
    return runs.update_same_interval(_selected(spark, root, pool, key), start, end)


def update_same_interval_skip_first(spark: SparkSession, root: str, pool: str = "all", key: str = "all",
                                    start: float | None = None, end: float | None = None) -> DataFrame:
    """Same-value rewrite gaps without the first-update sentinel."""
    return runs.update_same_interval(_selected(spark, root, pool, key), start, end, skip_first=True)


_W = f"PARTITION BY key ORDER BY {ORDER_T} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_SEG_CTES = f"""sa AS (SELECT *, {IS_UPDATE} AS u FROM cache_log),
sb AS (SELECT * FROM sa WHERE u OR {IS_GET}),
sg AS (SELECT *, sum(CASE WHEN u THEN 1 ELSE 0 END) OVER ({_W}) AS seg FROM sb),
sn AS (SELECT *, row_number() OVER (PARTITION BY key, seg ORDER BY {ORDER_T}) - 1 AS n,
              min(time) OVER (PARTITION BY key, seg) AS ut FROM sg WHERE seg > 0),
sl AS (SELECT key, seg, min(time) AS ut, sum(CASE WHEN u THEN 0 ELSE 1 END) AS gets,
              max(CASE WHEN NOT u THEN time END) AS lg FROM sg WHERE seg > 0 GROUP BY key, seg),
sx AS (SELECT *, lead(ut) OVER (PARTITION BY key ORDER BY seg) AS nu FROM sl)"""

UPDATE_SEGMENTS_SQL = with_log(
    "SELECT key, seg::BIGINT AS seg, ut, gets::BIGINT AS gets, lg, nu FROM sx", _SEG_CTES)
NTH_GET_INTERVAL_SQL = with_log(
    "SELECT floor((time - ut) * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM sn WHERE n = 2 "
    "GROUP BY 1 ORDER BY 1", _SEG_CTES)
FIRST_N_GET_INTERVAL_SQL = with_log(
    "SELECT n::INTEGER AS n, floor((time - ut) * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM sn "
    "WHERE n BETWEEN 1 AND 3 GROUP BY 1, 2 ORDER BY 1, 2", _SEG_CTES)
LAST_GET_INTERVAL_SQL = with_log(
    "SELECT floor((nu - lg) * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM sx "
    "WHERE nu IS NOT NULL AND gets > 0 GROUP BY 1 ORDER BY 1", _SEG_CTES)
LIFE_SPAN_SQL = with_log(
    "SELECT floor((nu - ut) * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM sx "
    "WHERE nu IS NOT NULL AND gets = 0 GROUP BY 1 ORDER BY 1", _SEG_CTES)
LIFE_SPAN_ALL_SQL = with_log(
    "SELECT floor((nu - ut) * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM sx "
    "WHERE nu IS NOT NULL GROUP BY 1 ORDER BY 1", _SEG_CTES)
LIFE_BENEFIT_SQL = with_log(
    "SELECT floor((nu - ut) * 10) / 10e0 AS interval, sum(gets)::BIGINT AS gets FROM sx "
    "WHERE nu IS NOT NULL GROUP BY 1 ORDER BY 1", _SEG_CTES)

_DEL_CTES = f"""da AS (SELECT *, {IS_UPDATE} AS u, starts_with(command, 'delete') AS dl FROM cache_log),
db AS (SELECT * FROM da WHERE u OR dl OR {IS_GET}),
dg AS (SELECT *, sum(CASE WHEN u OR dl THEN 1 ELSE 0 END) OVER ({_W}) AS seg FROM db),
dseg AS (SELECT key, seg, min(time) AS ut, count_if(NOT u AND NOT dl) AS gets, bool_or(u) AS opens_update
       FROM dg WHERE seg > 0 GROUP BY key, seg),
dx AS (SELECT *, lead(ut) OVER (PARTITION BY key ORDER BY seg) AS nu,
              lead(opens_update) OVER (PARTITION BY key ORDER BY seg) AS next_update FROM dseg)"""
LIFE_BENEFIT_DELETE_ENDS_SQL = with_log(
    "SELECT floor((nu - ut) * 10) / 10e0 AS interval, sum(gets)::BIGINT AS gets FROM dx "
    "WHERE nu IS NOT NULL AND opens_update AND next_update GROUP BY 1 ORDER BY 1", _DEL_CTES)

_WO = f"PARTITION BY key ORDER BY {ORDER_T}"


def _run_ctes(skip_first: bool) -> str:
    if skip_first:
        sm = "coalesce(value = lag(value) OVER w AND len = lag(len) OVER w, false)"
        gap = "time - lag(time) OVER w"
    else:
        sm = "(value = lag(value, 1, -1) OVER w AND len = lag(len, 1, 0) OVER w)"
        gap = "time - lag(time, 1, 0.0::DOUBLE) OVER w"
    return f"""ra AS (SELECT * FROM cache_log WHERE {IS_UPDATE}),
rb AS (SELECT *, {sm} AS sm, {gap} AS gap FROM ra WINDOW w AS ({_WO})),
rr AS (SELECT *, sum(CASE WHEN sm THEN 0 ELSE 1 END) OVER ({_W}) AS run FROM rb),
rq AS (SELECT key, run, sum(CASE WHEN sm THEN 1 ELSE 0 END) AS cnt FROM rr GROUP BY key, run),
rz AS (SELECT *, lead(run) OVER (PARTITION BY key ORDER BY run) AS nxt FROM rq)"""


UPDATE_RUNS_SQL = with_log(
    "SELECT key, run::BIGINT AS run, cnt::BIGINT AS cnt, nxt IS NOT NULL AS closed FROM rz", _run_ctes(False))
UPDATE_SAME_COUNT_SQL = with_log(
    "SELECT cnt::BIGINT AS repeats, count(*)::BIGINT AS cnt FROM rz WHERE cnt > 0 AND nxt IS NOT NULL "
    "GROUP BY 1 ORDER BY 1", _run_ctes(False))
UPDATE_SAME_COUNT_SKIP_FIRST_SQL = with_log(
    "SELECT cnt::BIGINT AS repeats, count(*)::BIGINT AS cnt FROM rz WHERE cnt > 0 AND nxt IS NOT NULL "
    "GROUP BY 1 ORDER BY 1", _run_ctes(True))
UPDATE_SAME_INTERVAL_SQL = with_log(
    "SELECT floor(gap * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM rr WHERE sm "
    "GROUP BY 1 ORDER BY 1", _run_ctes(False))
UPDATE_SAME_INTERVAL_SKIP_FIRST_SQL = with_log(
    "SELECT floor(gap * 10) / 10e0 AS interval, count(*)::BIGINT AS cnt FROM rr WHERE sm "
    "GROUP BY 1 ORDER BY 1", _run_ctes(True))

_STORE = ("((starts_with(command, 'set') OR starts_with(command, 'add') OR starts_with(command, 'replace') "
          "OR starts_with(command, 'cas')) AND result = 'STORED')")
_TTL_CTES = f"""ta AS (SELECT *, {IS_UPDATE} AS u FROM cache_log),
tb AS (SELECT * FROM ta WHERE u OR {IS_GET}),
tg AS (SELECT *, sum(CASE WHEN u THEN 1 ELSE 0 END) OVER ({_W}) AS seg FROM tb),
ts AS (SELECT key, seg, min(time) AS ut, count_if(NOT u) AS gets, min(CASE WHEN NOT u THEN time END) AS fg,
              max(CASE WHEN NOT u THEN time END) AS lg, max(CASE WHEN u AND {_STORE} THEN expire END) AS expire
       FROM tg WHERE seg > 0 GROUP BY key, seg),
tt AS (SELECT split_part(key, ':', 1) AS family, gets, fg - ut AS first_get, lg - ut AS last_get,
              coalesce(expire, 0) > 0 AS has_ttl,
              CASE WHEN expire > 2592000 THEN expire - ut ELSE expire::DOUBLE END AS ttl FROM ts),
tf AS (SELECT family, count(*)::BIGINT AS updates, count_if(has_ttl)::BIGINT AS updates_with_ttl,
              avg(CASE WHEN has_ttl THEN ttl END) AS avg_ttl, min(CASE WHEN has_ttl THEN ttl END) AS min_ttl,
              max(CASE WHEN has_ttl THEN ttl END) AS max_ttl, count_if(gets > 0)::BIGINT AS read_values,
              avg(first_get) AS avg_first_get, avg(last_get) AS avg_last_get, max(last_get) AS max_last_get,
              count_if(coalesce(has_ttl AND last_get > ttl, false))::BIGINT AS ttl_too_short,
              count_if(has_ttl AND coalesce(last_get, 0.0) * 10.0 < ttl)::BIGINT AS ttl_too_long
       FROM tt GROUP BY family)"""
KEY_TTL_FIT_SQL = with_log(
    "SELECT *, CASE WHEN updates_with_ttl = 0 THEN NULL ELSE ttl_too_short::DOUBLE / updates_with_ttl END "
    "AS ttl_too_short_share, CASE WHEN updates_with_ttl = 0 THEN NULL ELSE ttl_too_long::DOUBLE / updates_with_ttl "
    "END AS ttl_too_long_share FROM tf", _TTL_CTES)

_MISS_CTES = f"""ma AS (SELECT *, {_STORE} AS st, starts_with(command, 'delete') AND result = 'DELETED' AS dl,
              {IS_GET} AS g FROM cache_log),
mb AS (SELECT * FROM ma WHERE st OR dl OR g),
mc AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER ({_W}) AS sseg FROM mb),
md AS (SELECT *, sum(CASE WHEN dl THEN 1 ELSE 0 END) OVER (PARTITION BY key, sseg ORDER BY {ORDER_T}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dels FROM mc),
ms AS (SELECT key, sseg, time AS st_time, expire AS st_exp FROM mc WHERE st),
mm AS (SELECT md.*, ms.st_time, ms.st_exp,
              NOT starts_with(result, 'VALUE') AND NOT contains(result, 'ERROR') AND result <> '' AS miss,
              md.sseg = 0 AS cold, md.sseg > 0 AND dels > 0 AS deleted,
              md.sseg > 0 AND dels = 0 AND ms.st_exp <> 0 AND time >= CASE WHEN ms.st_exp > 2592000 THEN ms.st_exp::DOUBLE
                WHEN ms.st_exp < 0 THEN ms.st_time ELSE ms.st_time + ms.st_exp END AS expired
       FROM md LEFT JOIN ms ON md.key = ms.key AND md.sseg = ms.sseg WHERE g)"""
GET_MISS_CAUSES_SQL = with_log(
    """SELECT "poolName", count(*)::BIGINT AS gets, count_if(miss)::BIGINT AS misses,
         count_if(miss AND cold)::BIGINT AS cold_misses, count_if(miss AND deleted)::BIGINT AS deleted_misses,
         count_if(miss AND coalesce(expired, false))::BIGINT AS expired_misses,
         count_if(miss AND NOT cold AND NOT deleted AND NOT coalesce(expired, false))::BIGINT AS evicted_misses,
         avg(CASE WHEN miss AND NOT cold AND NOT deleted AND NOT coalesce(expired, false) THEN time - st_time END)
           AS avg_evicted_age,
         CASE WHEN count_if(miss) = 0 THEN NULL
              ELSE count_if(miss AND NOT cold AND NOT deleted AND NOT coalesce(expired, false))::DOUBLE
                   / count_if(miss) END AS evicted_share
       FROM mm GROUP BY 1""", _MISS_CTES)
REUSE_DISTANCE_SQL = with_log(
    "SELECT \"poolName\", cache_keys, count(*)::BIGINT AS accesses, "
    "sum(count(*)) OVER (PARTITION BY \"poolName\" ORDER BY cache_keys) / any_value(n)::DOUBLE AS hit_rate "
    "FROM (SELECT *, CASE WHEN d = 0 THEN 1 ELSE 2 ** (floor(log2(d + 0.5)) + 1) END::BIGINT AS cache_keys FROM rd) "
    "GROUP BY \"poolName\", cache_keys",
    """ra AS (SELECT "poolName", key, row_number() OVER (PARTITION BY "poolName" ORDER BY time, line_id) AS x,
              count(*) OVER (PARTITION BY "poolName") AS n FROM cache_log WHERE key <> ''),
rp AS (SELECT *, lag(x) OVER (PARTITION BY "poolName", key ORDER BY x) AS p FROM ra),
rd AS (SELECT a."poolName", a.x, any_value(a.n) AS n, count(b.x) AS d FROM rp a LEFT JOIN rp b
       ON a."poolName" = b."poolName" AND b.x > a.p AND b.x < a.x AND coalesce(b.p, 0) < a.p
       WHERE a.p IS NOT NULL GROUP BY a."poolName", a.x)""")
