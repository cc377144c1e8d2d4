"""Keyed export and merge, the SQL cap, and the error bounds of the approximate jobs."""

import glob
import os
import uuid

from pyspark.sql import functions as F

from cachelens.operators.export import export_keyed, keyed_rows, merge_keyed, write_merged
from cachelens.operators.segments import first_get_delays
from cachelens.operators.sketches import (
    delay_quantiles, distinct_keys_by_pool_hour, heavy_hitters, value_len_quantiles,
)
from cachelens.operators.sqlview import register, run_sql
from cachelens.session import shared_dir
from cachelens.sources.tables import access_log, export_store


def _target(spark):
    return f"{shared_dir(spark)}/tests/export/{uuid.uuid4().hex}"


def test_keyed_export_latest_row_wins(spark, small_root):
    log = access_log(spark, small_root)
    rows = keyed_rows(log)
    assert rows.count() == log.select("time").distinct().count()
    pick = log.groupBy("time").agg(F.max("line_id").alias("line_id")).join(log, ["time", "line_id"])
    want = {str(r.line_id): r.key for r in pick.collect()}
    by_key = {r.rowkey: r.key for r in rows.collect()}
    times = {r.rowkey: r.time for r in rows.collect()}
    assert all(float(k) == float(times[k]) for k in by_key)
    assert sorted(by_key.values()) == sorted(want.values())


def test_keyed_export_moves_each_time_once(spark, small_root):
    # the row key is the time as text, so the other columns go without it
    plan = keyed_rows(access_log(spark, small_root))._jdf.queryExecution().analyzed().toString()
    moved = plan[plan.index("max_by("):].splitlines()[0]
    assert "poolName#" in moved and "time#" not in moved


def test_export_writes_nothing_without_rows(spark, small_root):
    log = access_log(spark, small_root)
    target = _target(spark)
    assert export_keyed(log, target, key="no-such-key-anywhere") is False
    assert export_keyed(log, target, key="cart:") is True
    assert spark.read.parquet(target).count() == keyed_rows(log, key="cart:").count()


def test_keyed_tables_take_less_space_than_by_default(spark, small_root):
    def size(path):
        return sum(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))

    rows = keyed_rows(access_log(spark, small_root))
    exported, merged, plain = _target(spark), _target(spark), _target(spark)
    assert export_keyed(access_log(spark, small_root), exported)
    write_merged(spark, export_store(spark, small_root).limit(0), rows, merged)
    rows.write.parquet(plain)
    assert max(size(exported), size(merged)) < 0.85 * size(plain)
    assert sorted(spark.read.parquet(exported).collect(), key=str) == sorted(spark.read.parquet(plain).collect(), key=str)


def test_merge_keeps_other_rows_and_is_repeatable(spark, small_root):
    store = export_store(spark, small_root)
    new = keyed_rows(access_log(spark, small_root))
    once = merge_keyed(store, new, "2027-01-01 00:00:00")
    twice = merge_keyed(once, new, "2027-01-01 00:00:00")
    cols = [c for c in once.columns if c != "put_ts"]
    assert sorted(map(tuple, once.select(cols).collect()), key=str) == sorted(
        map(tuple, twice.select(cols).collect()), key=str)
    untouched = store.join(new.select("rowkey"), "rowkey", "left_anti")
    assert once.join(untouched, list(store.columns), "left_semi").count() == untouched.count()
    assert once.count() == untouched.count() + new.count()


def test_sql_cap(spark, small_root):
    register(access_log(spark, small_root))
    assert run_sql(spark, "select * from cache_log").count() == 1000
    assert run_sql(spark, "select * from cache_log limit 5").count() == 5
    assert run_sql(spark, "select * from cache_log LIMIT 2000").count() == 1000


def _share(values, v, strict=False):
    return sum(1 for x in values if (x < v if strict else x <= v)) / len(values)


def test_approximate_jobs_within_bounds(spark, small_root):
    log = access_log(spark, small_root).cache()
    try:
        exact = {(r.poolName, r.hour): r.n for r in log.groupBy(
            "poolName", F.timestamp_seconds(F.floor(F.col("time") / 3600) * 3600).alias("hour")).agg(
            F.count_distinct("key").alias("n")).collect()}
        est = {(r.poolName, r.hour): r.keys_est for r in distinct_keys_by_pool_hour(log).collect()}
        assert est.keys() == exact.keys()
        for k, n in exact.items():
            assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n

        lens = {}
        for r in log.where("len > 0").select("poolName", "len").collect():
            lens.setdefault(r.poolName, []).append(r.len)
        for r in value_len_quantiles(log).collect():
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                assert _share(lens[r.poolName], v) >= q - 0.01
                assert _share(lens[r.poolName], v, strict=True) <= q + 0.01

        ds = {}
        for r in first_get_delays(log).collect():
            ds.setdefault(r.poolName, []).append(r.d)
        for r in delay_quantiles(first_get_delays(log)).collect():
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                assert _share(ds[r.poolName], v) >= q - 0.01
                assert _share(ds[r.poolName], v, strict=True) <= q + 0.01

        n = log.count()
        counts = {r.key: r.c for r in log.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()}
        top = {r.key: r.est_rows for r in heavy_hitters(log).collect()}
        for k, c in counts.items():
            if c > 0.001 * n:
                assert k in top
            if c < 0.0005 * n:
                assert k not in top
        for k, e in top.items():
            assert abs(e - counts[k]) <= 0.0005 * n
    finally:
        log.unpersist()
