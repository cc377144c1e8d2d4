"""Distinct counts from hourly sketches against exact ones."""

from pyspark.sql import functions as F

from cachelens.operators import unique_counts
from cachelens.plans import approx, export
from cachelens.session import new_output_dir
from cachelens.sources.tables import access_log


def close(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_every_range_is_close_to_the_exact_count(spark, data_root):
    root = f"{data_root}/sf0.01"
    log = access_log(spark, root).select("poolName", F.floor(F.col("time") / 3600).alias("h"), "key", "value", "len").toPandas()
    got = approx.unique_counts_any_range(spark, root).toPandas()
    assert len(got) == 4 * len(log[["poolName", "h"]].drop_duplicates())
    got = got.assign(h=got.last_hour.astype("datetime64[s]").astype("int64") // 3600)
    for r in got.sample(120, random_state=1).itertuples():
        rows = log[(log.poolName == r.poolName) & (log.h <= r.h) & (log.h > r.h - r.hours)]
        assert r.rows == len(rows)
        assert close(r.keys_est, rows.key.nunique())
        assert close(r.values_est, len(rows[rows.len > 0][["value", "len"]].drop_duplicates()))


def test_lines_can_be_added(spark, small_root):
    log, path = access_log(spark, small_root), new_output_dir(spark, "unique_counts")
    for part in (0, 1):
        unique_counts.add_lines(log.where(F.col("line_id") % 2 == part), path)
    got = unique_counts.counts_between(spark.read.parquet(path), "2026-05-11 03:00:00", "2026-05-12 10:00:00").collect()
    exact = log.where(F.floor(F.col("time") / 3600).between(1778468400 // 3600, 1778580000 // 3600)).groupBy("poolName").agg(
        F.count("*").alias("rows"), F.count_distinct("key").alias("keys")).collect()
    exact = {r.poolName: r for r in exact}
    assert got and {r.poolName: r.rows for r in got} == {p: r.rows for p, r in exact.items()}
    assert all(close(r.keys_est, exact[r.poolName]["keys"]) for r in got)


def test_export_to_a_writer_returns_every_row(spark, small_root):
    assert export.export_to_writer(spark, small_root).count() == access_log(spark, small_root).count()
