"""Loads without usable lines, text files, failfast, alerts over batches, and results that must not depend on join plans."""

import datetime
import glob
import gzip
import os
import uuid

import pytest

from cachelens.operators import ingest, runs, segments
from cachelens.operators.incremental import IncrementalLog
from cachelens.plans import counters, streams
from cachelens.session import shared_dir
from cachelens.sources.textfiles import load_capture_files
from cachelens.streaming import jobs
from tests.helpers import lines_frame, log_frame

GOOD = "1778500000.5 10.20.1.11:11211 10.30.1.7:40512 set item:1:a 1 300 10 STORED 0 0 5"
POOLS = ["shop 10.20.1.11:11211,"]


def folder(spark, name):
    path = f"{shared_dir(spark)}/tests/{name}/{uuid.uuid4().hex}"
    os.makedirs(path)
    return path


def pools(spark):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(POOLS)], "line_no bigint, line string")


def test_repeated_updates_do_not_depend_on_joins(spark):
    rows = [(t // 4, "set", f"k{t % 3}", 5, 7 + (t // 40) % 2, 60, "STORED") for t in range(900)]
    log = log_frame(spark, rows)
    want = {}
    for key in ("k0", "k1", "k2"):
        before, run, counts = (-1, 0), 0, {}
        for t, value in sorted((r[0], r[4]) for r in rows if r[2] == key):
            same = (value, 5) == before
            run += not same
            counts[run] = counts.get(run, 0) + same
            before = (value, 5)
        want.update({(key, r): n for r, n in counts.items()})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = runs.update_runs(log).collect()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert {(r.key, r.run): r.cnt for r in found} == want


def test_refused_stores_have_no_ttl_and_unknown_results_are_no_misses(spark):
    log = log_frame(spark, [(1, "set", "a:1", 5, 7, 60, "STORED"), (2, "set", "a:1", 5, 8, 60, "NOT_STORED"),
                            (3, "get", "b:1", 0, -1, 0, ""), (4, "get", "b:1", 0, -1, 0, "END")])
    fit = segments.key_ttl_fit(log).first()
    assert (fit.updates, fit.updates_with_ttl) == (2, 1)
    causes = segments.get_miss_causes(log).first()
    assert (causes.gets, causes.misses, causes.cold_misses) == (2, 1, 1)


def test_capture_without_a_usable_line(spark):
    root = folder(spark, "unusable")
    lines = lines_frame(spark, ["# notice", "", "short line"])
    lines.write.parquet(f"{root}/capture_lines.parquet")
    pools(spark).write.parquet(f"{root}/pool_file.parquet")
    assert counters.gets(spark, root).first()[0] == 0
    assert ingest.ingest(spark, lines, pools(spark), f"{root}/out").count() == 0
    now = datetime.datetime(2026, 5, 12)
    files = spark.createDataFrame([(0, now, now)], "file_id bigint, closed_at timestamp, arrived_at timestamp")
    state = IncrementalLog(spark, f"{root}/state")
    state.load(lines, files, pools(spark))
    assert state.table().count() == 0
    jobs.ingest_stream(jobs.line_stream(spark, f"{root}/capture_lines.parquet"), pools(spark), f"{root}/log", f"{root}/ck")
    assert jobs.read_stream_log(spark, f"{root}/log").count() == 0
    jobs.segment_stream(jobs.line_stream(spark, f"{root}/capture_lines.parquet"), pools(spark), f"{root}/segments", f"{root}/ck2")
    assert jobs.read_segments(spark, f"{root}/segments").count() == 0


def test_nothing_is_loaded_before_it_arrived(spark, small_root):
    assert streams.ingest_capture_incremental(spark, small_root, as_of=datetime.datetime(2020, 1, 1)).count() == 0


def test_a_bad_minute_is_told_once(spark):
    root = folder(spark, "alerts")
    error = "1778500000.5 10.20.1.11:11211 10.30.1.7:40512 get a:1 0 0 0 SERVER_ERROR 0 0 -1"
    for part in range(3):
        lines_frame(spark, [error] * 4).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if part:  # one batch, then two more files in a run that goes on from the checkpoint
            jobs.error_alert_stream(jobs.line_stream(spark, f"{root}/in", files_per_batch=1), pools(spark), f"{root}/out", f"{root}/ck")
    assert [(r.errors, r.requests) for r in jobs.read_error_alerts(spark, f"{root}/out").collect()] == [(12, 12)]
    assert jobs.sent_alerts(spark, f"{root}/out").count() == 1


def test_text_files_by_list_and_glob(spark):
    root = folder(spark, "text")
    with open(f"{root}/a.log", "w") as f:
        f.write(GOOD + "\r\n# notice\n")
    for name in ("b1", "b2"):
        with gzip.open(f"{root}/{name}.log.gz", "wt") as f:
            f.write(GOOD + "\n\n")
    with open(f"{root}/pools", "w") as f:
        f.write("\n".join(POOLS))
    log = load_capture_files(spark, f"{root}/a.log, {root}/b*.gz", f"{root}/pools", failfast=True).collect()
    assert [(r.time, r.poolName, r.key, r.value) for r in log] == [(1778500000.5, "shop", "item:1:a", 5)] * 3
    assert sorted(os.path.basename(r.file) for r in log) == ["a.log", "b1.log.gz", "b2.log.gz"]


@pytest.mark.parametrize("bad", [GOOD.replace("1778500000.5", "soon"), GOOD.replace(":11211", "")])
def test_failfast_stops_at_a_bad_time_or_address(spark, bad):
    root = folder(spark, "failfast")
    for name, lines in (("a.log", [GOOD, bad]), ("pools", POOLS)):
        with open(f"{root}/{name}", "w") as f:
            f.write("\n".join(lines))
    assert load_capture_files(spark, f"{root}/a.log", f"{root}/pools").count() >= 1
    with pytest.raises(Exception, match="bad time or address"):
        load_capture_files(spark, f"{root}/a.log", f"{root}/pools", failfast=True).collect()


def test_time_filters_read_only_their_hours(spark, small_root, capfd):
    from cachelens.plans import selections
    selections.time_window(spark, small_root).explain()
    plan = capfd.readouterr().out
    assert "PartitionFilters: [isnotnull(hour" in plan


def test_each_task_writes_its_own_rows_of_every_hour(spark):
    root = folder(spark, "hours")
    before = spark.conf.get(ingest.OPEN_FILES_SETTING)
    ingest.write_log(spark.range(0, 8, 1, 2).selectExpr("id", "id % 2 * 3600D AS time"), f"{root}/log")
    assert [len(glob.glob(f"{root}/log/hour={hour}/*.parquet")) for hour in (0, 3600)] == [2, 2]
    assert spark.read.parquet(f"{root}/log").groupBy("hour").count().orderBy("hour").collect() == [(0, 4), (3600, 4)]
    assert spark.conf.get(ingest.OPEN_FILES_SETTING) == before


def test_a_task_of_a_log_write_reads_little_input(spark):
    root = folder(spark, "little")
    spark.range(0, 100, 1, 100).selectExpr("id", "0D AS time").write.parquet(f"{root}/in")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    ingest.write_log(spark.read.parquet(f"{root}/in"), f"{root}/log")
    # opening a file counts as 4 MB of input
    files = spark.read.parquet(f"{root}/log").groupBy("_metadata.file_name").count().collect()
    assert sum(r["count"] for r in files) == 100 and max(r["count"] for r in files) <= 8
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
