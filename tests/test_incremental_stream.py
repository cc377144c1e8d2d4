"""Exactly-once loading: interrupted incremental runs, stream restarts, any batch split."""

import os
import uuid

from pyspark.sql import functions as F

from cachelens.operators.incremental import IncrementalLog
from cachelens.operators.segments import update_segments
from cachelens.session import shared_dir
from cachelens.sources.tables import capture_files, capture_lines, pool_file, typed_log
from cachelens.streaming import jobs
from cachelens.streaming.batches import read_batches
from tests.helpers import lines_frame, norm


def _fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_incremental_runs_with_a_stop(spark, small_root):
    lines, files, pools = capture_lines(spark, small_root), capture_files(spark, small_root), pool_file(spark, small_root)
    state = IncrementalLog(spark, _fresh(spark, "incremental"))
    times = sorted(r.arrived_at for r in files.where("closed_at is not null").select("arrived_at").collect())
    mid = times[len(times) // 2]
    state.load(lines, files, pools, as_of=mid, stop_before_commit=True)   # killed before commit
    assert state.table().count() == 0
    assert state.load(lines, files, pools, as_of=mid) is not None
    assert state.load(lines, files, pools, as_of=mid) is None             # rerun: nothing new
    state.load(lines, files, pools)
    got = state.table(keep_location=True)
    closed = files.where(F.col("closed_at").isNotNull()).select("file_id")
    want = typed_log(lines.join(closed, "file_id", "left_semi"), pools)
    assert got.count() == got.select("line_id").distinct().count()
    assert norm(got.drop("file_id", "line_no").toPandas()).equals(norm(want.toPandas()))
    open_ids = {r.file_id for r in files.where("closed_at is null").collect()}
    assert not open_ids & {r.file_id for r in got.select("file_id").distinct().collect()}


def _split_lines(spark, root, parts):
    """The capture lines written as several files, some rows out of time order across files."""
    d = _fresh(spark, "split")
    lines = capture_lines(spark, root)
    for i in range(parts):
        lines.where(F.pmod(F.col("line_id") * 7, F.lit(parts)) == i).write.parquet(f"{d}/part{i}")
    return d, [f"{d}/part{i}" for i in range(parts)]


def test_stream_ingest_and_segments_survive_restart(spark, small_root):
    pools = pool_file(spark, small_root)
    _, parts = _split_lines(spark, small_root, 4)
    watched = _fresh(spark, "watched")
    os.makedirs(watched)
    staging = _fresh(spark, "staging")
    os.makedirs(staging)
    out = _fresh(spark, "stream_out")
    ck_log, ck_seg, ck_min = f"{out}/ck_log", f"{out}/ck_seg", f"{out}/ck_min"

    def run_all():
        src = jobs.line_stream(spark, watched, files_per_batch=1)
        jobs.ingest_stream(src, pools, f"{out}/log", ck_log)
        jobs.segment_stream(jobs.line_stream(spark, watched, files_per_batch=1), pools, f"{out}/seg", ck_seg)
        jobs.minute_stats_stream(jobs.line_stream(spark, watched, files_per_batch=1), pools,
                                 f"{out}/min", ck_min)

    for upto in (2, 4):                       # stop after two files, restart with the rest
        for i in range(upto):
            p = f"{watched}/p{i}.parquet"
            if not os.path.exists(p):
                df = spark.read.parquet(parts[i]).coalesce(1)
                tmp = f"{staging}/t{i}"
                df.write.parquet(tmp)
                f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
                os.link(f"{tmp}/{f}", p)
        run_all()

    lines = capture_lines(spark, small_root)
    batch = typed_log(lines, pools)
    got = jobs.read_stream_log(spark, f"{out}/log")
    assert got.count() == got.select("line_id").distinct().count()
    assert norm(got.toPandas()).equals(norm(batch.toPandas()))
    segs = jobs.read_segments(spark, f"{out}/seg")
    assert norm(segs.toPandas()).equals(norm(update_segments(batch).toPandas()))
    stats = jobs.read_minute_stats(spark, f"{out}/min")
    assert norm(stats.toPandas()).equals(norm(jobs.minute_counts(batch).toPandas()))


def test_segment_stream_computes_only_buckets_with_new_rows(spark):
    """A late row changes its own bucket's stretches; the numbers of later segments still move up."""
    def line(time, command):
        result = "STORED 0 0 7" if command == "set" else "VALUE 0 5 7"
        return f"{time} 10.0.0.1:1 10.1.0.1:4 {command} hot 0 0 5 {result}"

    watched, out = _fresh(spark, "watched"), _fresh(spark, "late_out")
    pools = spark.createDataFrame([(1, "p 10.0.0.1:1,")], "line_no bigint, line string")
    batches = [[line(t, "set") for t in range(0, 8000, 1000)], [line(2500, "set"), line(2500.5, "get"), line(7000.5, "get")]]
    for batch in batches:
        lines_frame(spark, batch).coalesce(1).write.mode("append").parquet(watched)
        jobs.segment_stream(jobs.line_stream(spark, watched), pools, out, f"{out}/checkpoint")
    computed = read_batches(spark, f"{out}/spans", jobs._SPAN_SCHEMA).where("batch_id = 1")
    assert {r.b for r in computed.collect()} == {2500, 7000}
    found = {r.seg: (r.ut, r.gets, r.nu) for r in jobs.read_segments(spark, out).collect()}
    assert len(found) == 9 and found[4] == (2500.0, 1, 3000.0) and found[9] == (7000.0, 1, None)
