"""Value lives, gaps after misses, flushes, split keys and touches on hand-made logs."""

from pyspark.sql import functions as F

from cachelens.operators import servers, value_lives
from cachelens.sources.tables import session_log, typed_log
from tests.helpers import lines_frame

# Made-up capture lines, in write order: a is stored, grown, missed twice by two clients after its expiry and
# stored again with the same value; b is deleted unread; the first server is flushed in the second hour.
LOG = """10 10.0.0.1:11211 10.1.0.1:40000 set a:1 0 100 5 STORED 0 0 7
20 10.0.0.1:11211 10.1.0.1:40000 append a:1 0 0 3 STORED 0 0 8
30 10.0.0.1:11211 10.1.0.1:40000 set b 0 0 50 STORED 0 0 9
110 10.0.0.1:11211 10.1.0.1:40000 get a:1 0 0 0 END 0 0 -1
115 10.0.0.1:11211 10.1.0.2:40000 get a:1 0 0 0 END 0 0 -1
120 10.0.0.1:11211 10.1.0.1:40000 set a:1 0 0 5 STORED 0 0 7
130 10.0.0.1:11211 10.1.0.1:40000 append a:1 0 0 4 STORED 0 0 8
3700 10.0.0.1:11211 10.1.0.1:40000 set b 0 0 60 STORED 0 0 10
3710 10.0.0.1:11211 10.1.0.1:40000 delete b 0 0 0 DELETED 0 0 -1
7300 10.0.0.1:11211 10.1.0.1:40000 flush_all - 0 0 0 OK 0 0 -1
7300 10.0.0.1:11211 10.1.0.1:40000 get a:1 0 0 0 END 0 0 -1
7361 10.0.0.1:11211 10.1.0.1:40000 get a:1 0 0 0 END 0 0 -1
7362 10.0.0.2:11211 10.1.0.1:40000 set a:1 0 0 6 STORED 0 0 11""".splitlines()


# Made-up lines: c is read when its 10 seconds are over, and once before.
EXPIRED_LOG = """200 10.0.0.1:11211 10.1.0.1:40000 set c 0 10 5 STORED 0 0 7
209 10.0.0.1:11211 10.1.0.1:40000 get c 0 0 0 END 0 0 -1
210 10.0.0.1:11211 10.1.0.1:40000 get c 0 0 0 END 0 0 -1""".splitlines()


def log(spark, lines=LOG):
    return typed_log(lines_frame(spark, lines), spark.createDataFrame([(1, "p 10.0.0.1:11211,")], "line_no bigint, line string"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_access_patterns(spark):
    # the append, which sets no expire time, is the last store before the misses of a
    assert rows(value_lives.access_patterns(log(spark)).where("updates > 0")) == [
        ("a", 4, 0, 0.0, 3, 0, 1, 0), ("b", 0, 0, None, 2, 1, 0, 0)]
    assert rows(value_lives.access_patterns(log(spark, EXPIRED_LOG))) == [("c", 2, 0, 0.0, 1, 0, 0, 1)]


def test_miss_refills(spark):
    assert rows(value_lives.miss_refills(log(spark))) == [
        (11, "p", "10.0.0.1", 11211, "a:1", 2, 1, None), (4, "p", "10.0.0.1", 11211, "a:1", 2, 2, 10.0)]


def test_live_bytes_follow_growth_deletes_and_flushes(spark):
    found = value_lives.live_bytes_by_server_hour(log(spark)).withColumn("hour", F.unix_seconds("hour"))
    assert rows(found) == [("10.0.0.1", 11211, 0, 2, 59), ("10.0.0.1", 11211, 3600, 1, 9), ("10.0.0.1", 11211, 7200, 0, 0),
                           ("10.0.0.2", 11211, 7200, 1, 6)]


def test_flush_misses(spark):
    assert rows(servers.flush_misses(log(spark), minutes=3)) == [
        ("10.0.0.1", 11211, 0, 1, 1, 1.0), ("10.0.0.1", 11211, 1, 1, 1, 1.0), ("10.0.0.1", 11211, 2, 0, 0, 1.0)]


def test_split_keys(spark):
    assert rows(servers.split_keys(log(spark))) == [
        ("a:1", "10.0.0.1", 11211, 8, 2, 7361.0, True), ("a:1", "10.0.0.2", 11211, 1, 1, 7362.0, False)]


def test_touch_ttl_refresh(spark, tmp_path):
    # Made-up lines: the first touch extends s:1, the second shortens it; t is touched after its delete.
    lines = """10 10.0.0.1:1 10.1.0.1:4 set s:1 0 60 5 STORED 0 0 7
20 10.0.0.1:1 10.1.0.1:4 touch s:1 0 600 0 TOUCHED 0 0 -1
70 10.0.0.1:1 10.1.0.1:4 get s:1 0 0 0 VALUE 0 5 7
80 10.0.0.1:1 10.1.0.1:4 touch s:1 0 5 0 TOUCHED 0 0 -1
90 10.0.0.1:1 10.1.0.1:4 touch s:1 0 5 0 NOT_FOUND 0 0 -1
10 10.0.0.1:1 10.1.0.1:4 set t 0 60 5 STORED 0 0 7
11 10.0.0.1:1 10.1.0.1:4 delete t 0 0 0 DELETED 0 0 -1
12 10.0.0.1:1 10.1.0.1:4 touch t 0 0 0 TOUCHED 0 0 -1
10 10.0.0.1:1 10.1.0.1:4 get u 0 0 0 VALUE 0 5 7""".splitlines()
    lines_frame(spark, lines).select("line_id", "line").write.parquet(f"{tmp_path}/session_lines.parquet")
    assert rows(value_lives.touch_ttl_refresh(session_log(spark, str(tmp_path)))) == [("s", 3, 2, 1, 1), ("t", 1, 1, 0, 0)]
