"""Busiest key per server minute, client error shares, expire-time fit and miss causes on hand-made logs."""

import pytest
from pyspark.sql import functions as F

from cachelens.operators import profiles, segments
from cachelens.sources.tables import typed_log
from tests.helpers import lines_frame

# Made-up capture lines. Minute 0 of the first server ties keys x and y at two
# requests each, next to two keyless ``stats`` lines; the second server is not
# in the pool file, so its rows fall to the default pool.
TRAFFIC_LOG = """1 10.0.0.1:11211 10.1.0.1:40000 get x 0 0 0 VALUE 0 5 10
2 10.0.0.1:11211 10.1.0.1:40000 get y 0 0 0 END 0 0 -1
3 10.0.0.1:11211 10.1.0.2:40000 get y 0 0 0 SERVER_ERROR 0 0 -1
4 10.0.0.1:11211 10.1.0.1:40000 stats - 0 0 0 END 0 0 -1
5 10.0.0.1:11211 10.1.0.1:40000 stats - 0 0 0 END 0 0 -1
6 10.0.0.1:11211 10.1.0.2:40000 get x 0 0 0 VALUE 0 5 10
61 10.0.0.2:11211 10.1.0.2:40000 get z 0 0 0 END 0 0 -1
62 10.0.0.2:11211 10.1.0.2:40000 get z 0 0 0 END 0 0 -1
63 10.0.0.2:11211 10.1.0.2:40000 set z 0 0 5 SERVER_ERROR 0 0 7
64 10.0.0.2:11211 10.1.0.1:40000 get w 0 0 0 END 0 0 -1""".splitlines()

# Made-up capture lines for expire-time fit: s:1 is read 70 s after a 60 s
# TTL, then read once early in a 1000 s TTL; s:2 has no TTL; t is set with an
# absolute expire 3,000,000 s ahead and never read.
TTL_LOG = """100 10.0.0.1:11211 10.1.0.1:40000 set s:1 0 60 5 STORED 0 0 10
110 10.0.0.1:11211 10.1.0.1:40000 get s:1 0 0 0 VALUE 0 5 10
170 10.0.0.1:11211 10.1.0.1:40000 get s:1 0 0 0 END 0 0 -1
200 10.0.0.1:11211 10.1.0.1:40000 set s:1 0 1000 5 STORED 0 0 11
250 10.0.0.1:11211 10.1.0.1:40000 get s:1 0 0 0 VALUE 0 5 11
300 10.0.0.1:11211 10.1.0.1:40000 set s:2 0 0 5 STORED 0 0 12
310 10.0.0.1:11211 10.1.0.1:40000 get s:2 0 0 0 VALUE 0 5 12
400 10.0.0.1:11211 10.1.0.1:40000 set t 0 3000400 5 STORED 0 0 13""".splitlines()


def typed(spark, lines):
    pools = spark.createDataFrame([(1, "pool_a 10.0.0.1:11211,")], "line_no bigint, line string")
    return typed_log(lines_frame(spark, lines), pools)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_hot_key_ties_break_by_key_and_skip_keyless_rows(spark):
    got = profiles.hot_key_share_by_minute(typed(spark, TRAFFIC_LOG)).select(
        "serverIp", F.unix_seconds("minute"), "requests", "keys", "top_key", "top_key_requests",
        F.round("top_key_share", 9))
    assert rows(got) == sorted([("10.0.0.1", 0, 6, 2, "x", 2, round(1 / 3, 9)),
                                ("10.0.0.2", 60, 4, 2, "z", 3, 0.75)], key=str)


def test_client_error_share(spark):
    got = rows(profiles.client_error_share(typed(spark, TRAFFIC_LOG)).select(
        "clientIp", "poolName", "requests", "errors", "error_share", "gets", "get_errors", "updates",
        "update_errors", "first_error", "last_error"))
    assert got == sorted([
        ("10.1.0.1", "pool_a", 4, 0, 0.0, 2, 0, 0, 0, None, None),
        ("10.1.0.2", "pool_a", 2, 1, 0.5, 2, 1, 0, 0, 3.0, 3.0),
        ("10.1.0.2", "default", 3, 1, 1 / 3, 2, 0, 1, 1, 63.0, 63.0),
        ("10.1.0.1", "default", 1, 0, 0.0, 1, 0, 0, 0, None, None),
    ], key=str)


def test_key_ttl_fit(spark):
    got = {r.family: r for r in segments.key_ttl_fit(typed(spark, TTL_LOG)).collect()}
    s, t = got["s"], got["t"]
    assert (s.updates, s.updates_with_ttl, s.avg_ttl, s.min_ttl, s.max_ttl, s.read_values) == (3, 2, 530.0, 60.0,
                                                                                                1000.0, 3)
    assert s.avg_first_get == pytest.approx(70 / 3) and s.avg_last_get == pytest.approx(130 / 3)
    assert (s.max_last_get, s.ttl_too_short, s.ttl_too_long, s.ttl_too_short_share, s.ttl_too_long_share) == (
        70.0, 1, 1, 0.5, 0.5)
    assert (t.updates, t.updates_with_ttl, t.avg_ttl, t.read_values, t.avg_first_get, t.max_last_get) == (
        1, 1, 3000000.0, 0, None, None)
    assert (t.ttl_too_short, t.ttl_too_long, t.ttl_too_short_share, t.ttl_too_long_share) == (0, 1, 0.0, 1.0)


# Made-up capture lines, one miss of every cause: k1 is read before any store
# (cold), within its 100 s TTL (evicted) and after it (expired); k2 is read
# after a delete, then after a store with a negative expire; k3's get fails;
# k4 carries an absolute expire; k5's only store attempt was refused.
MISS_LOG = """10 10.0.0.1:11211 10.1.0.1:40000 get k1 0 0 0 END 0 0 -1
20 10.0.0.1:11211 10.1.0.1:40000 set k1 0 100 5 STORED 0 0 10
30 10.0.0.1:11211 10.1.0.1:40000 get k1 0 0 0 VALUE 0 5 10
40 10.0.0.1:11211 10.1.0.1:40000 get k1 0 0 0 END 0 0 -1
130 10.0.0.1:11211 10.1.0.1:40000 get k1 0 0 0 END 0 0 -1
140 10.0.0.1:11211 10.1.0.1:40000 set k2 0 0 5 STORED 0 0 11
150 10.0.0.1:11211 10.1.0.1:40000 delete k2 0 0 0 DELETED 0 0 -1
160 10.0.0.1:11211 10.1.0.1:40000 get k2 0 0 0 END 0 0 -1
170 10.0.0.1:11211 10.1.0.1:40000 set k2 0 -1 5 STORED 0 0 12
175 10.0.0.1:11211 10.1.0.1:40000 get k2 0 0 0 END 0 0 -1
180 10.0.0.1:11211 10.1.0.1:40000 get k3 0 0 0 SERVER_ERROR 0 0 -1
3000190 10.0.0.1:11211 10.1.0.1:40000 set k4 0 3000240 5 STORED 0 0 13
3000200 10.0.0.1:11211 10.1.0.1:40000 get k4 0 0 0 END 0 0 -1
3000250 10.0.0.1:11211 10.1.0.1:40000 get k4 0 0 0 END 0 0 -1
260 10.0.0.1:11211 10.1.0.1:40000 add k5 0 0 5 NOT_STORED 0 0 14
270 10.0.0.1:11211 10.1.0.1:40000 get k5 0 0 0 END 0 0 -1""".splitlines()


def test_get_miss_causes(spark):
    got = segments.get_miss_causes(typed(spark, MISS_LOG)).collect()
    assert [tuple(r) for r in got] == [("pool_a", 10, 8, 2, 1, 3, 2, 15.0, 0.25)]
