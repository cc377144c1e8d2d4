"""Analytics over a small hand-made log whose answers were worked out by hand."""

import pytest

from cachelens.operators import histograms, metrics, runs, segments
from cachelens.operators.expire_fold import unique_expire_dist
from cachelens.sources.tables import typed_log
from tests.helpers import lines_frame

HAND_LOG = """1 10.0.0.1:11211 10.1.0.1:40000 get a 0 0 0 END 0 0 -1
2 10.0.0.1:11211 10.1.0.1:40000 set a 0 60 5 STORED 0 0 10
3 10.0.0.1:11211 10.1.0.1:40000 get a 0 0 0 VALUE 0 5 10
5 10.0.0.1:11211 10.1.0.1:40000 get a 0 0 0 VALUE 0 5 10
9 10.0.0.1:11211 10.1.0.1:40000 set a 0 60 5 STORED 0 0 10
12 10.0.0.1:11211 10.1.0.1:40000 delete a 0 0 0 DELETED 0 0 -1
13 10.0.0.1:11211 10.1.0.1:40000 get a 0 0 0 END 0 0 -1
20 10.0.0.1:11211 10.1.0.1:40000 set a 0 90 5 STORED 0 0 11
30 10.0.0.1:11211 10.1.0.1:40000 cas a 0 90 5 STORED 0 0 11
31 10.0.0.1:11211 10.1.0.1:40000 get a 0 0 0 VALUE 0 5 11
100 10.0.0.1:11211 10.1.0.1:40000 incr b 0 0 0 1 0 0 -1
104 10.0.0.1:11211 10.1.0.1:40000 incr b 0 0 0 2 0 0 -1
110 10.0.0.1:11211 10.1.0.1:40000 set b 0 60 3 STORED 0 0 5""".splitlines()


@pytest.fixture(scope="module")
def log(spark):
    pools = spark.createDataFrame([(1, "pool_a 10.0.0.1:11211,")], "line_no bigint, line string")
    return typed_log(lines_frame(spark, HAND_LOG), pools).cache()


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_counters(log):
    r = metrics.stats(log).first()
    assert (r.gets, r.gets_hits, r.deletes, r.deletes_hits, r.updates) == (5, 3, 1, 1, 7)
    assert r.gets_hit_rate == 0.6 and r.delete_hit_rate == 1.0


def test_histograms(log):
    assert pairs(histograms.value_len_dist(log)) == [(3, 1), (5, 7)]
    assert pairs(histograms.value_len_dist(log, unique=True)) == [(3, 1), (5, 2)]
    assert pairs(histograms.key_len_dist(log)) == [(1, 13)]
    assert pairs(histograms.key_len_dist(log, unique=True)) == [(1, 2)]
    assert pairs(histograms.expire_dist(log)) == [(60, 3), (90, 2)]
    assert pairs(unique_expire_dist(log)) == [(60, 1), (82, 1)]


def test_get_intervals(log):
    assert pairs(segments.nth_get_interval(log, 1)) == [(1.0, 2), (4.0, 1)]
    assert pairs(segments.nth_get_interval(log, 2)) == [(3.0, 1)]
    assert pairs(segments.last_get_interval(log)) == [(4.0, 1), (7.0, 1)]


def test_life_spans(log):
    assert pairs(segments.life_span(log)) == [(4.0, 1), (6.0, 1), (10.0, 1)]
    assert pairs(segments.life_span(log, all_segments=True)) == [
        (4.0, 1), (6.0, 1), (7.0, 1), (10.0, 1), (11.0, 1)]
    assert pairs(segments.life_benefit(log)) == [(4.0, 0), (6.0, 0), (7.0, 2), (10.0, 0), (11.0, 1)]
    assert pairs(segments.life_benefit(log, delete_ends_life=True)) == [
        (4.0, 0), (6.0, 0), (7.0, 2), (10.0, 0)]


def test_repeated_updates(log):
    assert pairs(runs.update_same_count(log)) == [(1, 1), (2, 1)]
    assert pairs(runs.update_same_count(log, skip_first=True)) == [(1, 2)]
    assert pairs(runs.update_same_interval(log)) == [(4.0, 1), (7.0, 1), (10.0, 1), (100.0, 1)]
    assert pairs(runs.update_same_interval(log, skip_first=True)) == [(4.0, 1), (7.0, 1), (10.0, 1)]
