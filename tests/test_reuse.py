"""Reuse distances against counting the keys between two accesses one by one."""

import random

import numpy as np

from cachelens.operators import reuse
from tests.helpers import log_frame


def test_weights_below_match_comparing_all_points():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 7, 64, 200):
        x, y, w = (rng.integers(0, 12, size) for _ in range(3))
        expected = [int(w[(x < a) & (y < b)].sum()) for a, b in zip(x, y)]
        assert reuse.weight_below(x, y, w).tolist() == expected


def plain_distances(keys):
    seen, found = {}, []
    for i, key in enumerate(keys):
        found.append(len(set(keys[seen[key] + 1:i])) if key in seen else None)
        seen[key] = i
    return found


def accesses(keys):
    return [(i // 3, "get", key, 0, 0, 0, "END") for i, key in enumerate(keys)]


def test_distances_match_counting_keys(spark):
    rng = random.Random(7)
    keys = [rng.choice(["hot", f"k{rng.randrange(60)}", f"new{i}", f"k{rng.randrange(5)}"]) for i in range(400)]
    log = log_frame(spark, accesses(keys) + [(5, "stats", "", 0, 0, 0, "")])
    expected = sorted(plain_distances(keys), key=str)
    for blocks in ({}, {"block": 16, "joined": 2, "last": 3}):
        got = reuse.reuse_distances(log, bucket_seconds=10, **blocks).collect()
        assert sorted((r.distance for r in got), key=str) == expected


def test_hit_rate_by_cache_size(spark):
    got = reuse.reuse_distance(log_frame(spark, accesses("abbaca"))).orderBy("cache_keys").collect()
    assert [(r.cache_keys, r.accesses, r.hit_rate) for r in got] == [(1, 1, 1 / 6), (2, 2, 3 / 6)]
    assert reuse.reuse_distance(log_frame(spark, accesses("a")).limit(0)).count() == 0


def test_keys_are_summed_up_by_hour(spark, monkeypatch):
    widths, bucket = [], reuse.time_bucket
    monkeypatch.setattr(reuse, "time_bucket", lambda width: widths.append(width) or bucket(width))
    reuse.reuse_distances(log_frame(spark, accesses("abba")))
    assert widths == [1.0, 3600.0]  # a pool has rows in every second, most keys do not
