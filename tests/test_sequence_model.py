"""Segment, run and fold operators against a plain-Python restatement on random logs.

The random logs have many equal times on one key, one very hot key, and
tiny ordering buckets so that keys span many buckets.
"""

import random

import pytest

from cachelens.operators import runs, segments
from cachelens.operators.expire_fold import folded_expire
from cachelens.schema import ORDER_COLUMNS
from tests.helpers import log_frame

UPDATES = ("set", "add", "incr", "decr", "cas", "replace")


def is_update(c):
    return c.startswith(UPDATES)


def make_rows(seed, n=1500):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        t = rnd.randint(0, 400) / rnd.choice([1, 2, 4])
        cmd = rnd.choice(["get", "gets", "set", "incr", "cas", "delete", "append", "touch"])
        length = rnd.choice([0, 5, 7])
        value = rnd.choice([-1, 10, 11])
        expire = rnd.choice([0, 60, 90, 300])
        result = rnd.choice(["VALUE", "END", "STORED"])
        rows.append((t, cmd, key, length, value, expire, result))
    return rows


def order(r):
    t, cmd, key, length, value, expire, result = r
    return (t, cmd, result, length, value, expire)


def model_segments(rows):
    out = {}
    by_key = {}
    for r in rows:
        if r[1].startswith("get") or is_update(r[1]):
            by_key.setdefault(r[2], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=order)
        segs = []
        for r in rs:
            if is_update(r[1]):
                segs.append([r[0], 0, None, []])
            elif segs:
                s = segs[-1]
                s[1] += 1
                s[2] = r[0] if s[2] is None else max(s[2], r[0])
                s[3].append(r[0])
        for i, s in enumerate(segs):
            nu = segs[i + 1][0] if i + 1 < len(segs) else None
            out[(key, i + 1)] = (s[0], s[1], s[2], nu, tuple(s[3]))
    return out


def model_runs(rows, skip_first):
    out = {}
    by_key = {}
    for r in rows:
        if is_update(r[1]):
            by_key.setdefault(r[2], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=order)
        pv, pl = (None, None) if skip_first else (-1, 0)
        run, cnts = 0, {}
        for r in rs:
            same = pv is not None and r[4] == pv and r[3] == pl
            if not same:
                run += 1
            cnts[run] = cnts.get(run, 0) + (1 if same else 0)
            pv, pl = r[4], r[3]
        top = max(cnts)
        for k, c in cnts.items():
            out[(key, k)] = (c, k < top)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_segments_match_model(spark, seed):
    rows = make_rows(seed)
    log = log_frame(spark, rows)
    got = {(r.key, r.seg): (r.ut, r.gets, r.lg, r.nu)
           for r in segments.update_segments(log, bucket_seconds=7.0).collect()}
    want = {k: v[:4] for k, v in model_segments(rows).items()}
    assert got == want
    firsts = segments.nth_gets(log, 3, bucket_seconds=7.0).collect()
    got_n = sorted((r.key, r.ut, r.n, r.time) for r in firsts)
    want_n = sorted((k[0], v[0], i + 1, g) for k, v in model_segments(rows).items()
                    for i, g in enumerate(v[4][:3]))
    assert got_n == want_n


@pytest.mark.parametrize("skip_first", [False, True])
def test_runs_match_model(spark, skip_first):
    rows = make_rows(3)
    got = {(r.key, r.run): (r.cnt, r.closed)
           for r in runs.update_runs(log_frame(spark, rows), skip_first, bucket_seconds=5.0).collect()}
    assert got == model_runs(rows, skip_first)


def test_expire_fold_matches_model(spark):
    rows = [r for r in make_rows(4, 3000)]
    want = {}
    for key in {r[2] for r in rows}:
        xs = sorted((order(r), r[5]) for r in rows if r[2] == key and 0 < r[5] <= 300)
        if not xs:
            continue
        e = xs[0][1]
        for _, x in xs[1:]:
            e = (e + x) // 2
        want[key] = e
    log = log_frame(spark, rows)
    for chunk, fan_in in [(9, 2), (10, 4), (None, 256)]:
        got = {r.key: r.expire for r in folded_expire(log, max_exp=300, chunk=chunk, fan_in=fan_in,
                                                      bucket_seconds=3.0).collect()}
        assert got == want, (chunk, fan_in)


def test_order_columns_are_the_documented_ones():
    assert ORDER_COLUMNS == ["time", "command", "result", "len", "value", "expire"]
