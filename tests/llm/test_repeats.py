"""Repeated passages against a search that looks up every string of 50 bytes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cachelens.llm import repeats


def by_hand(rows):
    """(id, bytes, removed ranges, kept bytes) of each row, from a table of all strings."""
    rows = [(i, 1 << 62 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for _, place, data in rows:
        for at in range(len(data) - 49):
            s = data[at:at + 50]
            first[s] = min(first.get(s, place), place)
    result = []
    for i, place, data in rows:
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < place:
                gone[at:at + 50] = True
        ends = np.flatnonzero(np.diff(np.append(False, gone))).tolist()
        result.append((i, len(data), list(zip(ends[::2], ends[1::2])), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("busy", [repeats.BUSY, 3])
def test_equals_a_search_for_every_string(spark, monkeypatch, busy):
    monkeypatch.setattr(repeats, "BUSY", busy)
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice("abcdé ñ\n") for _ in range(n))
    shared = [text(n) for n in (30, 49, 50, 51, 80, 400)]
    rows = [(i, text(rng.randrange(90)) + rng.choice(shared) + text(rng.randrange(60)) + rng.choice(shared)) for i in range(60)]
    rows += [(70, "x" * 300), (71, "x" * 49), (72, "x" * 50 + "y"), (73, "ab" * 200), (74, "ba" * 100), (75, None), (76, ""),
             (None, shared[5]), (None, "x" * 60), (5, shared[5]), (80, rows[3][1]), (80, rows[3][1]), (81, rows[3][1])]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found), key=repr) == by_hand(rows)


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_blocks_do_not_change_the_strings_covered(monkeypatch):
    data = bytes(random.Random(1).choices(b"abc", k=1000))
    whole = repeats.string_anchors(np.frombuffer(data, dtype=np.uint8))
    monkeypatch.setattr(repeats, "BLOCK", 64)
    anchors, starts, stops = repeats.anchor_runs(data)
    assert np.array_equal(np.repeat(anchors, stops - starts), whole)


def test_documents_without_an_id_keep_their_own_anchors(spark):
    passages = ["".join(chr(97 + (i * i * (n + 3) + i // 7) % 26) for i in range(90)) for n in range(6)]
    docs = spark.createDataFrame(
        [(i, i, p.encode()) for i, p in enumerate(passages)] + [((1 << 62) - 1, 100 + i, f"{p} {i}".encode()) for i, p in enumerate(passages)],
        "doc bigint, text_key bigint, data binary")
    own = {r.text_key: set(repeats.anchor_runs(bytes(r.data))[0].tolist()) for r in docs.collect()}
    found = repeats.shared_anchors(docs).groupBy("doc", "text_key").agg(F.collect_set("anchor").alias("known")).collect()
    assert len(found) == 12 and all(r.known and set(r.known) <= own[r.text_key] for r in found)
