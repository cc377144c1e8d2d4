"""Exact and near duplicates against brute force on small tables with odd rows."""

import hashlib
import random
import re

import numpy as np

from cachelens.llm import exact_dedup, simhash
from cachelens.llm.components import components

SCHEMA = "doc_id bigint, text string, digest string, first string"


def rows(texts):
    return [(i, t, "x", None) for i, t in enumerate(texts)]


def test_copies_match_grouping_by_text(spark):
    data = rows(["a  b", "a\tb", None, "", " ", "b a"] * 3 + ["hot"] * 40)
    data += [(None, "a b", None, None), (None, "alone", None, None), (7, "a\nb", None, None), (1, "a b", None, None)]
    random.Random(3).shuffle(data)
    got = exact_dedup.copies(spark.createDataFrame(data, SCHEMA).repartition(4), hot=2).collect()
    assert len(got) == len(data)
    groups = {}
    for i, t, *_ in data:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    expected = {hashlib.sha256(t.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids))
                for t, ids in groups.items()}
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == expected
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(expected)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_one_row_of_each_text_stays(spark):
    data = rows(["x y", "x  y", None, "", "z"] * 5) + [(0, "x y", None, None), (None, "z", None, None), (None, "q", None, None)]
    docs = spark.createDataFrame(data, SCHEMA)
    kept = exact_dedup.without_copies(docs, hot=1)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 2), (False, 4), (True, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copies(docs).count() == 0
    assert exact_dedup.without_copies(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.without_near_duplicates(docs).count() == 0


def brute_groups(values, budget):
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= budget:
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {v: root(v) for v in values}


def test_trie_join_finds_all_close_fingerprints(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:60]:
        for _ in range(rng.randrange(1, 6)):
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                v ^= 1 << bit
            values.add(v)
    dense = rng.getrandbits(64)  # a dense group: all settings of seven bits
    values |= {dense ^ m << 20 for m in range(128)} | {0, 2**64 - 1}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "print bigint"), 4)
    found = {r.node % 2**64: r.root % 2**64 for r in components(links).collect()}
    expected = brute_groups(values, 4)
    same = {}
    for v, r in expected.items():
        same.setdefault(r, set()).add(v)
    got = {}
    for v in values:
        got.setdefault(found.get(v, v), set()).add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, same.values()))


def plain_fingerprint(text):
    import xxhash
    words = [w for w in re.split(r"[ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choice("alpha beta gamma delta Épée eta THETA iota".split()) + str(rng.randrange(40))
                     for _ in range(300)) for _ in range(6)]
    texts = base + [b.replace("alpha1 ", "alpha2 ", 1) for b in base] + [b.upper() for b in base[:2]]
    texts += [None, "", " \n", "one", "one two three", "a b c d", "a b c d e"]
    data = rows(texts) + [(None, base[0], None, None), (3, "same id other text", None, None)]
    docs = spark.createDataFrame(data, SCHEMA)
    prints = [plain_fingerprint(t) for _, t, *_ in data]
    group = brute_groups(set(prints), 4)
    first = {}
    for (i, *_), p in zip(data, prints):
        if i is not None:
            first[group[p]] = min(first.get(group[p], i), i)
    got = sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted((str(i), f"{p:016x}", first[group[p]]) for (i, *_), p in zip(data, prints))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
