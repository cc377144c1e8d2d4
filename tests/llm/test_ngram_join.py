"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from cachelens.llm import ngram_join

SCHEMA = "doc_id bigint, text string, mark string, root int"


def plain_set(text):
    words = [w for w in re.split(r"[ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    return frozenset(tuple(words[i:i + 3]) for i in range(len(words) - 2)) or frozenset([tuple(words)] if words else [])


def grouped(sets, percent):
    """For each set, the first place that links lead to."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def varied(rng, size, alphabet):
    """Sets in families that differ a little, around the similarity that counts."""
    sets = []
    for _ in range(12):
        base = rng.sample(range(alphabet), size)
        for _ in range(rng.randrange(1, 12)):
            kept = [x for x in base if rng.random() > rng.choice([0, 0.03, 0.08])]
            sets.append(frozenset(kept + [rng.randrange(alphabet) for _ in range(rng.randrange(1 + size // 15))]) or frozenset([1]))
    return sets


@pytest.mark.parametrize("percent", [80, 90, 100])
@pytest.mark.parametrize("size, alphabet", [(2, 6), (10, 14), (11, 500), (60, 70), (300, 400)])
def test_search_and_parts_find_every_link(size, alphabet, percent):
    rng, values = random.Random(size), np.random.default_rng(3).integers(0, 1 << 64, alphabet, dtype=np.uint64)
    sets = sorted(varied(rng, size, alphabet), key=len)
    hashed = [np.sort(values[list(s)]) for s in sets]
    group = list(range(len(sets)))
    for a, b in ngram_join.links(hashed, percent):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == grouped(sets, percent)
    parts = [set(ngram_join.part_keys(s, percent).tolist()) for s in hashed]
    for i, a in enumerate(sets):
        assert all(parts[i] & parts[j] for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b))


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "two one", "one two three", "é É", "x" * 3_000_000]
    for _ in range(25):
        words = [f"{rng.choice('abcXYZ')}{rng.randrange(30)}" for _ in range(rng.choice([4, 12, 25, 120, 400]))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)] + [(None, texts[12], None, None), (12, texts[12], None, None), (None, None, None, None)]
    sets = [plain_set(r[1]) for r in rows]
    group = grouped(sets, 90)
    first = {}
    for (i, *_), g in zip(rows, group):
        if i is not None:
            first[g] = min(first.get(g, i), i)
    expected = sorted((str(i), len(s), first.get(g)) if s else (str(i), 0, i) for (i, *_), s, g in zip(rows, sets, group))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for grams in (300, ngram_join.TASK_GRAMS):
        got = ngram_join.similar(docs, grams=grams).collect()
        assert sorted(((str(r.doc_id), r.n_shingles, r.component_id) for r in got), key=str) == sorted(expected, key=str)
    assert ngram_join.similar(docs.limit(0)).count() == 0
