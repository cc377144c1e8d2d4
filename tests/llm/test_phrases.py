"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from cachelens.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def plain(rows, least, most, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, most + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = []
    frequent = {k: a for k, a in counts.items() if a >= least}
    inside = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
              if j - i < len(p) and counts[lang, p[i:j]] == a}
    for (lang, p), a in frequent.items():
        if len(p) > 1 and (lang, p) not in inside:
            n = total[lang]
            cuts = [(1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], n))
    found.sort()
    ranks, out = Counter(), []
    for lang, score, a, p, left, right, n in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], p.decode(), -a, left, right, n, -score))
    return out


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(8)
    words = "The of and New York City in Straße é\x00 x-ray a".split(" ")
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "!"]) for _ in range(rng.randrange(40)))
        rows.append((text + rng.choice(["", " new york city", " in the city of new york"]), rng.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", None), ("  ", "fr"), ("..", "fr"), ("the", "fr")] + [("same words in every copy", "fr")] * 9
    rows.append(("over and over " * 400 + ". and out", "en"))
    docs = spark.createDataFrame([(i, t, lang, "clash", None) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    for shard in (500, phrases.SHARD):
        got = sorted(map(tuple, phrases.collocations(docs, least=6, top=40, shard=shard).collect()))
        assert got == plain(rows, 6, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_only_phrases_near_rare_words_are_counted_where_they_fill_the_list(spark, monkeypatch):
    rng, tables = random.Random(3), {}
    common, rows = "the of and to in a is".split(), []
    for i in range(600):
        words = [rng.choice(common) for _ in range(30)]
        words[rng.randrange(20):0] = [f"new{i % 30}", f"york{i % 30}"] + [f"city{i % 30}"] * rng.randrange(2)
        rows.append((" ".join(words), "en"))
    rows += [(" ".join(rng.choice(common) for _ in range(30)), "de") for _ in range(100)]  # no rare words
    docs = spark.createDataFrame([(i, t, lang, "clash", None) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    keep = phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda df, job: tables.setdefault((job, len(tables)), keep(df, job)))
    got = sorted(map(tuple, phrases.collocations(docs, least=6, top=20, rare=5).collect()))
    assert got == plain(rows, 6, 5, 20)
    first, again = [t for (job, _), t in tables.items() if job == "phrase_counts"]
    assert {r.lang for r in again.select("lang").distinct().collect()} == {"de"}
    assert first.where("words > 1").count() > 0
    assert all({p[0], p[-1]} - set(common) for p in (r.phrase.split() for r in first.where("words > 1").collect()))


def test_places_near_marked_ones():
    marked = np.random.default_rng(4).random(200) < 0.03
    for reach in (0, 1, 4, 300):
        assert phrases.near(marked, reach).tolist() == [bool(marked[max(0, i - reach):i + reach + 1].any()) for i in range(200)]
    assert phrases.near(marked[:0], 4).tolist() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3 * 10**12 + 7, 8 * 10**13 + 1, 4 * 10**12 + 9, 5 * 10**12 + 3
    counts = spark.createDataFrame([("en", 2, "p q", a), ("en", 1, "p", left), ("en", 1, "q", right), ("en", 0, "", n)],
                                   "lang string, words int, phrase string, n bigint")
    assert phrases.scored(counts, 10).first().score == 1000 * a * n // (left * right)


def test_index_counts_phrases_of_each_length():
    ids = np.random.default_rng(2).integers(0, 4, 500)
    ids[-1] = 0
    for depth in (1, 2, 3, 5):
        for size, at, counts in phrases.WordIndex(ids, depth).phrases():
            runs = [tuple(ids[i:i + size]) for i in range(len(ids) - size + 1)]
            assert {tuple(ids[i:i + size]): n for i, n in zip(at, counts)} == Counter(r for r in runs if 0 not in r)
    assert list(phrases.WordIndex(ids[:0], 5).phrases()) == []
