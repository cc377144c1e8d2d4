"""Benchmark overlap against a brute-force search on small tables with odd rows."""

import random
import re

from cachelens.llm import decontaminate

DOCS = "doc_id bigint, text string, w string, window string"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item, t in items:
        item_words = words(t)
        size = min(10, len(item_words))
        for i in range(len(item_words) - size + 1) if size else ():
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == item_words[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_overlap_matches_brute_force(spark):
    rng = random.Random(2)
    vocabulary = "a b c d Été über x1 y2 z3 the".split()

    def some(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.choice([3, 9, 10, 11, 25]))) for i in range(12)]
    items += [(20, items[4][1]), (21, None), (22, ""), (23, "Solo"), (4, some(14)), (24, "solo two, three FOUR")]
    docs = [(i, some(rng.randrange(0, 200)), None, None) for i in range(20)]
    docs += [(30 + i, f"{some(15)}; {t} -- {some(9)} {(t or '').upper()}", None, None) for i, (_, t) in enumerate(items)]
    docs += [(90, None, None, None), (91, "", None, None), (None, items[0][1], None, None), (1, "solo", None, None), docs[25]]
    table = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for broadcast in (1000, 20):
        got = decontaminate.contamination(table, benchmark, broadcast=broadcast).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in got) == sorted(
            (str(i), *brute(t, items)) for i, t, *_ in docs)
    clean = decontaminate.decontaminated(table, benchmark)
    assert clean.columns == table.columns
    assert clean.count() == sum(brute(t, items)[1] == 0 for _, t, *_ in docs)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", None, None)], DOCS), spark.createDataFrame([], "item_id bigint, text string")
    assert [r.n_hit for r in decontaminate.contamination(docs, none).collect()] == [0]
    assert decontaminate.contamination(docs.limit(0), none).count() == 0
