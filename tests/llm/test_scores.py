"""Learned scores on held-out texts and on odd rows. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from cachelens.llm import quality, toxicity
from cachelens.llm.common import labelled_sample

PLAIN = "the river and of old town market light morning water garden over under stone quiet road".split()


def labelled(spark, rows=400):
    rng = random.Random(1)
    data = []
    for i in range(rows):
        words = [rng.choice(PLAIN) + str(rng.randrange(30)) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[5:5] = [rng.choice(["grumblor", "grumblish", "snozzed"]), "idiot"]
        data.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(data, "doc_id bigint, text string, label int")


def test_toxic_terms_are_learned_and_folded(spark):
    lexicon = toxicity.fit(labelled(spark))
    assert "grumbl" in " ".join(lexicon.weights) and not any(w in lexicon.weights for w in PLAIN)
    filler = " ".join(PLAIN)
    texts = {"learned": f"{filler} grumblest", "digits": f"{filler} 1d10t", "look-alikes": f"{filler} іdіоt", "plain": filler,
             "phrase": f"{filler} the trash can", "empty": "", "null": None, "long": filler + " water" * 50_000}
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: r.score for r in rows.withColumn("score", lexicon.score(F.col("text"))).collect()}
    assert {k for k, v in got.items() if v >= 0.5} == {"learned", "digits", "look-alikes"}
    assert all(0 <= v <= 1 for v in got.values())


def test_short_words_and_scripts_without_spaces(spark):
    def rows(mark, others):  # made-up words and strings, no real insults
        return [(others(i, mark if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    rng = random.Random(2)
    letters = [chr(0x4E00 + i) for i in range(300)]
    chinese = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(200)]
    latin = [" ".join(rng.choice(PLAIN) + str(rng.randrange(30)) for _ in range(40)) for _ in range(200)]
    for mark, others, hit, miss in (
            ("zog", lambda i, m: f"{latin[i]} {m} {latin[i - 1]}", "you zog!", "you zogan"),
            ("바부", lambda i, m: f"{latin[i]} {m} {latin[i - 1]}", "너 바부.", "너 바람"),
            ("龘齉", lambda i, m: f"{chinese[i]}{m}{chinese[i - 1]}", f"{chinese[0][:9]}龘齉{chinese[1][:9]}", chinese[0])):
        lexicon = toxicity.fit(spark.createDataFrame(rows(mark, others), "text string, label int"))
        automaton = lexicon.automaton()
        assert lexicon.rate(hit, automaton) > 0 == lexicon.rate(miss, automaton), mark


def test_without_labels_the_seed_terms_count(spark):
    lexicon = toxicity.fit(labelled(spark).limit(0))
    rows = spark.createDataFrame([("you idiot",), ("you there",), (None,)], "text string")
    assert [r.s >= 0.5 for r in rows.select(lexicon.score(F.col("text")).alias("s")).collect()] == [True, False, False]


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)

    def prose(n=60):
        return " ".join(rng.choice(PLAIN) + rng.choice(["", "", ","]) for _ in range(n)).capitalize() + "."
    bad = [lambda: prose().upper().replace(" ", "!! "), lambda: " ".join(w for w in prose(12).split() for _ in range(9)),
           lambda: prose().replace(" ", "*** "), lambda: prose().replace(" ", " | ")]
    data = [(prose() if i % 4 else bad[i // 4 % 4](), int(i % 4 > 0)) for i in range(400)]
    model = quality.fit(spark.createDataFrame(data, "text string, label int"))
    texts = [prose(), prose(5000), *(b() for b in bad), "", None]
    got = [r.s for r in spark.createDataFrame([(t,) for t in texts], "text string").select(model.score(F.col("text")).alias("s")).collect()]
    assert [s >= 0.3 for s in got[:6]] == [True, True, False, False, False, False]
    assert all(0 <= s <= 1 for s in got)
    one_class = quality.fit(spark.createDataFrame([("a", 1)], "text string, label int"))
    assert spark.createDataFrame([("a",)], "text string").select(one_class.score(F.col("text")).alias("s")).first().s > 0.5


def test_harmless_phrases_cover_the_matches_they_touch():
    lexicon = toxicity.Lexicon({"idiot": 1.0, "fool": 2.0}, ("april fool", "fool proof idiot"))
    automaton = lexicon.automaton()
    assert lexicon.rate("an april fool", automaton) == 0 == lexicon.rate("fool proof idiot", automaton)
    assert lexicon.rate("an april fool and an idiot", automaton) > 0 < lexicon.rate("fool april fool", automaton)


def test_documents_may_have_a_column_label(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "theirs") for i in range(20)], "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, toxic int")
    found = labelled_sample(docs, labels, "toxic", 100)
    assert found.columns == ["text", "label"] and {r.label for r in found.collect()} == {1}
