"""Raking and calibrated sampling, and the whole pipeline on small made-up tables."""

import importlib
import os
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cachelens.llm import mixture

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_rake_meets_all_marginals(spark):
    rng = np.random.default_rng(1)
    cells = spark.createDataFrame([(s, g, t, int(rng.integers(1, 1000))) for s in "abc" for g in "xy" for t in "pq"],
                                  "source string, lang string, topic string, tokens bigint")
    targets = {"source": {"a": .5, "b": .3, "c": .2}, "lang": {"x": .9, "y": .1}, "topic": {"p": .4, "q": .6}}
    for d, target in targets.items():
        cells = mixture.with_targets(cells, d, target)
    raked = mixture.rake(cells)
    found = mixture.with_probabilities(raked, 0.05).toPandas()
    for d, target in targets.items():
        assert np.allclose(found.groupby(d)["cell_weight"].sum(), pd.Series(target), atol=1e-6)
    tokens, chance = found["tokens"].to_numpy(dtype=float), found["probability"].to_numpy()
    assert np.isclose((chance * tokens).sum(), 0.05 * tokens.sum()) and chance.max() < 1
    assert np.allclose(chance * tokens / (chance * tokens).sum(), found["cell_weight"])
    most = mixture.with_probabilities(raked, 0.7).toPandas()
    tokens, chance = most["tokens"].to_numpy(dtype=float), most["probability"].to_numpy()
    assert np.isclose((chance * tokens).sum(), 0.7 * tokens.sum()) and chance.max() == 1


def test_contradicting_targets_settle(spark):
    # the only German source is to give a tenth, German a half
    docs = spark.createDataFrame([(i, "some words", s, g, t) for i, (s, g, t) in enumerate([("de_wiki", "de", "x"), ("web", "en", "x"), ("news", "en", "y")] * 20)],
                                 "doc_id bigint, text string, source string, lang string, about string")
    targets = {"source": {"de_wiki": 0.1}, "lang": {"de": 0.5}}
    cells = mixture.mixed(docs, keep=0.3, targets=targets, topic=F.col("about")).select("source", "topic", "cell_weight", "off_target").distinct().toPandas()
    assert set(cells["topic"]) == {"x", "y"} and np.isclose(cells["cell_weight"].sum(), 1)
    assert np.isclose(cells["off_target"].max(), 0.4, atol=0.11)
    rounds = []
    stored = mixture.stored
    try:
        mixture.stored = lambda df, job: rounds.append(job) or stored(df, job)
        mixture.rates(docs.selectExpr("source", "lang", "about as topic", "2 as n_tokens"), 0.3, None)
    finally:
        mixture.stored = stored
    assert rounds.count("mixture_weights") < 50


def test_more_sources_than_fit_one_table_of_cells(spark):
    docs = spark.range(210_000).selectExpr("id as doc_id", "'some words' as text", "concat('site', id, '.example') as source", "'en' as lang")
    got = mixture.mixed(docs, keep=0.2).agg(F.count("*"), F.avg("probability"), F.sum("cell_weight")).first()
    assert got[0] == 210_000 and np.allclose(got[1:], (0.2, 1))


def test_sampled_tokens_follow_the_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words here "), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), F.lit(None).cast("string").alias("lang"),
        F.lit("x").alias("cell"), F.lit(1).alias("mix"))
    got = mixture.mixed(docs, keep=0.2, targets={"source": {"big": 0.5}})
    tokens = {r.source: r.n for r in got.where("sampled").groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(tokens["big"] / sum(tokens.values()) - 0.5) < 0.03
    assert abs(sum(tokens.values()) / 80_000 - 0.2) < 0.02
    kept = mixture.sampled(docs, keep=0.2)
    assert kept.columns == docs.columns and 0 < kept.count() < 8000


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id bigint, text string, source string, lang string"
    rows = spark.createDataFrame([(None, None, None, None), (1, "", "a", "en"), (1, "", "a", "en"), (2, "w " * 9999, "a", None)], schema)
    assert mixture.mixed(rows).count() == 4
    assert mixture.mixed(rows.limit(0)).count() == 0 and mixture.sampled(rows.limit(0)).count() == 0


def test_pipeline_keeps_the_columns(spark, small_root):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    kept = pipeline.run(spark, small_root)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.select("doc_id").distinct().count() == kept.count()


@pytest.mark.parametrize("index", range(5))
def test_stages_take_empty_tables(spark, small_root, index):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    assert pipeline.STAGES[index][1](spark, docs, small_root).count() == 0
