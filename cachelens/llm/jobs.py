"""Jobs over a folder of text tables: each takes (spark, root) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.llm import (
    chat, decontaminate, exact_dedup, manifest, mixture, ngram_join, pages, phrases, pii, quality, repeats, simhash, toxicity,
)
from cachelens.llm.common import held_out, labelled_sample


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays of its group of equal texts."""
    return exact_dedup.copies(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def _scored(documents: DataFrame, score: Column, cut: float) -> DataFrame:
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= cut).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents = table(spark, root, "documents")
    lexicon = toxicity.fit(labelled_sample(documents, table(spark, root, "labels"), "toxic", toxicity.SAMPLE_ROWS))
    return _scored(documents, lexicon.score(F.col("text")), 0.5)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words lie in windows of benchmark items, and of which items."""
    found = decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its cell of the mixture, the probability to sample it, and whether it was."""
    return mixture.mixed(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    documents = table(spark, root, "documents")
    model = quality.fit(labelled_sample(documents, table(spark, root, "labels"), "quality", quality.SAMPLE_ROWS))
    return _scored(documents, model.score(F.col("text")), 0.3)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its personal data: counts of the basic kinds and the places of all."""
    found = pii.personal_data(table(spark, root, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE],
        F.sha2(pii.listed(of(*pii.BASE)), 256).alias("base_sha256"), pii.listed(F.col("found")).alias("spans"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.page_texts(table(spark, root, "pages"))


def chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation with its recovered role, rendered for training."""
    return chat.formatted(table(spark, root, "conversations"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it an earlier document has, and a digest of the rest."""
    return repeats.without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tampering_drill(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of all documents, and a drill: half of them lose their line breaks, and the proofs must show which."""
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest.proofs(table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], {"text": joined})
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", "./", ""), 256).alias("proof_sha256"),
                        "folded_root", "verified")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of word shingles and its group of documents that share nine tenths of them."""
    return ngram_join.similar(table(spark, root, "documents"))
