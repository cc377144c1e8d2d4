"""Exact duplicates: heavy hitters are settled map-side, the rest by an ordinary shuffle.

A digest that very many documents share would put its whole group into one
task. Each task therefore keeps a Misra-Gries summary of its digests; the
summed summaries name the frequent ones. Their winners are counted exactly,
broadcast (never more than ``hot`` rows) and applied where the rows are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachelens.llm.common import fresh_name, ids_first, stored

HOT_DIGESTS = 1000


def normalized(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def digest(text: Column) -> Column:
    return F.sha2(normalized(text), 256)


def summarize(counts: Counter, more: Counter, size: int) -> Counter:
    """Misra-Gries merge: at most ``size`` counters; each is too low by at most rows/(size + 1)."""
    counts.update(more)
    if len(counts) > size:
        cut = sorted(counts.values(), reverse=True)[size]
        counts = Counter({k: n - cut for k, n in counts.items() if n > cut})
    return counts


def frequent_digests(keyed: DataFrame, hot: int = HOT_DIGESTS) -> DataFrame:
    """At most ``hot`` digests, with every one that holds more than 2/(hot + 1) of the rows."""
    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            counts = summarize(counts, Counter(batch["digest"].tolist()), hot)
        yield pd.DataFrame({"digest": list(counts.keys()), "n": list(counts.values())}).astype({"digest": str, "n": "int64"})

    return (
        keyed.select("digest").mapInPandas(summary, "digest string, n bigint")
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .where("n > 1").orderBy(F.desc("n"), "digest").limit(hot).select("digest")
    )


def _winners(keyed: DataFrame, hot: int) -> DataFrame:
    """Exact group size and first row of the frequent digests."""
    frequent = F.broadcast(frequent_digests(keyed, hot))
    return keyed.join(frequent, "digest").groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min(ids_first("doc_id", "row")).alias("first"))


def copies(docs: DataFrame, text: str = "text", key: str = "doc_id", hot: int = HOT_DIGESTS) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256. The smallest id
    stays; a null id comes last, and of rows that repeat the smallest id one
    stays. A null text equals an empty one. Other columns are not read.
    """
    keyed = stored(docs.select(
        F.col(key).alias("doc_id"), digest(F.col(text)).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "exact_copies")
    winners = stored(_winners(keyed, hot), "exact_copies_hot")
    rest = keyed.join(F.broadcast(winners), "digest", "left_anti")
    groups = rest.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min(ids_first("doc_id", "row")).alias("first"))
    settled = keyed.join(F.broadcast(winners), "digest").unionByName(rest.join(groups, "digest"))
    return settled.select(
        "doc_id", F.col("first.k0v").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.k1v")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", hot: int = HOT_DIGESTS) -> DataFrame:
    """The documents, all columns, with one row per distinct text: the smallest id (null last).

    Rows of frequent digests that cannot win are dropped before the shuffle.
    """
    name, first = fresh_name(docs, "digest"), fresh_name(docs, "first_id")
    keyed = stored(docs.select(
        F.col(key).alias("doc_id"), digest(F.col(text)).alias("digest"), F.lit(0).alias("row")), "exact_copies")
    winners = stored(_winners(keyed, hot), "exact_copies_hot").select(
        F.col("digest").alias(name), F.col("first.k0v").alias(first))
    left = (
        docs.withColumn(name, digest(F.col(text))).join(F.broadcast(winners), name, "left")
        .where(F.col(first).isNull() | (F.col(key) == F.col(first))))
    order = Window.partitionBy(name).orderBy(F.col(key).asc_nulls_last())
    rank = fresh_name(docs, "copy_rank")
    return left.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).drop(name, first, rank)
