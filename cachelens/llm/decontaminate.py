"""Benchmark decontamination: documents that contain a window of a benchmark item.

A prefix-filtered set join. A window of ten words is the set of its five-word
shingles at their offsets, and a document contains it only if it has all of
them, so one shingle is a sufficient prefix: the rarest one, counted over all
documents. Documents meet windows on that shingle alone. The place of the
shingle fixes where the window would start, which must lie inside the document
(length and positional bounds), and the words there are compared one by one.
Everything runs as Spark expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import stored, without_rows

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Shingles of the benchmark that are broadcast at once; a larger benchmark takes several passes.
BROADCAST_SHINGLES = 2_000_000


def words(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters and digits and of all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _shingles(found: str, size: int, at: str) -> Column:
    """(at, shingle) of every run of ``size`` words in the array column ``found``."""
    word = F.col(found)
    return F.when(F.size(word) >= size, F.transform(
        F.sequence(F.lit(0), F.size(word) - size),
        lambda i: F.struct(i.alias(at), F.xxhash64(*[F.get(word, i + k) for k in range(size)]).alias("shingle")),
    )).otherwise(F.array().cast(f"array<struct<{at}:int,shingle:bigint>>"))


def windows(items: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """(item_id, window) for each run of ten words of an item; an item with fewer, but not none, is one window."""
    found = items.select(F.col(key).alias("item_id"), words(F.col(text)).alias("w")).where(F.size("w") > 0)
    return found.select("item_id", F.explode_outer(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1))),
        lambda i: F.slice("w", i, WINDOW_WORDS))).alias("window")).distinct()


def _window_shingles(found: DataFrame) -> DataFrame:
    """(window, shingle_at, shingle) of the distinct windows; a window under five words is one shingle."""
    size = F.size("window")
    kinds = [F.when(size == k, _shingles("window", k, "shingle_at")) for k in range(1, SHINGLE_WORDS)]
    shingles = F.coalesce(*kinds, _shingles("window", SHINGLE_WORDS, "shingle_at"))
    return found.select("window").distinct().select("window", shingles.alias("s")).select(
        "window", F.size("s").alias("n"), F.inline("s"))


def _hits(docs: DataFrame, shingles: DataFrame, sizes: list[int], bound: int) -> DataFrame:
    """Where documents have a shingle of the benchmark, with the words around it.

    Each document also has a row with a null place, so that it is in the table
    even without a hit.
    """
    parts = max(1, -(-shingles.count() // bound))
    reach = WINDOW_WORDS - SHINGLE_WORDS
    read = docs.select("doc_id", "text_key", "w", F.size("w").alias("n_words"), F.concat(*[
        _shingles("w", k, "at") for k in sizes], F.array(F.struct(F.lit(None).cast("int").alias("at"), F.lit(None).cast("bigint").alias("shingle")))).alias("s"))
    # explode_outer: for explode, Spark adds a filter on the array below it and splits the text once per word there
    exploded = read.select("doc_id", "text_key", "w", "n_words", F.explode_outer("s").alias("s")).select(
        "doc_id", "text_key", "w", "n_words", "s.at", "s.shingle")
    found = None
    for part in range(parts):
        some = shingles.where(F.pmod("shingle", F.lit(parts)) == part).withColumn("known", F.lit(True))
        hit = exploded.join(F.broadcast(some), "shingle", "left")
        hit = hit.where(F.col("known") | F.col("at").isNull()) if part == 0 else hit.where("known")
        hit = hit.select("doc_id", "text_key", "n_words", "at", "shingle", F.greatest(F.col("at") - reach, F.lit(0)).alias("from"),
                         F.slice("w", F.greatest(F.col("at") - reach, F.lit(0)) + 1, WINDOW_WORDS + reach).alias("around"))
        found = hit if found is None else found.unionByName(hit)
    return stored(found, "benchmark_hits")


def _covered(spans: Column) -> Column:
    """Number of places inside at least one of the (from, until) spans."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda acc, s: F.struct(
        F.greatest(acc["until"], s["until"]).alias("until"),
        (acc["n"] + F.greatest(s["until"] - F.greatest(acc["until"], s["from"]), F.lit(0))).alias("n")))["n"]


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                  item_text: str = "text", item_key: str = "item_id", broadcast: int = BROADCAST_SHINGLES) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, items, contaminated.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` has
    the sorted ids (as text) of the items whose windows occur. A null text has
    no words; a null item id is not listed, but its windows count.
    """
    found = stored(windows(benchmark, item_text, item_key), "benchmark_windows")
    shingles = stored(_window_shingles(found), "benchmark_shingles")
    sizes = sorted(r[0] for r in found.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect())
    read = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), words(F.col(text)).alias("w"))
    hits = _hits(read, shingles.select("shingle").distinct(), sizes, broadcast)
    places = hits.where("at is not null")

    rarity = places.groupBy("shingle").agg(F.count("*").alias("uses"))
    prefix = shingles.join(rarity, "shingle").groupBy("window", "n").agg(
        F.count("*").alias("present"), F.min_by(F.struct("shingle", "shingle_at"), F.struct("uses", "shingle_at")).alias("p"),
    ).where("present = n").select("window", F.size("window").alias("size"), "p.shingle", "p.shingle_at")
    start = F.col("at") - F.col("shingle_at")
    occurring = places.join(prefix, "shingle").where((start >= 0) & (start + F.col("size") <= F.col("n_words"))).where(
        F.slice("around", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.col("size")) == F.col("window"),
    ).select("doc_id", "text_key", "window", F.struct(start.alias("from"), (start + F.col("size")).alias("until")).alias("span"))
    occurring = stored(occurring, "benchmark_found")

    hit = occurring.groupBy("doc_id", "text_key").agg(_covered(F.collect_set("span")).alias("n_hit"))
    items = occurring.select("doc_id", "text_key", "window").distinct().join(found, "window").groupBy(
        "doc_id", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    marked = hit.join(items, hit["doc_id"].eqNullSafe(items["doc_id"]) & (hit["text_key"] == items["text_key"])).select(
        hit["doc_id"].alias("hit_id"), hit["text_key"].alias("hit_text"), "n_hit", "items")
    every = hits.where("at is null").select("doc_id", "text_key", "n_words")
    return every.join(marked, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_text")), "left").select(
        "doc_id", "text_key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, all columns, without those that contain a benchmark window."""
    found = contamination(docs, benchmark, text, key)
    return without_rows(docs, found.where("contaminated"), text, key)
