"""Mixing sources: sample documents so that tokens follow target shares of source, language and topic.

Iterative proportional fitting rakes the tokens of each (source, lang, topic)
cell until all three marginals meet their targets. A cell's documents are then
sampled with one probability, calibrated so that the expected tokens follow
the raked weights and add up to the wanted share of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import fresh_name, stored

DIMENSIONS = ("source", "lang", "topic")
#: Words that speak for a topic; a text without any is "general".
TOPICS = {
    "software": ("software", "license", "function", "password"),
    "finance": ("market", "invest", "bank", "price"),
    "health": ("health", "patient", "doctor", "disease"),
    "science": ("theory", "energy", "research", "experiment"),
}
KEEP = 0.5
FLATTEN = 0.7


def topic_of(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPICS) -> Column:
    """The topic with the most of its words in the text; the first of equal ones, "general" without any."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    found = [sum((F.contains(lower, F.lit(w)).cast("int") for w in words), F.lit(0)) for words in topics.values()]
    best = F.greatest(*found, F.lit(0))
    topic = F.lit("general")
    for name, n in reversed(list(zip(topics, found))):
        topic = F.when((n == best) & (n > 0), name).otherwise(topic)
    return topic


def tokens_of(text: Column) -> Column:
    """Words separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def with_targets(cells: DataFrame, dimension: str, wanted: Mapping[str, float] | None, flatten: float = FLATTEN) -> DataFrame:
    """The cells with the target share of their category: as wanted; categories not named divide the rest by their tokens.

    Without any wish the shares are tokens to the power ``flatten``, which
    lifts small categories and lowers large ones.
    """
    found = cells.groupBy(dimension).agg(F.sum("tokens").cast("double").alias("all"))
    if wanted is None:
        share = F.pow("all", F.lit(flatten))
    else:
        named = cells.sparkSession.createDataFrame([(c, float(x)) for c, x in wanted.items()], f"{dimension} string, wanted double")
        found = found.join(named, dimension, "left")
        given, others = found.agg(F.sum("wanted"), F.sum(F.when(F.col("wanted").isNull(), F.col("all")))).first()
        share = F.coalesce("wanted", F.col("all") * (max(0.0, 1 - (given or 0)) / max(others or 0, 1e-300)))
    total = found.agg(F.sum(share)).first()[0] or 1.0
    return cells.join(found.select(dimension, (share / total).alias(f"{dimension}_target")), dimension)


def rake(cells: DataFrame, rounds: int = 50, within: float = 1e-7) -> DataFrame:
    """The cells with ``cell_weight``, token weights summing to 1 whose marginals meet the targets as closely as they can.

    Weights stay in a table; each step sums them by one dimension and joins the
    sums back. Targets may contradict each other, as when the only source of a
    language is to give less than the language. Then each round pulls the weights to and fro alike, so rounds end when
    one leaves the weights where they were. ``off_target`` is the largest share by
    which a category of the cell still missed its target in the last round.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    columns = cells.columns
    cells = cells.withColumn("cell_weight", F.col("tokens") / F.lit(float(total)))
    for _ in range(rounds):
        cells = cells.withColumns({"off_target": F.lit(0.0), "last": F.col("cell_weight")})
        for d in DIMENSIONS:
            now, target = F.col("now"), F.col(f"{d}_target")
            cells = cells.join(cells.groupBy(d).agg(F.sum("cell_weight").alias("now")), d).select(
                *columns, "last", F.when(now > 0, F.col("cell_weight") * (target / now)).otherwise(0.0).alias("cell_weight"),
                F.greatest("off_target", F.abs(now - target)).alias("off_target"))
        cells = stored(cells, "mixture_weights")
        if (cells.agg(F.sum(F.abs(F.col("cell_weight") - F.col("last")))).first()[0] or 0) < within:
            break
    return cells.drop("last")


def with_probabilities(cells: DataFrame, keep: float = KEEP) -> DataFrame:
    """The cells with ``probability``, at most 1: expected tokens in proportion to the weights, and ``keep`` of all in sum.

    Cells that would need more than all their documents give all; the others
    make up for it. Each pass raises the common scale by what the full cells
    lack, until no further cell is full.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    rate, scale = F.col("cell_weight") * total / F.nullif("tokens", F.lit(0)), 0.0
    while True:
        full = rate * scale >= 1
        given, others = cells.where("tokens > 0").agg(
            F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("cell_weight")))).first()
        wanted = (keep * total - (given or 0)) / (others * total) if others else 0.0
        if wanted <= scale * (1 + 1e-12):
            break
        scale = wanted
    return cells.withColumn("probability", F.when(F.col("tokens") > 0, F.least(F.lit(1.0), rate * scale)).otherwise(keep))


def described(docs: DataFrame, text: str, key: str, topic: Column | None) -> dict[str, Column]:
    """What sampling needs to know of each document: its categories, tokens and a number from 0 to 1 drawn by hash."""
    known = {d: F.coalesce(F.col(d).cast("string"), F.lit("unknown")) for d in DIMENSIONS if d != "topic"}
    return known | {
        "topic": topic_of(F.col(text)) if topic is None else F.coalesce(topic.cast("string"), F.lit("general")), "n_tokens": tokens_of(F.col(text)),
        "draw": F.pmod(F.xxhash64(F.lit("mixture"), F.col(key), F.col(text)), F.lit(1 << 40)) / float(1 << 40)}


def rates(documents: DataFrame, keep: float, targets: Mapping[str, Mapping[str, float]] | None) -> DataFrame:
    """(source, lang, topic, cell_weight, off_target, probability) of each cell."""
    cells = stored(documents.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "mixture_tokens")
    aimed = cells
    for d in DIMENSIONS:
        aimed = with_targets(aimed, d, (targets or {}).get(d))
    return with_probabilities(rake(stored(aimed, "mixture_targets")), keep).select(
        *DIMENSIONS, "cell_weight", "off_target", "probability")


def mixed(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: float = KEEP,
          targets: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None) -> DataFrame:
    """One row per document: doc_id, source, lang, topic, n_tokens, cell_weight, off_target, probability, sampled.

    ``targets`` may name token shares per dimension, as {"lang": {"en": 0.6}}.
    ``topic`` is a column with the topic of a document, such as a classifier's
    label; without it a few English words decide, see ``topic_of``.
    A null source or language is the category "unknown". Texts without tokens
    are sampled with probability ``keep``. The draw is a hash of id and text,
    so a task that runs again decides alike and equal rows stay or go together.
    """
    known = stored(docs.select(F.col(key).alias("doc_id"), *[
        c.alias(n) for n, c in described(docs, text, key, topic).items()]), "mixture_cells")
    return known.join(rates(known, keep, targets), list(DIMENSIONS)).select(
        "doc_id", *DIMENSIONS, "n_tokens", "cell_weight", "off_target", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def sampled(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: float = KEEP,
            targets: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None) -> DataFrame:
    """The sampled documents, all columns; see ``mixed``."""
    known = described(docs, text, key, topic)
    found = rates(docs.select(*[known[n].alias(n) for n in (*DIMENSIONS, "n_tokens")]), keep, targets)
    cell, chance = fresh_name(docs, "cell"), fresh_name(docs, "chance")
    found = found.select(F.struct(*DIMENSIONS).alias(cell), F.col("probability").alias(chance))
    return docs.withColumn(cell, F.struct(*[known[d].alias(d) for d in DIMENSIONS])).join(found, cell).where(
        known["draw"] < F.col(chance)).drop(cell, chance)
