"""Phrase mining: word sequences that occur together far more often than their parts suggest.

Each task turns its texts into shards of a few million word ids and indexes a
shard by its Burrows-Wheeler order, deep enough for the longest phrase. All
phrases of one length are intervals of that order. The next length follows at
once for all of them: a phrase with one word more lies inside the interval of
its head (extension to the right), and it is a word in front of its tail
(extension to the left), so both give its interval and its count.

Counts are summed across shards, in two passes. The first counts single words
and pairs by a 64-bit hash and keeps the frequent ones in a bit table of fixed size.
The second drops pairs that the table doesn't have, since no frequent phrase
contains them, and counts what is left by its exact text. A full table lets more pairs
through, which costs time but changes no count.

The second pass needs few phrases, since a phrase that begins or ends with a common word
scores low: among n words, with an end that occurs f times, at most 1000 n / f. So it first
counts phrases with a rare word at an end, which tells the scores of all that have rare
words at both ends. Where enough of these score above the limit of all others, the list of
the language is complete. The other languages are counted again with all their phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachelens.llm.common import bit_table, listed, stored

LEAST = 100
MOST_WORDS = 5
TOP = 2000
#: Words with up to this many times the least occurrences are rare.
RARE = 64
#: Bytes of text in one shard, and of those split into words at once.
SHARD = 12 << 20
SLICE = 1 << 20
#: ASCII capitals become small letters, ends of pieces a full stop, tabs a space.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + b"." * 9 + b" ")


def numbered_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Word ids of a text, 0 where a piece ends, and the words, of which the first stands for 0."""
    text, at, parts = text.translate(_PLAIN), 0, [pa.array([b"."], pa.binary()).dictionary_encode()]
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        parts.append(pa.array(text[at:end].replace(b".", b" . ").split(), pa.binary()).dictionary_encode())
        at = end
    parts.append(parts[0])
    found = pa.chunked_array(parts).unify_dictionaries()
    return np.concatenate([x.indices.to_numpy() for x in found.chunks]).astype(np.int64), found.chunk(0).dictionary


class WordIndex:
    """The Burrows-Wheeler order of a text of word ids, as far as its first ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int):
        size, known, rank = len(ids), 1, ids
        padded = np.append(ids, np.zeros(depth, dtype=np.int64))
        while known < depth:  # the order of twice as many words follows from the ranks of their halves
            step = known if 2 * known <= depth else 1
            low = np.append(rank, np.zeros(step, dtype=np.int64))[step:] if step == known else padded[known:known + size]
            _, rank = np.unique(rank * (low.max(initial=0) + 1) + low, return_inverse=True)
            known += step
        self.order = np.argsort(rank, kind="stable")
        place = np.empty(size, dtype=np.int64)
        place[self.order] = np.arange(size)
        self.first = ids[self.order]
        self.after = np.append(place, size - 1)[self.order + 1]
        self.depth = depth

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, where each phrase occurs first in the order, count) for lengths up to ``depth``; none spans an id 0."""
        if not len(self.first):
            return
        new, inside = np.append(True, self.first[1:] != self.first[:-1]), self.first != 0
        for words in range(1, self.depth + 1):
            starts = np.flatnonzero(new)
            counts, within = np.diff(np.append(starts, len(new))), inside[starts]
            yield words, self.order[starts[within]], counts[within]
            tail = np.cumsum(new)[self.after]
            new = new | np.append(True, tail[1:] != tail[:-1])
            inside = inside & inside[self.after]


def _hashes(words: pa.Array, lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), dtype=np.uint64, count=len(words))


def _pairs(hashes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = hashes[left] * np.uint64(0x9E3779B97F4A7C15) + hashes[right]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """(lang, word ids, words) of texts of one language, about ``size`` bytes at a time; longer texts are cut where a piece ends."""
    held: dict[str, list[bytes]] = {}
    filled: dict[str, int] = {}

    def taken(lang: str) -> tuple[str, np.ndarray, pa.Array]:
        del filled[lang]
        return lang, *numbered_words(b".".join(held.pop(lang)))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text, at = text.as_py(), 0
            while at < len(text):
                end = len(text)
                if end - at > size:
                    found = min((x for x in (text.find(c, at + size) for c in (b".", b",", b"\n")) if x >= 0), default=-1)
                    end = found + 1 or end
                held.setdefault(lang, []).append(text[at:end])
                filled[lang] = filled.get(lang, 0) + end - at
                at = end
                if filled[lang] >= size:
                    yield taken(lang)
                elif sum(filled.values()) >= 2 * size:
                    yield taken(max(filled, key=filled.get))
    for lang in list(held):
        yield taken(lang)


def frequent_marks(texts: DataFrame, least: int, shard: int) -> DataFrame:
    """(mark, n): hash and count of every word and pair that occurs ``least`` times, and few others. Marks of words are odd."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in shards(batches, shard):
            hashes, one = _hashes(words, lang), np.uint64(1)
            for size, at, counts in WordIndex(ids, 2).phrases():
                marks = hashes[ids[at]] | one if size == 1 else _pairs(hashes, ids[at], ids[at + 1]) & ~one
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(counts)], ["mark", "n"])

    # dealt out first: within a task nearly all marks differ, so adding them up there gains nothing
    return texts.mapInArrow(counted, "mark bigint, n bigint").repartition("mark").groupBy("mark").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def thinned(ids: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The stretches of the text in which each pair of neighbours is marked in ``follows``, with a 0 after each."""
    kept = follows | np.append(False, follows[:-1])
    size = kept + (kept & ~follows).astype(np.int64)
    out = np.zeros(size.sum(), dtype=np.int64)
    out[(np.cumsum(size) - size)[kept]] = ids[kept]
    return out


def near(marked: np.ndarray, reach: int) -> np.ndarray:
    """Which places are at most ``reach`` places away from a marked one."""
    before = np.concatenate([np.zeros(reach + 1, dtype=np.int64), np.cumsum(marked), np.full(reach, np.count_nonzero(marked))])
    return before[2 * reach + 1:] > before[:len(marked)]


def phrase_counts(texts: DataFrame, frequent: Broadcast, rare: Broadcast | None, least: int, most: int, shard: int) -> DataFrame:
    """(lang, words, phrase, n, whole) of phrases of 1 to ``most`` words with ``least`` occurrences or more; 0 words: all word occurrences.

    ``frequent`` and ``rare`` are bit tables of words and pairs, and of words. With ``rare``, phrases of
    several words are those with a rare word at an end. ``whole`` ones have rare words at
    both ends, so all their beginnings and ends are counted too; without ``rare`` all are whole.
    """
    def rows(name: str, size: int, phrases: pa.Array, counts: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([name]).take(pa.array(np.zeros(len(counts), dtype=np.int8))), pa.array(np.full(len(counts), size, dtype=np.int32)),
            phrases.cast(pa.string()), pa.array(counts), pa.array(whole)], ["lang", "words", "phrase", "n", "whole"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, ids, words in shards(batches, shard):
            hashes, uses = _hashes(words, name), np.bincount(ids, minlength=len(words))
            yield rows(name, 0, pa.array([""]), np.array([uses[1:].sum()]), np.array([True]))
            known = listed(frequent.value, hashes)
            known[0] = False
            ends = known if rare is None else known & listed(rare.value, hashes)
            yield rows(name, 1, words.take(pa.array(np.flatnonzero(known))), uses[known], ends[known])
            close = known[ids] & near(ends[ids], most - 1)
            follows = np.append(close[:-1] & close[1:], False)
            at = np.flatnonzero(follows)
            follows[at] = listed(frequent.value, _pairs(hashes, ids[at], ids[at + 1]))
            ids = thinned(ids, follows)
            for size, at, counts in WordIndex(ids, most).phrases():
                if size > 1:
                    first, last = ends[ids[at]], ends[ids[at + size - 1]]
                    at, counts, whole = at[first | last], counts[first | last], (first & last)[first | last]
                    parts = [words.take(pa.array(ids[at + i])) for i in range(size)]
                    yield rows(name, size, pc.binary_join_element_wise(*parts, b" "), counts, whole)

    return texts.mapInArrow(counted, "lang string, words int, phrase string, n bigint, whole boolean").groupBy(
        "lang", "words", "phrase", "whole").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def scored(counts: DataFrame, top: int, among: str = "true") -> DataFrame:
    """The ``top`` phrases of each language by their counts (lang, words, phrase, n), of those that meet the condition ``among``."""
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    totals = counts.where("words = 0").select("lang", "n")
    parts = counts.where("words > 0")
    longer = phrases.where("words > 2")
    # what occurs as often in any longer phrase does so in one that has one word more
    inside = longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "a").unionByName(
        longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - words)").alias("phrase"), "a")).distinct()
    cuts = phrases.where(among).join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    every = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(F.broadcast(totals), "lang").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    best = every.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def unsettled(counts: DataFrame, best: DataFrame, top: int) -> DataFrame:
    """Languages (lang) in which a phrase that isn't ``whole`` may belong to the ``top`` ones."""
    limits = counts.where("words < 2").groupBy("lang").agg(
        F.expr("1000 * cast(max(if(words = 0, n, null)) as decimal(19, 0)) div min(if(words = 1 and not whole, n, null))").alias("limit")).where("limit is not null")
    above = best.join(F.broadcast(limits), "lang").where("score > limit").groupBy("lang").agg(F.count("*").alias("above"))
    return limits.join(above, "lang", "left").where(F.coalesce("above", F.lit(0)) < top).select("lang")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, most: int = MOST_WORDS,
                 top: int = TOP, shard: int = SHARD, rare: int = RARE) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A-Z count as small ones. Punctuation and line ends separate pieces of text,
    spaces and tabs words. A phrase has 2 to ``most`` words of one piece and
    occurs ``a`` >= ``least`` times. Cut into two parts that occur ``l`` and ``r``
    times, among ``n`` words, it scores floor(1000 a n / (l r)); the cut with the lowest score
    counts, the first of equal ones. A phrase that occurs only inside one
    longer phrase is left out. Equal scores go by ``a``, then by text.

    A null language is ``und``, a null text is empty; repeated rows count each
    time; other columns are not read. Without frequent phrases there are no rows.
    ``rare`` changes the work, not the result: see ``RARE``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = stored(frequent_marks(texts, least, shard), "frequent_marks")
    frequent = context.broadcast(bit_table(marks))
    few = context.broadcast(bit_table(marks.where((F.col("mark") % 2 != 0) & (F.col("n") <= rare * least))))
    counts = stored(phrase_counts(texts, frequent, few, least, most, shard), "phrase_counts")
    best = stored(scored(counts, top, "whole"), "collocations")
    again = stored(unsettled(counts, best, top), "unsettled_languages")
    if again.isEmpty():
        return best
    rest = phrase_counts(texts.join(F.broadcast(again), "lang", "left_semi"), frequent, None, least, most, shard)
    return best.join(F.broadcast(again), "lang", "left_anti").unionByName(scored(stored(rest, "phrase_counts"), top))
