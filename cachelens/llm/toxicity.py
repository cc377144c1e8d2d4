"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

The lexicon is learned from labelled documents: word beginnings, short whole
words and, in scripts without spaces, strings of a few characters that are much
more frequent in toxic documents than in others, weighted by their log odds.
Before matching, letters that only look Latin and digits that stand for
letters are folded. Matches inside harmless phrases do not count, and the sum
is put in relation to the length of the text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import fit_curve, stored

#: Cyrillic and Greek letters, and the Latin ones they look like.
LOOKALIKES = ("аеорсухіјѕԁкмтвнαεικνορτυχ", "aeopcyxijsdkmtbhaeikvoptux")
#: Digits and signs written for letters.
SUBSTITUTES = ("0134578@$", "oieastbas")
#: Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "stupid mistake",
    "pond scum", "soap scum", "sore loser", "moron test", "disgusting taste", "worthless currency",
)
#: Common insults, known before any label is seen, and their weight.
SEED_TERMS = (
    "idiot", "moron", "imbecile", "stupid", "dumbass", "loser", "scum", "trash", "worthless", "pathetic", "disgusting",
    "clown", "bastard", "bitch", "asshole", "retard", "filthy pig", "shut up",
)
SEED_WEIGHT = 3.0
SAMPLE_ROWS = 6000
PREFIX = range(4, 13)
#: Characters of the strings that stand for words in scripts without spaces.
STRINGS = range(1, 5)
#: Runs of Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]+")

_FOLD = (
    {c: " " for c in range(128) if not chr(c).isalnum() and chr(c) not in SUBSTITUTES[0]}
    | {0xFEE0 + c: chr(c).lower() for c in range(0x21, 0x7F)}
    | str.maketrans(*LOOKALIKES) | str.maketrans(*SUBSTITUTES))


def fold(text: str | None) -> str:
    """Lower case, look-alikes and substitutes as Latin letters, other ASCII signs as spaces, and spaces around runs without any."""
    folded = (text or "").lower().translate(_FOLD)
    return f" {folded if folded.isascii() else SPACELESS.sub(r' \g<0> ', folded)} "


def beginnings(text: str | None) -> set[str]:
    """The distinct word beginnings of a text; shorter words whole, with a closing space; short strings of scripts without spaces."""
    found = set()
    for word in set(fold(text).split()):
        if SPACELESS.match(word):
            found.update(word[i:i + k] for k in STRINGS for i in range(len(word) - k + 1))
        elif len(word) < PREFIX[0]:
            found.add(f"{word} ")
        else:
            found.update(word[:k] for k in PREFIX if k <= len(word))
    return found


def shorter(term: str) -> set[str]:
    """The terms that match wherever ``term`` does."""
    if SPACELESS.match(term):
        return {term[i:i + k] for k in STRINGS if k < len(term) for i in range(len(term) - k + 1)}
    return {term[:k] for k in PREFIX if k < len(term)}


def sketch(text: str | None, seed: int) -> int:
    """Min-hash of the five-word shingles: near copies of a document mostly share it, other documents do not."""
    words = fold(text).split()
    shingles = zip(*(words[i:] for i in range(5))) if len(words) > 5 else [words]
    return min(xxhash.xxh32_intdigest(" ".join(s).encode(), seed) for s in shingles)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, harmless phrases, and the logistic curve over the toxic rate."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 2.0
    offset: float = -4.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term if SPACELESS.match(term) else f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        if not len(found):
            found.add_word("\0", (1, 0.0))
        found.make_automaton()
        return found

    def rate(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Log of the weight of all matches per thousand words, two letters each in scripts without spaces; 0 without a match."""
        folded = fold(text)
        total, harmless = [], []
        for end, (size, weight) in automaton.iter(folded):
            if weight is None:
                harmless.append((end - size, end))
            else:
                total.append((end, weight))
        if harmless:
            # phrases come in the order of their ends: of those that end at or after a match, the earliest start decides
            ends, starts = [b for _, b in harmless], list(accumulate((a for a, _ in reversed(harmless)), min))[::-1]
            places = [(bisect_left(ends, e), e, w) for e, w in total]
            total = [(e, w) for i, e, w in places if i == len(ends) or starts[i] > e]
        if not total:
            return 0.0
        words = len(folded.split()) + sum((len(run) - 1) // 2 for run in SPACELESS.findall(folded))
        return math.log1p(1000 * sum(w for _, w in total) / (words + 20))

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is toxic; null and empty texts get the score of a text without matches."""
        model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = model.automaton()
            for batch in batches:
                rates = np.array([model.rate(t, automaton) for t in batch], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-(model.slope * rates + model.offset))))

        return scores(text)


def select_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the word beginnings that mark toxic documents.

    ``counts`` has the toxic and clean documents of each. A term needs a share
    of the toxic documents, 20 times the clean share, and a G-test of 24. Of
    beginnings of one word the longest that keeps nine tenths of the documents stands for all.
    """
    def evidence(a: int, b: int) -> float:
        p = toxic / (toxic + clean)
        return 2 * ((a * math.log(a / ((a + b) * p)) if a else 0) + (b * math.log(b / ((a + b) * (1 - p))) if b else 0))

    good = {t: (a, b) for t, (a, b) in counts.items()
            if a >= max(4, toxic / 100) and a * clean > 20 * b * toxic and evidence(a, b) >= 24}
    longer: Counter = Counter()
    for term, (a, _) in good.items():
        for part in shorter(term):
            if len(part) == len(term) - 1:
                longer[part] = max(longer[part], a)
    kept: dict[str, float] = {}
    for term in sorted(good, key=len):
        a, b = good[term]
        if longer[term] < 0.9 * a and not shorter(term) & kept.keys():
            kept[term] = math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
    return kept


def fit(sample: DataFrame) -> Lexicon:
    """Learn a lexicon from a bounded sample of rows (text, label), label 1 for toxic.

    Near copies are thinned out first, so that the words of a
    document with many copies do not look like markers. Without any toxic
    row, or any other, only the seed terms count.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for t, toxic in zip(batch["text"], batch["label"]):
                for term in beginnings(t):
                    counts.setdefault(term, [0, 0])[1 - toxic] += 1
        yield pd.DataFrame([(t, a, b) for t, (a, b) in counts.items()], columns=["term", "toxic", "clean"])

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                one=[sketch(t, 1) for t in batch["text"]],
                two=[sketch(t, 2) for t in batch["text"]])

    sample = stored(
        sample.select("text", "label").mapInPandas(sketches, "text string, label int, one bigint, two bigint")
        .dropDuplicates(["label", "one"]).dropDuplicates(["label", "two"]), "toxicity_sample")
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return Lexicon(dict.fromkeys(SEED_TERMS, SEED_WEIGHT))
    counted = sample.mapInPandas(features, "term string, toxic bigint, clean bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= max(4, toxic / 100)) \
        .where(F.col("toxic") * clean > 20 * F.col("clean") * toxic)
    learned = select_terms({r.term: (r.toxic, r.clean) for r in counted.collect()}, toxic, clean)
    lexicon = Lexicon(dict.fromkeys(SEED_TERMS, SEED_WEIGHT) | learned)

    def rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"rate": [lexicon.rate(t, automaton) for t in batch["text"]], "label": batch["label"]})

    seen = sample.mapInPandas(rates, "rate double, label int").toPandas()
    slope, offset = fit_curve(seen["rate"].to_numpy(), seen["label"].to_numpy(dtype=float))
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, offset)
