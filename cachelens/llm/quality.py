"""Text quality by naive Bayes support vectors over n-grams of word shapes.

A word's shape says which kinds of characters it has, in order, or that it
repeats the word before it; n-grams of shapes show shouting, symbol litter,
broken tables and stuttering in any language. Each n-gram is an indicator
scaled by the log ratio of its counts in good and bad texts, and a linear
hinge-loss model over these is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import fit_curve

SAMPLE_ROWS = 6000
LONGEST = 3
CACHED_SHAPES = 200_000


def shape(word: str) -> str:
    """Runs of capitals as A, small letters as a, digits as 0; other characters as they are, each run once."""
    found = ""
    for c in word:
        kind = ("A" if c.isupper() else "a") if c.isalpha() else "0" if c.isdigit() else c
        if not found.endswith(kind):
            found += kind
    return found


def ngrams(text: str | None, shapes: dict[str, str]) -> set[tuple[str, ...]]:
    """The distinct shape n-grams, up to three words long, of a whole text. ``shapes`` caches words."""
    words = (text or "").split()
    if len(shapes) > CACHED_SHAPES:
        shapes.clear()
    found = []
    last = None
    for word in words:
        if word == last:
            found.append("=")
        else:
            known = shapes.get(word)
            if known is None:
                known = shapes[word] = shape(word)
            found.append(known)
            last = word
    return {g for n in range(1, LONGEST + 1) for g in set(zip(*(found[i:] for i in range(n))))}


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-grams and the logistic curve from their sum to a probability."""

    weights: dict[tuple[str, ...], float]
    slope: float
    offset: float

    def margin(self, text: str | None, shapes: dict[str, str]) -> float:
        return sum(self.weights.get(g, 0.0) for g in ngrams(text, shapes))

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is good; null and empty texts score as texts without any n-gram."""
        model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            shapes: dict[str, str] = {}
            for batch in batches:
                margins = np.array([model.margin(t, shapes) for t in batch], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -500, 500))))

        return scores(text)


def descend(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 0.1, epochs: int = 30) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled indicators, by dual coordinate descent.

    ``rows`` has the features of each text, ``labels`` are -1 or 1. The last
    weight belongs to a constant feature.
    """
    weight, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    norms = np.array([np.square(scale[r]).sum() for r in rows])
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            values = scale[rows[i]]
            gradient = labels[i] * (weight[rows[i]] @ values) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                weight[rows[i]] += (new - alpha[i]) * labels[i] * values
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4 * cost:
            break
    return weight * scale


def fit(sample: DataFrame, least: int = 3) -> QualityModel:
    """Learn from a bounded sample of rows (text, label), label 1 for good.

    N-grams of fewer than ``least`` texts are left out. With one class only,
    every text gets that class's share.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes: dict[str, str] = {}
        for batch in batches:
            yield pd.DataFrame({"grams": [["\t".join(g) for g in ngrams(t, shapes)] for t in batch["text"]], "label": batch["label"]})

    seen = sample.select("text", "label").mapInPandas(features, "grams array<string>, label int").toPandas()
    labels = seen["label"].to_numpy(dtype=float)
    if len(set(labels)) < 2:
        return QualityModel({}, 0.0, 0.0 if not len(labels) else (4.0 if labels[0] else -4.0))
    uses = Counter(g for grams in seen["grams"] for g in grams)
    place = {g: i for i, g in enumerate(sorted(g for g, n in uses.items() if n >= least))}
    rows = [np.array([*(place[g] for g in grams if g in place), len(place)]) for grams in seen["grams"]]
    good, bad = np.ones(len(place) + 1), np.ones(len(place) + 1)
    for row, label in zip(rows, labels):
        (good if label else bad)[row] += 1
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    ratio[-1] = 1.0
    weight = descend(rows, ratio, 2 * labels - 1)
    slope, offset = fit_curve(np.array([weight[r].sum() for r in rows]), labels)
    return QualityModel({tuple(g.split("\t")): float(weight[i]) for g, i in place.items() if weight[i]},
                        slope, offset + slope * float(weight[-1]))
