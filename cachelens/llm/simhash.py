"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are joined with themselves as a binary trie. Two nodes are
walked down together, the bits in which their prefixes differ are added up,
and a pair is dropped once it is over its error budget. To spread the trie
over tasks the 64 bits are cut into ``budget + 1`` blocks and the trie is
built once for each block in the leading place. Of any two fingerprints within
the budget, at least one such rotation has no more than its fair share of the
errors in every leading stretch of blocks (the cyclic pigeonhole principle):
none in the first block, so tasks only need the fingerprints that share it,
and few in the next ones, so most node pairs end early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import ids_first, stored, without_rows
from cachelens.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats included; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 100_000):
        part = hashes[i:i + 100_000]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, print) per document; text_key tells rows with one id and different texts apart."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "text_key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(
        F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).mapInArrow(prints, f"doc_id {kind}, text_key bigint, print bigint")


def blocks_of(parts: int) -> list[int]:
    """Lengths of ``parts`` blocks that together have 64 bits."""
    return [64 // parts + (i < 64 % parts) for i in range(parts)]


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by)) if by else x


class Forest:
    """Union-find over array positions; roots are the smallest positions."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges [low, high), and the number of the range it is in."""
    size = high - low
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which], which


def trie_links(values: np.ndarray, blocks: list[int], budget: int) -> np.ndarray:
    """Root position of each of the sorted, distinct ``values`` once all close pairs are linked.

    Only pairs that agree in the first block count; see the module text. A trie
    node is the range of values that share a prefix. When all remaining bits fit
    into the budget, the two ranges are linked as a star instead of pair by pair.
    """
    ends = np.cumsum(blocks)
    allowed = [int(budget * (1 + np.searchsorted(ends, depth)) // len(blocks)) for depth in range(1, 65)]
    forest = Forest(len(values))
    ones: dict[int, np.ndarray] = {}  # by depth: how many of the values before a position have that bit
    lead = values >> np.uint64(64 - blocks[0])
    starts = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
    stops = np.append(starts[1:], len(values))
    many = stops - starts > 1
    starts, stops = starts[many], stops[many]
    todo = [(blocks[0], np.stack([starts, stops, starts, stops, np.zeros_like(starts)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        near = pairs[4] + 64 - depth <= budget
        if near.any():
            a, b, c, d, _ = pairs[:, near]
            for low, high in ((a, b), (c, d)):
                at, which = _spread(low, high)
                forest.link(at, a[which])
            pairs = pairs[:, ~near]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if single.any():
            a, c = pairs[0, single], pairs[2, single]
            close = np.bitwise_count(values[a] ^ values[c]) <= budget
            forest.link(a[close], c[close])
            pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.append(0, np.cumsum(bit.astype(np.int64)))
        count = ones[depth]
        a, b, c, d, e = pairs
        ab, cd = b - (count[b] - count[a]), d - (count[d] - count[c])
        other = a != c
        found = np.concatenate([
            np.stack([a, ab, c, cd, e]), np.stack([ab, b, cd, d, e]), np.stack([a, ab, cd, d, e + 1]),
            np.stack([ab, b, c, cd, e + 1])[:, other]], axis=1)
        own = found[0] == found[2]
        found = found[:, (found[1] - found[0] > own) & (found[3] > found[2]) & (found[4] <= allowed[depth])]
        if found.shape[1]:
            todo.append((depth + 1, found))
    return forest.root


def near_links(prints: DataFrame, budget: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``budget`` bits of each other.

    A task returns a spanning forest of the pairs it finds, so a dense group
    costs no more rows than it has members.
    """
    blocks = blocks_of(budget + 1)
    shifts = [sum(blocks[:i]) for i in range(len(blocks))]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b["turn"].to_numpy(), b["print"].to_numpy()) for b in batches]
        if not held:
            return
        turns, found = (np.concatenate(x) for x in zip(*held))
        for i, shift in enumerate(shifts):
            values = np.sort(_rotate(found[turns == i].astype(np.int64).view(np.uint64), shift))
            if len(values) > 1:
                root = trie_links(values, blocks[i:] + blocks[:i], budget)
                linked = np.flatnonzero(root != np.arange(len(root)))
                a, b = (_rotate(values[x], (64 - shift) % 64).view(np.int64) for x in (linked, root[linked]))
                yield pd.DataFrame({"a": a, "b": b})

    turned = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), F.shiftrightunsigned(F.shiftleft("print", s), 64 - b).alias("lead"))
        for i, (s, b) in enumerate(zip(shifts, blocks))])).alias("t"))
    return turned.select("print", "t.turn", "t.lead").repartition("turn", "lead").mapInPandas(join, "a bigint, b bigint")


def near_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                budget: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_key, print, first) per document: ``first`` sorts before all others of its group.

    A group is everything reachable over links of at most ``budget`` differing
    bits. Null and empty texts have fingerprint 0 and are linked like any other.
    The first document has the smallest id, a null id coming last.
    """
    docs = stored(fingerprints(docs, text, key, words), "simhash_prints")
    prints = stored(docs.groupBy("print").agg(F.min(ids_first("doc_id", "text_key")).alias("first")), "simhash_distinct")
    roots = components(near_links(prints.select("print"), budget)).withColumnRenamed("node", "print")
    linked = prints.join(roots, "print")
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    groups = stored(linked.select("print", "root").join(firsts, "root").select("print", "first").unionByName(
        prints.join(roots, "print", "left_anti").select("print", "first")), "simhash_groups")
    return docs.join(groups, "print")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    budget: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest id of the document's group."""
    return near_groups(docs, text, key, words, budget).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.k0v").alias("component_id"))


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                            budget: int = MAX_BITS) -> DataFrame:
    """The documents, all columns, with the first document of every group of near duplicates.

    Rows with the same id and text count as one document and stay or go together.
    """
    rows = near_groups(docs, text, key, words, budget)
    stays = F.col("doc_id").eqNullSafe(F.col("first.k0v")) & (F.col("text_key") == F.col("first.k1v"))
    return without_rows(docs, rows.where(~stays), text, key)
