"""Documents whose sets of word n-grams overlap: Jaccard similarity of a given percentage or more.

The join is a T-occurrence search. A document looks through the inverted lists
of its n-grams for documents that stand on as many of them as the similarity
requires. DivideSkip merges the short lists with a heap, jumps over documents that cannot
reach the number any more, and looks the others up in the long lists by binary search.

Only documents that may be linked need a common index. If two sets differ in
at most d n-grams and n-grams are dealt out to more than d parts, some part is the same in
both. Documents with an equal part, directly or through others, form a neighbourhood, and each
neighbourhood is searched on its own. Equal sets are searched once.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import bit_table, listed, stored
from cachelens.llm.components import components
from cachelens.llm.repeats import blocks

WORDS = 3
PERCENT = 90
#: N-grams in the index of one task; larger neighbourhoods are searched as pairs of blocks.
TASK_GRAMS = 4_000_000
#: Bytes that are hashed at once.
SLICE = 1 << 20
#: How strongly DivideSkip prefers merging a list over looking it up when lists are long.
MERGE_SHARE = 0.01
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_GAP = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A random number for each byte; capitals A-Z have those of small letters.
_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, dtype=np.uint64))) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start, and a 64-bit hash of each; only ASCII white space separates words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _GAP[data], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    found = np.empty(len(starts), dtype=np.uint64)
    cuts = np.append(np.flatnonzero(np.diff(starts // SLICE, prepend=-1)), len(starts))
    for a, b in zip(cuts, cuts[1:]):
        low, size = starts[a], ends[b - 1] - starts[a]
        up, down = _powers(1 << int(size - 1).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(_VALUES[data[low:low + size]] * up[:size]))
        found[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * down[starts[a:b] - low]
    return starts, _mixed(found)


def gram_sets(texts: list[bytes], words: int = WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words; fewer words are one run, none no set."""
    starts, found = word_hashes(np.frombuffer(b"\n".join(texts), dtype=np.uint8))
    grams = found.copy()
    for i in range(1, words):
        grams[:-i or None] = _mixed(grams[:-i] * np.uint64(3) + found[i:]) if i < len(found) else grams[:0]
    at = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    sets = []
    for a, b in zip(at, at[1:]):
        if b - a >= words:
            sets.append(np.unique(grams[a:b - words + 1]))
        else:  # the sum of the words' ranked hashes stands for the whole text
            sets.append(_mixed(np.sum(found[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64), keepdims=True)) if b > a else found[:0])
    return sets


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(band, largest size) of the two bands of sizes in which a set of this size meets others."""
    def above(low: int) -> int:
        return max(low + 1, -(-100 * low // percent))

    band, high = 0, above(1)
    while high <= size:
        band, high = band + 1, above(high)
    return [(band, high - 1), (band + 1, above(high) - 1)]


def part_keys(grams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of the parts of a set: sets of the required similarity have one in common.

    In a band, linked sets differ in at most ``apart`` n-grams. Those leave a
    part as it is, unless the parts they leave are empty in both sets; then
    both sets know, and are dealt out once more in another way.
    """
    keys = []
    for band, largest in _bands(len(grams), percent):
        apart = 2 * largest * (100 - percent) // (100 + percent)
        parts, turn = apart + apart // 40 + 1, 0
        while True:
            dealt = _mixed(grams + np.uint64(turn)) if turn else grams
            part = ((dealt >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sums = np.add.reduceat(_mixed(grams[order]), starts)
            keys.append(_mixed(sums + _mixed(part[starts] * np.uint64(1 << 20) + np.uint64(band * 64 + turn % 64))))
            turn += 1
            if parts - len(starts) <= apart // 40:
                break
    return np.concatenate(keys)


def links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of places that connect all sets of the required similarity; ``sets`` go by size, smallest first.

    Sets that are connected already are passed over, so there are fewer pairs than sets.
    """
    sizes = [len(s) for s in sets]
    ends = np.cumsum(sizes)
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    posts = array("i", owner[np.argsort(gram, kind="stable")].tobytes())
    bounds = np.append(0, np.cumsum(np.bincount(gram)))
    group, found = np.arange(len(sets)), []
    for q in range(1, len(sets)):
        mine = gram[ends[q] - sizes[q]:ends[q]]
        low, high = bounds[mine], bounds[mine + 1]
        shared = np.flatnonzero(high - low > 1)
        need = -(-percent * sizes[q] // 100)
        if len(shared) < need:
            continue
        shared = shared[np.argsort((high - low)[shared], kind="stable")]
        lists = list(zip(low[shared].tolist(), high[shared].tolist()))
        long = min(need - 1, int(need / (MERGE_SHARE * log2(lists[-1][1] - lists[-1][0]) + 1)))
        cut, least = len(lists) - long, need - long
        smallest, heap, apart = bisect_left(sizes, need), [], None
        for a, b in lists[:cut]:
            a = bisect_left(posts, smallest, a, b)
            if posts[a] < q:  # q itself stands on every list
                heap.append((posts[a], a, b))
        heapify(heap)
        while len(heap) >= least:
            top = goal = heap[0][0]
            if apart is not None:
                i = bisect_left(apart, top)
                if i == len(apart):
                    break
                goal = apart[i]
            popped = []
            if goal > top:
                while heap and heap[0][0] < goal:
                    popped.append(heappop(heap))
            else:
                while heap and heap[0][0] == top:
                    popped.append(heappop(heap))
                goal = top + 1
                if len(popped) >= least:
                    count, left = len(popped), long
                    wanted = -(-percent * (sizes[q] + sizes[top]) // (100 + percent))
                    for a, b in lists[cut:]:
                        if count + left < wanted:
                            break
                        left -= 1
                        count += posts[bisect_left(posts, top, a, b - 1)] == top
                    if count >= wanted:
                        found.append((q, top))
                        group[group == group[top]] = group[q]
                        apart = np.flatnonzero(group[:q] != group[q]).tolist()
                else:
                    while heap and len(popped) < least - 1:
                        popped.append(heappop(heap))
                    if not heap:
                        break
                    goal = max(goal, heap[0][0])
            for _, a, b in popped:
                a = bisect_left(posts, goal, a, b)
                if posts[a] < q:
                    heappush(heap, (posts[a], a, b))
    return found


def _sets(docs: DataFrame, text: str, key: str, words: int, percent: int) -> DataFrame:
    """(doc_id, mark, n, set, parts) per document; of equal sets that a task sees together, one has parts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            sets, keys, parts, seen = gram_sets(batch.column("data").to_pylist(), words), [], [], set()
            for grams in sets:
                keys.append(int(_mixed(np.sum(_mixed(grams + _STEP), keepdims=True) + np.uint64(len(grams)))[0].view(np.int64)) if len(grams) else None)
                parts.append(part_keys(grams, percent).view(np.int64) if len(grams) and keys[-1] not in seen else [])
                seen.add(keys[-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("mark"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                pa.array(parts, pa.list_(pa.int64()))], ["doc_id", "mark", "n", "set", "parts"])

    kind = docs.schema[key].dataType.simpleString()
    return _read(docs, text, key).mapInArrow(rows, f"doc_id {kind}, mark bigint, n bigint, set bigint, parts array<bigint>")


def _read(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.col(key).alias("doc_id"), F.xxhash64(key, text).alias("mark"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """(node, root) of the sets that have a part in common with another one, directly or through others."""
    shared = stored(sets.select("set", F.explode("parts").alias("mark")).groupBy("mark").agg(
        F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("mark", "low"), "ngram_parts")
    table = sets.sparkSession.sparkContext.broadcast(bit_table(shared))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sizes = batch.column("parts"), batch.column("parts").value_lengths().to_numpy()
            marks = parts.flatten().to_numpy()
            kept = listed(table.value, marks.view(np.uint64))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("set").to_numpy(), sizes)[kept]), pa.array(marks[kept])], ["set", "mark"])

    # only parts that several sets have leave the tasks, and the few others that the table lets through
    some = sets.where("size(parts) > 0").select("set", "parts").mapInArrow(common, "set bigint, mark bigint")
    return components(some.join(shared, "mark").select(F.col("set").alias("a"), F.col("low").alias("b")).distinct())


def _found(docs: DataFrame, members: DataFrame, text: str, key: str, words: int, percent: int, grams: int) -> DataFrame:
    """Links (a, b) between the sets of each neighbourhood; ``members`` has (root, set, mark, n)."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(members.select("mark")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            marks = batch.column("mark").to_numpy()
            kept = np.unique(marks, return_index=True)[1]
            kept = kept[listed(table.value, marks[kept].view(np.uint64))]
            sets = gram_sets(batch.column("data").take(pa.array(kept)).to_pylist(), words)
            yield pa.RecordBatch.from_arrays([pa.array(marks[kept]), pa.array([s.tobytes() for s in sets], pa.binary())], ["mark", "grams"])

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("root", "ascending"), ("n", "ascending"), ("set", "ascending")])
        root, name = rows["root"].to_numpy(), rows["set"].to_numpy()
        first = np.flatnonzero(np.append(True, (root[1:] != root[:-1]) | (name[1:] != name[:-1])))
        root, name, grams = root[first], name[first], rows["grams"].take(pa.array(first))
        cuts, pairs = np.append(np.flatnonzero(np.append(True, root[1:] != root[:-1])), len(root)), []
        for a, b in zip(cuts, cuts[1:]):
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in grams.slice(a, b - a)]
            pairs += [(name[a + i], name[a + j]) for i, j in links(sets, percent)]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    totals = members.groupBy("root").agg(F.ceil(F.sum("n") / grams).cast("int").alias("split"))
    tasks = int(members.agg(F.ceil(F.sum("n") / grams)).first()[0] or 1)
    placed = members.join(totals, "root").withColumn("own", F.expr("pmod(set, split)")).withColumn("other", F.explode(F.expr("sequence(0, split - 1)"))).select(
        "mark", "root", "set", "n", F.expr(f"pmod(root, {tasks})").alias("task"), F.least("own", "other").alias("block"), F.greatest("own", "other").alias("against"))
    found = _read(docs, text, key).select("mark", "data").mapInArrow(rows, "mark bigint, grams binary")
    return found.join(placed, "mark").groupBy("task", "block", "against").applyInArrow(search, "a bigint, b bigint")


def similar(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, percent: int = PERCENT,
            grams: int = TASK_GRAMS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when at least ``percent`` (80 or more) of all n-grams
    that either has are in both; ``component_id`` is the smallest id reachable
    over links. Letters A-Z count as small ones. A text of fewer words is one n-gram.
    Texts without words, null ones included, are linked with nothing. A null
    id is never the smallest; repeated rows are linked like other equal texts.
    Other columns are not read.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    sets = stored(_sets(docs, text, key, words, percent), "ngram_sets")
    near = neighbourhoods(sets)
    members = stored(sets.select("set", "mark", "n").join(near.withColumnRenamed("node", "set"), "set").groupBy("root", "set", "n").agg(
        F.min("mark").alias("mark")), "ngram_members")
    roots = components(_found(docs, members, text, key, words, percent, grams)).withColumnRenamed("node", "set")
    firsts = sets.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    linked = firsts.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    groups = stored(linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("set", "component_id"), "ngram_groups")
    return sets.select("doc_id", "n", "set").join(groups, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
