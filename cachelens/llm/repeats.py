"""Repeated passages: remove the bytes that a document shares with an earlier one.

Every string of ``LEAST`` bytes that also starts in a document with a smaller id
is removed. Suffixes are sorted and compared where they can match, not in one
huge array. The string's anchor, its substring of ``ANCHOR`` bytes with the
smallest hash, is the same wherever the string occurs. Anchors that only one document
has are dropped; around the others, documents are cut into pieces, and distinct
pieces with one anchor meet in one task. There a Burrows-Wheeler transform of
the pieces is extended backwards, breadth first: each step finds the places
where neighbours in suffix order share one byte more, and it stops at ``LEAST``.
An anchor with very many uses is cut into single strings, which spread by
their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import stored

LEAST = 50
ANCHOR = 20
#: Anchors with more uses than this are cut into single strings.
BUSY = 5_000
#: Strings of one piece at most, so that long runs of one character stay small.
PIECE_STRINGS = 64
#: Bytes of text that are hashed, and of pieces that are sorted, at once; all pieces of one anchor stay together.
BLOCK = 1 << 18
SORT_BLOCK = 1 << 16
#: Bytes of texts whose anchors, and of pieces that, are put together before they leave a task.
TEXTS_BLOCK = 4 << 20
PIECES_BLOCK = 8 << 20
_BASE = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def string_anchors(data: np.ndarray, least: int = LEAST) -> np.ndarray:
    """The anchor of each string of ``least`` bytes: the smallest hash of its substrings of ``ANCHOR`` bytes."""
    hashes = {1: data.astype(np.uint64) + np.uint64(1)}
    for n in (1, 2, 4, 8):
        h = hashes[n]
        hashes[2 * n] = h[:-n] * _power(n) + h[n:]
    h = hashes[16][:-4] * _power(4) + hashes[4][16:]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    span, low = 1, h
    while 2 * span <= least - ANCHOR + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = least - ANCHOR + 1 - span
    return (np.minimum(low[:-rest], low[rest:]) if rest else low).view(np.int64)


def anchor_runs(text: bytes | np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, from, until) of the runs of strings with one anchor; places count where strings start."""
    data, found = np.frombuffer(text, dtype=np.uint8), []
    for at in range(0, len(data) - least + 1, BLOCK):
        anchors = string_anchors(data[at:at + BLOCK + least - 1], least)
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        found.append((anchors[starts], starts + at, np.append(starts[1:], len(anchors)) + at))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``TEXTS_BLOCK`` bytes of their column ``data``."""
    filled = np.cumsum(pc.binary_length(batch.column("data")).to_numpy(), dtype=np.int64) // TEXTS_BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(low, high - low) for low, high in zip(cuts, cuts[1:]) if high > low)


def text_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, sizes) of texts that are never null, end to end."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    start = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[start:start + sizes.sum()], sizes


def anchor_rows(texts: pa.RecordBatch) -> pa.RecordBatch:
    """(place, doc, text_key, anchor, uses) of the anchors of some documents; one document speaks for all that have an anchor."""
    ids, text_keys = (texts.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "text_key"))
    each = [np.unique(anchor_runs(t.as_py())[0]) for t in texts.column("data")]
    found, owner = np.concatenate(each), np.repeat(np.arange(len(each)), [len(x) for x in each])
    # odd, so never the place of the anchor itself; apart for documents that share an id or a text
    apart = ((ids ^ text_keys ^ np.arange(len(ids))) * 2 + 1)[owner]
    order = np.argsort(found)
    ranked = found[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(found) else np.zeros(0, dtype=int)
    sizes = np.diff(np.append(starts, len(found)))
    speaks, uses = np.zeros(len(found), dtype=bool), np.empty(len(found), dtype=np.int32)
    speaks[order[starts]] = True
    uses[order] = np.repeat(sizes, sizes)
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(speaks, found, found ^ apart)), pa.array(ids[owner]), pa.array(text_keys[owner]),
        pa.array(found, mask=speaks), pa.array(uses)], ["place", "doc", "text_key", "anchor", "uses"])


def shared_anchors(docs: DataFrame) -> DataFrame:
    """(doc, text_key, anchor, uses) of the anchors that at least two documents have.

    Documents without an id share one number, so the text key keeps them apart.

    Of the documents that a task sees together, one speaks for all that have
    an anchor, so that an anchor of very many documents is few rows in the
    shuffle. Only such rows know how many ``uses`` there are; others have null.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(anchor_rows, blocks(batch))

    rows = docs.select("doc", "text_key", "data").mapInArrow(anchors, "place bigint, doc bigint, text_key bigint, anchor bigint, uses int")
    return rows.selectExpr(
        "doc", "text_key", "anchor", "place", "sum(uses) over (partition by place) as uses").where("uses > 1").selectExpr(
        "doc", "text_key", "coalesce(anchor, place) as anchor", "if(anchor is null, uses, null) as uses")


def piece_rows(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(key, piece, doc, text_key, at, low, high) of the parts of some documents around their shared anchors.

    The first row with each piece also has the smallest and largest of its documents.
    """
    data, sizes = text_bytes(texts.column("data").cast(pa.binary()))
    begins, runs = np.cumsum(sizes) - sizes, []
    for i, (begin, size) in enumerate(zip(begins.tolist(), sizes.tolist())):
        anchors, starts, stops = anchor_runs(data[begin:begin + size])
        there = np.isin(anchors, texts.column("known")[i].values.to_numpy())
        anchors = anchors[there]
        runs.append((np.full(len(anchors), i), anchors, starts[there], stops[there],
                     np.isin(anchors, texts.column("busy")[i].values.to_numpy())))
    owner, anchor, start, stop, single = map(np.concatenate, zip(*runs))
    step = np.where(single, 1, PIECE_STRINGS)
    parts = -((start - stop) // step)
    run = np.repeat(np.arange(len(owner)), parts)
    at = start[run] + (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)) * step[run]
    sizes = np.minimum(at + step[run], stop[run]) + LEAST - 1 - at
    filled = np.cumsum(sizes) // PIECES_BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(run)]
    ids, text_keys = texts.column("doc").to_numpy(), texts.column("text_key")
    for low, high in zip(cuts, cuts[1:]):
        if low == high:
            continue
        r, size = run[low:high], sizes[low:high]
        ends = np.append(0, np.cumsum(size)).astype(np.int32)
        places = np.arange(ends[-1], dtype=np.int32) + np.repeat((begins[owner[r]] + at[low:high] - ends[:-1]).astype(np.int32), size)
        coded = pa.Array.from_buffers(pa.binary(), len(r), [None, pa.py_buffer(ends), pa.py_buffer(data[places])]).dictionary_encode()
        code, doc, key = coded.indices.to_numpy(), ids[owner[r]], anchor[r]
        alone = np.flatnonzero(single[r])
        key[alone] = [xxhash.xxh64_intdigest(p.as_py()) - (1 << 63) for p in coded.dictionary.take(pa.array(code[alone]))]
        least, most = np.full(len(coded.dictionary), doc.max()), np.full(len(coded.dictionary), doc.min())
        np.minimum.at(least, code, doc)
        np.maximum.at(most, code, doc)
        later = np.ones(len(r), dtype=bool)
        later[np.unique(code, return_index=True)[1]] = False
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), coded.dictionary_decode(), pa.array(doc), text_keys.take(pa.array(owner[r])), pa.array(at[low:high]),
             pa.array(least[code], mask=later), pa.array(most[code], mask=later)],
            ["key", "piece", "doc", "text_key", "at", "low", "high"])


def pieces(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(key, piece, doc, text_key, at, low, high): the parts of the documents around their shared anchors.

    Of the rows that a task writes together, one speaks for all with the same
    piece: it has the smallest and largest of their documents as ``low`` and ``high``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch):
                yield from piece_rows(texts)

    busy = stored(shared.where(F.col("uses") > BUSY).select(F.col("anchor").alias("busy")).distinct(), "repeat_busy")
    sets = shared.join(busy, F.col("anchor") == F.col("busy"), "left").groupBy("doc", "text_key").agg(
        F.collect_set("anchor").alias("known"), F.collect_set("busy").alias("busy"))
    return docs.join(sets, ["doc", "text_key"]).select("doc", "text_key", "data", "known", "busy").mapInArrow(
        cut, "key bigint, piece binary, doc bigint, text_key bigint, at bigint, low bigint, high bigint")


def suffix_order(codes: np.ndarray, least: int) -> np.ndarray:
    """Places of the rotations of ``codes`` (numbers below 512), sorted by their first ``least`` codes or more.

    Each round sorts only the places that are still tied, by twice as many codes.
    """
    packed, taken, n = codes.astype(np.int64), 7, len(codes)
    for i in range(1, taken):
        packed = (packed << 9) | np.roll(codes, -i)
    order = np.argsort(packed)
    packed, rank, slots = packed[order], np.empty(n, dtype=np.int64), np.arange(n)
    while True:
        starts = np.append(True, packed[1:] != packed[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))]
        slots = slots[~(starts & np.append(starts[1:], True))]
        if taken >= least or not len(slots):
            return order
        tied = order[slots]
        packed = rank[tied] * n + rank[(tied + taken) % n]
        again = np.argsort(packed)
        order[slots], packed = tied[again], packed[again]
        taken *= 2


def prefix_edges(codes: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Where, in suffix order, a suffix shares fewer than ``least`` codes with the one before it.

    ``came`` leads from a suffix to the one without its first code. Two
    neighbours with the same first code share one code more than those two do,
    so each pass settles the common prefixes of one more length, and only the
    edges that the pass before found can end more of them.
    """
    transform = codes[order - 1]
    came = np.argsort(transform, kind="stable").astype(np.int32)
    first = transform[came]
    edge = np.append(True, first[1:] != first[:-1])
    leads = np.empty_like(came)
    leads[came] = np.arange(len(came), dtype=np.int32)
    close = ~edge & (np.diff(came, prepend=-2) == 1)
    apart = np.flatnonzero(~edge & ~close).astype(np.int32)
    low, high = came[apart - 1], came[apart]
    new = np.flatnonzero(edge).astype(np.int32)
    for _ in range(least - 1):
        after = leads[new]
        ends = new.searchsorted(low, "right") != new.searchsorted(high, "right")
        new = np.sort(np.concatenate([after[close[after]], apart[ends]]))
        edge[new] = True
        apart, low, high = apart[~ends], low[~ends], high[~ends]
    return edge


def earliest(texts: pa.BinaryArray, docs: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, from, until, first): for runs of strings of each text, the smallest document that has them."""
    data, sizes = text_bytes(texts)
    ends, which = np.cumsum(sizes + 1), np.arange(len(texts))
    codes = np.zeros(ends[-1], dtype=np.int16)  # 0 ends each text
    codes[np.arange(len(data)) + np.repeat(which, sizes)] = data.astype(np.int16) + 1
    order = suffix_order(codes, least)
    edge = prefix_edges(codes, order, least)
    owner = np.repeat(which, sizes + 1)
    low = np.minimum.reduceat(docs[owner[order]], np.flatnonzero(edge))
    first = np.empty(len(codes), dtype=np.int64)
    first[order] = low[np.cumsum(edge) - 1]
    whole = np.flatnonzero(np.arange(len(codes)) + least < ends[owner])
    owner, first, at = owner[whole], first[whole], whole - (ends - sizes - 1)[owner[whole]]
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (first[1:] != first[:-1])))
    return owner[starts], at[starts], at[np.append(starts[1:], len(at)) - 1] + 1, first[starts]


def first_uses(distinct: DataFrame) -> DataFrame:
    """(key, piece_key, from, until, first) of the strings of each piece that a smaller document has."""
    def compared(part: pa.RecordBatch) -> pa.RecordBatch:
        which, start, stop, first = earliest(part.column("piece").cast(pa.binary()), part.column("low").to_numpy())
        again = first < part.column("high").to_numpy()[which]
        taken = pa.array(which[again])
        return pa.RecordBatch.from_arrays(
            [part.column("key").take(taken), part.column("piece_key").take(taken),
             *(pa.array(x[again].astype(np.int64)) for x in (start, stop, first))],
            ["key", "piece_key", "start", "stop", "first"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            keys = rows.column("key").to_numpy()
            filled = np.cumsum(pc.binary_length(rows.column("piece")).to_numpy(), dtype=np.int64) // SORT_BLOCK
            starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
            cuts = starts[np.append(True, filled[starts[1:]] != filled[starts[:-1]])].tolist()
            for low, high in zip(cuts, cuts[1:]):
                yield compared(rows.slice(low, high - low))
            held = rows.slice(cuts[-1])
        if held is not None:
            yield compared(held)

    return distinct.sortWithinPartitions("key").mapInArrow(
        join, "key bigint, piece_key bigint, start bigint, stop bigint, first bigint")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, text_key, spans): byte ranges of each document that an earlier one has, in order."""
    shared = stored(shared_anchors(docs), "repeat_anchors")
    found = stored(pieces(docs, shared), "repeat_pieces").withColumn("piece_key", F.xxhash64("piece"))
    # dealt out by key alone, so that grouping needs no shuffle of its own
    distinct = found.where("low is not null").select("key", "piece_key", "piece", "low", "high").repartition("key").groupBy(
        "key", "piece_key", "piece").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    uses = stored(first_uses(distinct), "repeat_uses")
    return stored(found.select("key", "piece_key", "doc", "text_key", "at").join(uses, ["key", "piece_key"]).where("first < doc").groupBy(
        "doc", "text_key").agg(F.sort_array(F.collect_set(F.struct(
            (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop") + LEAST - 1).alias("stop")))).alias("spans")),
        "repeat_spans")


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (byte ranges that are gone) and kept (the other bytes).

    Texts are UTF-8 bytes and a null text is empty. Ids are whole numbers;
    documents without one come after all others. Rows with the same id do
    not remove each other's passages.
    """
    read = docs.select(
        F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 62) - 1)).alias("doc"),
        F.xxhash64(text).alias("text_key"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("data"))
    spans = repeated_spans(read.where(F.length("data") >= LEAST).select("doc", "text_key", "data"))

    @F.pandas_udf("struct<removed:array<struct<start:bigint,stop:bigint>>,kept:binary>")
    def kept(data: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(data, found):
            removed: list[dict] = []
            for span in spans if spans is not None else ():
                if removed and span["start"] <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], span["stop"])
                else:
                    removed.append(dict(span))
            places = [0, *(p for r in removed for p in (r["start"], r["stop"])), len(text)]
            rows.append((removed, b"".join(text[a:b] for a, b in zip(places[::2], places[1::2]))))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    return read.join(spans, ["doc", "text_key"], "left").select(
        "doc_id", F.length("data").cast("long").alias("n_bytes"), kept("data", "spans").alias("k")).select("doc_id", "n_bytes", "k.*")
