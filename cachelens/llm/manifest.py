"""Merkle manifest: one hash that vouches for every document, and a proof for each of them.

Documents are the leaves of one tree per source, and the roots of the sources
are the leaves of the tree above them. A node hashes up to three children one
after the other and keeps a copy of the hash state before each child. To see
what a changed document does to the root, hashing resumes from that state with
the new child and the siblings to its right; siblings to its left are never
hashed again. Trees are built and read in blocks of consecutive leaves, so
that a task holds one block and the path above it, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachelens.llm.common import stored

CHILDREN = 3
#: Levels of a tree that one task builds at once: blocks of 3**7 leaves.
BLOCK_LEVELS = 7


class Slot(NamedTuple):
    """The place of one child in its parent."""
    before: object  # hash state after the siblings to the left
    right: bytes    # the siblings to the right, hashed after the child
    siblings: bytes  # left siblings, a dot, right siblings

    def resumed(self, child: bytes) -> bytes:
        """The parent's digest with ``child`` in this place."""
        state = self.before.copy()
        state.update(child)
        state.update(self.right)
        return state.hexdigest().encode()


def parent(children: list[bytes]) -> tuple[list[Slot], bytes]:
    """The slots of a node and its digest."""
    state, slots = sha256(), []
    for i, child in enumerate(children):
        left, right = b"".join(children[:i]), b"".join(children[i + 1:])
        slots.append(Slot(state.copy(), right, left + b"." + right))
        state.update(child)
    return slots, state.hexdigest().encode()


def slot(siblings: bytes) -> Slot:
    """A slot read back from the text of its siblings."""
    left, right = siblings.split(b".")
    return Slot(sha256(left), right, siblings)


def height(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // CHILDREN), levels + 1
    return levels


def built(nodes: list[bytes], levels: int) -> tuple[list[list[Slot]], bytes]:
    """The slots of each level above ``nodes``, and the digest at the top."""
    found = []
    for _ in range(levels):
        parents = [parent(nodes[i:i + CHILDREN]) for i in range(0, len(nodes), CHILDREN)]
        found.append([s for slots, _ in parents for s in slots])
        nodes = [digest for _, digest in parents]
    return found, nodes[0]


def folded(leaf: bytes, proof: bytes) -> bytes:
    """The root that follows from a leaf and its proof."""
    for siblings in filter(None, proof.split(b"/")):
        leaf = slot(siblings).resumed(leaf)
    return leaf


def leaf(*columns: Column) -> Column:
    """SHA-256 of the values, each as its size in bytes, a colon and its text; null is a dash."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, the position of a row in its ``tree``, and ``size``, the number of rows there.

    Rows are sorted over all tasks by tree and order, and counted per tree and
    task, so that no tree has to fit into one task.
    """
    dealt = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest_sorted")
    tree = Window.partitionBy("tree")
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (tree, place, size, digest), then the tops of their blocks, and so on until each tree has one node."""
    block = CHILDREN ** levels

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        _, digest = built([x.encode() for x in rows["digest"].to_pylist()], min(levels, height(size)))
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // block)], "digest": [digest.decode()]})

    tiers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tiers.append(stored(tiers[-1].select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {block}").alias("block")).applyInArrow(
            top, "tree string, place bigint, size bigint, digest string"), "manifest_nodes"))
        largest = -(-largest // block)
    return tiers


def _proved(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their proof, the roots above them and, where ``changed`` has a digest, the root it leads to."""
    added = "proof string, subroot string, root string, folded string"

    def paths(key: tuple, rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), tops.to_pylist()[0]
        digests = [x.encode() for x in rows["digest"].to_pylist()]
        found, _ = built(digests, min(levels, height(rows["size"][0].as_py())))
        upper = [slot(x) for x in filter(None, top["proof"].encode().split(b"/"))]
        rest = [x.siblings for x in upper]
        proofs, roots = [], []
        for i, changed in enumerate(rows["changed"].to_pylist()):
            path = [level[i // CHILDREN ** n] for n, level in enumerate(found)]
            proofs.append(b"/".join([x.siblings for x in path] + rest).decode())
            if changed is not None:
                changed = changed.encode()
                for x in path + upper:
                    changed = x.resumed(changed)
                changed = changed.decode()
            roots.append(changed)
        for name, values in (("proof", proofs), ("subroot", [top["subroot"]] * len(rows)), ("root", [top["root"]] * len(rows)), ("folded", roots)):
            rows = rows.append_column(name, pa.array(values, pa.string()))
        return rows

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", " + added
    return nodes.groupBy("tree", F.expr(f"place div {CHILDREN ** levels}")).cogroup(
        above.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place")).applyInArrow(paths, schema)


def _down(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The first tier with its proofs, from the path above the top of each tree."""
    for nodes in reversed(tiers[1:-1]):
        above = stored(_proved(nodes.withColumn("changed", F.lit(None).cast("string")), above, levels), "manifest_paths")
    return _proved(tiers[0], above, levels)


def proofs(docs: DataFrame, columns: list[str], changed: dict[str, Column] | None = None, source: str = "source",
           key: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof, folded_root, verified.

    A leaf hashes ``columns`` in their order. ``changed`` gives new values for
    some of them; ``folded_root`` is the root that the changed document leads
    to and ``verified`` tells whether it is still the manifest's. A proof lists
    the siblings level by level, the document's own place as a dot.

    Documents without a source form a tree of their own, the first one. Within
    a source, documents go by id, those without an id last, then by leaf, so
    repeated rows have equal leaves next to each other. A table without rows
    has no root. Columns that are not listed play no part.
    """
    now = [changed.get(c, F.col(c)) for c in columns] if changed else [F.col(c) for c in columns]
    name = F.col(source).cast("string")
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(key).alias("doc_id"),
        leaf(*map(F.col, columns)).alias("digest"), leaf(*now).alias("changed")), "manifest_leaves")
    tiers = _tiers(stored(numbered(leaves, F.col("doc_id").asc_nulls_last(), F.col("digest")), "manifest_places"), levels)
    tops = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = _tiers(stored(numbered(tops.withColumn("changed", F.lit(None).cast("string")), F.col("name")), "manifest_sources"), levels)
    root = sources[-1].select("tree", F.lit(0).cast("bigint").alias("place"), F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = stored(_down(sources, root, levels), "manifest_subroots").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    return _down(tiers, subroots, levels).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
