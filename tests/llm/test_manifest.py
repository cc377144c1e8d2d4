"""The Merkle manifest against a plain construction of the whole tree."""

import hashlib
import random

from pyspark.sql import functions as F

from cachelens.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id bigint, source string, text string, tree string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root of the nodes, and for each of them its siblings up to the root."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 3 * 3
            siblings[i] += "".join(nodes[run:a] + nodes[a + 1:run + 3])
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [a // 3 for a in at]
    return nodes[0], siblings


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted((i is None, i or 0, plain_leaf(i, s, t)) for i, s, t in groups[name])
        trees[name] = leaves, *plain_tree([x[2] for x in leaves])
    root, above = plain_tree([trees[n][1] for n in names])
    return sorted((str(None if gone else i), leaf, trees[n][1], root, own + up)
                  for n, up in zip(names, above) for (gone, i, leaf), own in zip(trees[n][0], trees[n][2]))


def sample():
    rng = random.Random(4)
    rows = [(i, "hot", f"text\n{i}") for i in range(100)] + [(i, f"s{i % 7}", "é" * rng.randrange(5)) for i in range(100, 140)]
    rows += [(200, None, None), (201, None, "\n"), (None, "hot", "x"), (None, "hot", None), (5, "hot", "text\n5"), (202, "", ""), (203, "Ä", "a\nb")]
    rng.shuffle(rows)
    return rows


def test_every_proof_leads_to_the_root(spark):
    rows = sample()
    docs = spark.createDataFrame([r + ("clash", 1) for r in rows], SCHEMA).repartition(5)
    for levels in (2, 7):
        got = manifest.proofs(docs, COLUMNS, levels=levels).collect()
        assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof.replace(".", "").replace("/", "")) for r in got) == plain_proofs(rows)
        assert all(r.verified and r.folded_root == r.root for r in got)
        assert all(manifest.folded(r.leaf.encode(), r.proof.encode()).decode() == r.root for r in got)


def test_a_changed_document_is_found_out(spark):
    rows = sample()
    docs = spark.createDataFrame([r + (None, None) for r in rows], SCHEMA)
    changed = {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    texts = {plain_leaf(*r): r for r in rows}
    for r in manifest.proofs(docs, COLUMNS, changed, levels=2).collect():
        i, source, text = texts[r.leaf]
        new = text.replace("\n", "") if text and i is not None and i % 2 == 0 else text
        assert r.folded_root == manifest.folded(plain_leaf(i, source, new).encode(), r.proof.encode()).decode()
        assert r.verified == (new == text)


def test_small_manifests(spark):
    assert manifest.proofs(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
    one = manifest.proofs(spark.createDataFrame([(1, "a", None, None, None)], SCHEMA), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == plain_leaf(1, "a", None) and one.proof == "" and one.verified
