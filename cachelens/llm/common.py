"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.session import new_output_dir

#: Spark's setting that deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps read the table instead of computing it again, also after an
    executor is lost, and a table without rows keeps its schema. Spark deletes
    the shuffle files of the write as soon as it ends, since nothing reads them again
    and the disks may be full long before the driver collects its garbage.
    """
    spark, path = df.sparkSession, new_output_dir(df.sparkSession, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def ids_first(*names: str) -> Column:
    """Sort key of the named columns in which null comes after every value: k0n, k0v, k1n, k1v, ..."""
    return F.struct(*[x.alias(f"k{i}{p}") for i, c in enumerate(map(F.col, names)) for p, x in (("n", c.isNull()), ("v", c))])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept away from training: CRC-32 of the id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def without_rows(docs: DataFrame, gone: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, all columns, but for those whose id and text key (xxhash64 of the text) are in ``gone``."""
    listed = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_text")).distinct()
    same = docs[key].eqNullSafe(listed["gone_id"]) & (F.xxhash64(docs[text]) == listed["gone_text"])
    return docs.join(listed, same, "left_anti")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents that are not held out, picked by a hash of the id.

    Only the picked ids are broadcast; texts stay where they are read.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key))).groupBy(
        F.col(key).alias("picked")).agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("picked")).limit(rows)
    return docs.join(F.broadcast(picked), docs[key] == picked["picked"]).select(docs[text].alias("text"), picked["label"])


def fit_curve(rates: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression by Newton's method."""
    x, w = np.stack([rates, np.ones_like(rates)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def bit_table(marks: DataFrame, bits: int = 27) -> np.ndarray:
    """Bit table of fixed size with all 64-bit hashes in the column ``mark``; others are in it by chance only."""
    place = F.shiftrightunsigned("mark", 64 - bits)
    found = marks.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((mark >>> {64 - bits}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def listed(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``marks`` are in a bit table."""
    place = marks >> np.uint64(64 - (len(table).bit_length() + 5))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
