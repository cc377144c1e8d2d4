"""Per-micro-batch outputs that survive replays.

``foreachBatch`` may run a batch again after a restart. Each run of batch
``N`` writes a new folder ``<base>/batch_id=N/attempt=<uuid>``; a reader takes
one complete attempt (``_SUCCESS`` present) per batch, so a replay neither
duplicates nor loses rows, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachelens.operators.incremental import committed_children


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: str | None = None) -> DataFrame:
    """Write the rows of a batch as a new attempt; the rows as written."""
    path = f"{base}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_paths(spark: SparkSession, base: str, upto: int | None = None) -> list:
    """One complete attempt folder per batch id (the first by name), in batch order."""
    from cachelens.operators.incremental import _fs
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("batch_id=")):
            continue
        b = int(name[len("batch_id="):])
        if upto is not None and b > upto:
            continue
        attempts = committed_children(spark, f"{base}/{name}", "attempt=")
        if attempts:
            out.append((b, f"{base}/{name}/attempt={attempts[0]}"))
    return [path for _, path in sorted(out)]


def read_batches(spark: SparkSession, base: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of all batches (one attempt each) with their ``batch_id``."""
    paths = batch_paths(spark, base, upto)
    if not paths:
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.schema(schema + ", batch_id int").option("basePath", base).parquet(*paths).drop("attempt")


def latest_per_key(deltas: DataFrame, keys: list, values: list) -> DataFrame:
    """For every key, the values written by its latest batch."""
    last = deltas.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return last.select(*keys, *[F.col("v")[c].alias(c) for c in values])
