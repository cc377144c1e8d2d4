"""Repeated-update analytics: keys rewritten with an unchanged value.

Per key, in the order (time, command, result, len, value, expire), an update
is *same* when its checksum and length equal those of the key's previous
update. Runs are maximal stretches of a non-same update followed by same
ones. By default the key's first update is compared with checksum -1,
length 0 and time 0.0, so a first value-less update counts as same, as the
original tool did; ``skip_first`` compares it with nothing instead.

Updates are compared with the previous one per key and time bucket, so a hot
key spreads over as many tasks as it has buckets. Only the first and the last
run of a bucket go on to a scan per key, where the bucket's first update meets
the last one of the bucket before and runs are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_at, is_update
from cachelens.operators.ordered import time_bucket
from cachelens.schema import ORDER_COLUMNS
from cachelens.session import stored


def _compared(log: DataFrame, bucket_seconds: float) -> DataFrame:
    """Updates with ``same`` and ``gap`` to the previous one of their key and time bucket ``b``, null for the first there."""
    updates = log.where(is_update()).select("key", *ORDER_COLUMNS, time_bucket(bucket_seconds).alias("b"))
    before = {c: F.lag(c).over(Window.partitionBy("key", "b").orderBy(*ORDER_COLUMNS)) for c in ("value", "len", "time")}
    return updates.withColumns({
        "same": (F.col("value") == before["value"]) & (F.col("len") == before["len"]), "gap": F.col("time") - before["time"]})


def _edges(compared: DataFrame, skip_first: bool, store: bool = False) -> tuple[DataFrame, DataFrame]:
    """The runs of each bucket: those that begin and end within it, and its first and last one.

    Runs have ``s``, their number in the bucket from 0, and ``cnt``, their same updates. The others also
    have ``run``, their number in the key, and ``same`` and ``gap`` of the bucket's first update if they hold it.
    """
    order = Window.partitionBy("key", "b").orderBy(*ORDER_COLUMNS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket, at = Window.partitionBy("key", "b"), F.struct(*ORDER_COLUMNS)
    found = compared.withColumn("s", F.count_if(~F.col("same")).over(order)).groupBy("key", "b", "s").agg(
        F.count_if("same").alias("cnt"), F.min(at).alias("first"), F.max(at).alias("last"))
    found = found.withColumn("most", F.max("s").over(bucket))
    if store:
        found = stored(found, "update_runs")
    along = Window.partitionBy("key").orderBy("b", "s")

    def before(name: str, start: Column) -> Column:
        return F.lag(F.col("last")[name]).over(along) if skip_first else F.coalesce(F.lag(F.col("last")[name]).over(along), start)

    same = (F.col("first.value") == before("value", F.lit(-1).cast("bigint"))) & (F.col("first.len") == before("len", F.lit(0)))
    edges = found.where("s = 0 or s = most").withColumns({
        "same": F.when(F.col("s") == 0, F.coalesce(same, F.lit(False))), "gap": F.col("first.time") - before("time", F.lit(0.0)),
        "opened": F.col("s") - F.when(F.col("s") > 0, F.lag("s").over(along)).otherwise(0)})
    edges = edges.withColumn("run", F.sum(F.col("opened") + F.coalesce((~F.col("same")).cast("int"), F.lit(0))).over(along))
    return found.where("s > 0 and s < most"), edges


def _linked(edges: DataFrame) -> DataFrame:
    runs = edges.groupBy("key", "run").agg(F.sum(F.col("cnt") + F.coalesce(F.col("same").cast("int"), F.lit(0))).alias("cnt"))
    return runs.withColumn("closed", F.lead("run").over(Window.partitionBy("key").orderBy("run")).isNotNull())


def update_runs(log: DataFrame, skip_first: bool = False, bucket_seconds: float = 1.0) -> DataFrame:
    """One row per (key, run): ``cnt`` same updates in it, ``closed`` when a later run exists."""
    inner, edges = _edges(_compared(log, bucket_seconds), skip_first, store=True)
    starts = edges.where("s = 0 and most > 1").select("key", "b", F.col("run").alias("before"))
    inner = inner.join(starts, ["key", "b"]).select("key", (F.col("before") + F.col("s")).alias("run"), "cnt", F.lit(True).alias("closed"))
    return inner.unionByName(_linked(edges))


def update_same_count(log: DataFrame, min_cnt=None, max_cnt=None, skip_first: bool = False,
                      bucket_seconds: float = 1.0) -> DataFrame:
    inner, edges = _edges(_compared(log, bucket_seconds), skip_first)
    runs = inner.select("cnt").unionByName(_linked(edges).where("closed").select("cnt")).where("cnt >= 1")
    if min_cnt is not None:
        runs = runs.where(F.col("cnt") >= min_cnt)
    if max_cnt is not None:
        runs = runs.where(F.col("cnt") <= max_cnt)
    return (runs.groupBy(F.col("cnt").alias("repeats")).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("repeats"))


def update_same_interval(log: DataFrame, start=None, end=None, skip_first: bool = False,
                         bucket_seconds: float = 1.0) -> DataFrame:
    compared = _compared(log, bucket_seconds)
    same = compared.where("same").select("gap").unionByName(_edges(compared, skip_first)[1].where("same").select("gap"))
    binned = same.select(floor_at(F.col("gap"), 1).alias("interval"))
    if start is not None:
        binned = binned.where(F.col("interval") >= F.lit(float(start)))
    if end is not None:
        binned = binned.where(F.col("interval") <= F.lit(float(end)))
    return binned.groupBy("interval").agg(F.count(F.lit(1)).alias("cnt")).orderBy("interval")
