"""Reuse distances: how many other keys are accessed before a key is accessed again.

An access whose distance is below c hits in a cache that keeps the c most
recently used keys, so the distances of one capture give the hit rate of
every cache size.

Number the accesses of a pool in order. For an access at ``x`` whose key was
last accessed at ``y``, the keys in between are those whose first access after
``y`` lies before ``x``. Counting the accesses before ``x`` whose own previous access lies
before ``y`` counts each of these keys once, and everything up to ``y``. The distance
is therefore the number of points (x', y') with x' < x and y' < y, less y.

No task counts a whole pool. Points are compared within blocks of ``x``, then
within blocks of ``y`` by the number of their x block; pairs of blocks that lie
apart both ways only need their total weights, a much smaller table that is
counted in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachelens.operators.ordered import KEY_BUCKET, running_totals, time_bucket
from cachelens.session import stored

#: Accesses of one block, and blocks that one block of the smaller tables joins.
BLOCK = 1 << 17
JOINED_BLOCKS = 16
#: A pool with this many blocks at most is finished in one task.
LAST_BLOCKS = 1 << 10


def weight_below(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each point the summed weight of the points with smaller ``x`` and smaller ``y``.

    The points are ranked by ``y`` and taken in the order of ``x``; for each bit of
    the ranks, from the top, those with a 1 have those with a 0 below them.
    """
    order = np.lexsort((-y, x))  # equal x: larger y first, so that it is not below
    size, places = len(x), np.arange(len(x))
    rank, below = np.empty(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    rank[np.lexsort((-places, y[order]))] = places
    weight, at = weight[order], places
    for bit in reversed(range(max(size - 1, 0).bit_length())):
        r = rank[at]
        one = r >> bit & 1 == 1
        low = np.cumsum(np.where(one, 0, weight[at]))
        starts = np.flatnonzero(np.append(True, np.diff(r >> (bit + 1)) != 0))
        earlier = np.repeat(np.append(0, low)[starts], np.diff(np.append(starts, size)))
        below[at[one]] += (low - earlier)[one]
        at = at[np.argsort(r >> bit, kind="stable")]
    found = np.empty(size, dtype=np.int64)
    found[order] = below
    return found


def _compared(points: DataFrame, block: Column, x: str, name: str) -> DataFrame:
    """Add ``name``, the weight below each point within its pool and block."""
    def add(rows: pa.Table) -> pa.Table:
        return rows.append_column(name, pa.array(weight_below(*(rows[c].to_numpy() for c in (x, "y", "w")))))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema) + f", {name} bigint"
    return points.groupBy("poolName", block.alias("block")).applyInArrow(add, schema)


def points_below(points: DataFrame, extent: int, block: int = BLOCK, joined: int = JOINED_BLOCKS, last: int = LAST_BLOCKS) -> DataFrame:
    """(poolName, x, y, below): per point (poolName, x, y, w) the weight with smaller x and smaller y; x and y are below ``extent``."""
    if extent <= last:
        return _compared(points, F.lit(0), "x", "below").select("poolName", "x", "y", "below")
    near = _compared(points, F.floor(F.col("x") / block), "x", "same_x").withColumn("bx", F.floor(F.col("x") / block))
    near = stored(_compared(near, F.floor(F.col("y") / block), "bx", "same_y").withColumn("by", F.floor(F.col("y") / block)), "reuse_points")
    cells = stored(near.groupBy("poolName", F.col("bx").alias("x"), F.col("by").alias("y")).agg(F.sum("w").alias("w")), "reuse_blocks")
    far = points_below(cells, -(-extent // block), joined, joined, last).select("poolName", F.col("x").alias("bx"), F.col("y").alias("by"), "below")
    return near.join(far, ["poolName", "bx", "by"]).select("poolName", "x", "y", (F.col("same_x") + F.col("same_y") + F.col("below")).alias("below"))


def reuse_distances(log: DataFrame, bucket_seconds: float = 1.0, **blocks: int) -> DataFrame:
    """(poolName, distance) of every access; null for the first access of a key in its pool.

    An access is a row with a key; ties in time go by ``line_id``.
    """
    rows = log.where("key != ''").select("poolName", "key", "time", "line_id")
    rows = running_totals(rows, ["poolName"], ["time", "line_id"], time_bucket(bucket_seconds), sums={"x": F.lit(1)})
    rows = running_totals(rows, ["poolName", "key"], ["x"], time_bucket(max(bucket_seconds, KEY_BUCKET)), maxes={"earlier": F.col("x")}, include_current=False)
    # first accesses are below every later access that has an earlier one: each has a y of its own under 0
    points = stored(rows.select("poolName", "x", F.coalesce("earlier", -F.col("x")).alias("y"), F.lit(1).cast("bigint").alias("w")), "reuse_points")
    extent = (points.agg(F.max("x")).first()[0] or 0) + 1
    return points_below(points, extent, **blocks).select("poolName", F.when(F.col("y") > 0, F.col("below") - F.col("y")).alias("distance"))


def reuse_distance(log: DataFrame, bucket_seconds: float = 1.0, **blocks: int) -> DataFrame:
    """Per pool and cache size (keys, a power of two): accesses that need this size, and the hit rate it gives."""
    size = F.when(F.col("distance") == 0, 0).otherwise(F.length(F.bin("distance")))
    found = reuse_distances(log, bucket_seconds, **blocks).groupBy("poolName", size.alias("bits")).agg(
        F.count("*").alias("accesses"))
    pool = Window.partitionBy("poolName")
    return found.select(
        "poolName", "bits", "accesses",
        (F.sum(F.when(F.col("bits").isNotNull(), F.col("accesses"))).over(pool.orderBy(F.col("bits").asc_nulls_last())) / F.sum("accesses").over(pool)).alias("hit_rate"),
    ).where("bits is not null").select("poolName", F.expr("shiftleft(1L, bits)").alias("cache_keys"), "accesses", "hit_rate")
