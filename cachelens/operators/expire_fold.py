"""Per-key expire fold of the original tool, computed without gathering a key.

Per key, in the order (time, command, result, len, value, expire), the tool
folds the expire times x1, x2, ... as ``e = x1`` then ``e = floor((e + x)/2)``
for every next x. Collecting a key's expire times into one array would put a
hot key into one task, so the fold is evaluated by composing chunk functions:

* ``floor((floor(r) + x) / 2) == floor((r + x) / 2)`` for integer x, so the
  fold of the chunk x_1..x_L applied to an input e is
  ``floor((e + G) / 2**L)`` with the integer ``G = sum(x_i * 2**(i-1))``;
* for a full chunk with ``2**L`` above every expire value, that function is
  ``q + (e >= d)`` with ``q = G >> L`` and ``d = 2**L - (G mod 2**L)``;
* functions of that shape compose into the same shape, an associative step.

So the ranked expire times (see :func:`running_totals`) are grouped into
chunks of ``J`` by plain aggregation, full chunks are composed level by level
in groups of at most ``fan_in``, and a key's last, partial chunk is applied
directly. Every step is exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.operators.histograms import _finish, expire_rows
from cachelens.operators.ordered import running_totals, time_bucket
from cachelens.schema import MAX_RELATIVE_EXPIRE, ORDER_COLUMNS

# Stands for "never": above every value an expire fold can take.
_NEVER = 1 << 62


def _chunk_size(max_exp: int, chunk: int | None) -> int:
    bits = max(int(max_exp).bit_length(), 1)
    j = chunk if chunk is not None else 62 - bits
    if j < bits or j + bits > 62:
        raise ValueError("expire bound too large for the exact fold; use the last-expire variant")
    return j


def _compose(acc, x):
    q1, d1, q2, d2 = acc["q"], acc["d"], x["q"], x["d"]
    q = q2 + F.when(q1 >= d2, F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    d = F.when(d2 == q1 + 1, d1).otherwise(F.lit(_NEVER).cast("bigint"))
    return F.struct(q.alias("q"), d.alias("d"))


def folded_expire(log: DataFrame, pool="all", key="all", min_exp=0, max_exp=MAX_RELATIVE_EXPIRE,
                  chunk: int | None = None, fan_in: int = 256,
                  bucket_seconds: float = 1.0) -> DataFrame:
    """One row per key: ``key, expire`` = the folded expire time."""
    if max_exp is None:
        raise ValueError("the exact fold needs an upper expire bound")
    j = _chunk_size(max_exp, chunk)
    rows = expire_rows(log, pool, key, min_exp, max_exp).select("key", *ORDER_COLUMNS)
    ranked = running_totals(rows, ["key"], ORDER_COLUMNS, time_bucket(bucket_seconds),
                            sums={"r": F.lit(1)})
    first = ranked.where(F.col("r") == 1).select("key", F.col("expire").alias("x1"))
    elems = ranked.where(F.col("r") >= 2).select(
        "key", F.expr(f"(r - 2) div {j}").alias("c"), F.expr(f"pmod(r - 2, {j})").cast("int").alias("i"),
        "expire")
    chunks = elems.groupBy("key", "c").agg(
        F.sum(F.expr("shiftleft(expire, i)")).alias("G"), F.count(F.lit(1)).alias("L"))
    mask = (1 << j) - 1
    full = chunks.where(F.col("L") == j).select(
        "key", F.col("c").alias("idx"),
        F.struct(F.shiftright("G", j).alias("q"),
                 (F.lit(1 << j) - F.col("G").bitwiseAND(F.lit(mask))).alias("d")).alias("f"))
    partial = chunks.where(F.col("L") < j).select("key", "G", "L")

    top = full.agg(F.max("idx")).first()[0]
    if top is not None:
        span = top + 1
        while span > 1:
            grouped = full.groupBy("key", F.floor(F.col("idx") / F.lit(fan_in)).alias("idx")).agg(
                F.array_sort(F.collect_list(F.struct(F.col("idx").alias("o"), F.col("f").alias("f"))))
                .alias("fs"))
            full = grouped.select(
                "key", "idx",
                F.aggregate(F.slice(F.transform("fs", lambda s: s["f"]), 2, fan_in),
                            F.col("fs")[0]["f"], _compose).alias("f"))
            span = (span + fan_in - 1) // fan_in
    composed = full.select("key", F.col("f")["q"].alias("q"), F.col("f")["d"].alias("d"))

    e_in = F.when(F.col("q").isNull(), F.col("x1")).otherwise(
        F.col("q") + F.when(F.col("x1") >= F.col("d"), 1).otherwise(0))
    out = first.join(composed, "key", "left").select("key", e_in.alias("e"))
    out = out.join(partial, "key", "left")
    return out.select("key", F.when(F.col("G").isNull(), F.col("e"))
                      .otherwise(F.expr("shiftright(e + G, cast(L as int))")).cast("bigint").alias("expire"))


def unique_expire_dist(log: DataFrame, pool="all", key="all", min_exp=0, max_exp=MAX_RELATIVE_EXPIRE,
                       limit: int | None = None, chunk: int | None = None, fan_in: int = 256) -> DataFrame:
    """Keys per folded expire time."""
    per_key = folded_expire(log, pool, key, min_exp, max_exp, chunk, fan_in)
    return _finish(per_key.groupBy("expire").agg(F.count(F.lit(1)).alias("cnt")), "expire", limit)
