"""Faults that show only between server instances or after one was emptied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachelens.functions.columns import is_get, is_hit, is_update
from cachelens.operators.metrics import rate
from cachelens.operators.ordered import running_totals, time_bucket
from cachelens.operators.value_lives import SERVER, is_miss


def flush_misses(log: DataFrame, minutes: int = 5, bucket_seconds: float = 1.0) -> DataFrame:
    """Per server instance with a flush, gets and misses in each minute after it, next to the usual miss rate.

    A get belongs to the latest flush at or before its time. Gets before the
    first flush, or later than ``minutes`` after theirs, make the usual rate.
    """
    flush = F.col("command") == "flush_all"
    rows = log.where(is_get() | flush).select(*SERVER, "time", is_get().alias("g"), is_miss().alias("miss"))
    # at equal times a flush comes first
    rows = running_totals(rows, SERVER, ["time", "g"], time_bucket(bucket_seconds),
                          maxes={"flushed": F.when(~F.col("g"), F.col("time"))}).where("g")
    minute = F.floor((F.col("time") - F.col("flushed")) / 60.0).cast("int")
    counts = rows.groupBy(*SERVER, F.when(minute < minutes, minute).alias("minute")).agg(
        F.count(F.lit(1)).alias("gets"), F.count_if("miss").alias("misses"))
    usual = counts.where("minute is null").select(*SERVER, rate(F.col("misses"), F.col("gets")).alias("usual_miss_rate"))
    every = log.where(flush).select(*SERVER).distinct().select(
        "*", F.explode(F.array(*map(F.lit, range(minutes)))).alias("minute"))
    return every.join(counts, [*SERVER, "minute"], "left").join(usual, SERVER, "left").select(
        *SERVER, "minute", F.coalesce("gets", F.lit(0)).alias("gets"), F.coalesce("misses", F.lit(0)).alias("misses"), "usual_miss_rate")


def split_keys(log: DataFrame) -> DataFrame:
    """Keys that clients send to two or more server instances, with one row per instance.

    ``outdated`` tells whether the last value seen on the instance differs from the
    last one seen anywhere; it is null where the instance shows no value.
    Rows are counted per instance first, so a window sees one row per key and instance.
    """
    shows = (F.col("len") > 0) & ((F.col("result") == "STORED") | is_hit())
    each = log.where((F.col("key") != "") & (F.col("serverPort") != 0)).groupBy("key", *SERVER).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_update()).alias("updates"), F.max("time").alias("last_time"),
        F.max(F.when(shows, F.struct("time", "line_id", "value", "len"))).alias("shown"))
    key = Window.partitionBy("key")
    each = each.select("*", F.count(F.lit(1)).over(key).alias("instances"), F.max("shown").over(key).alias("latest"))
    shown, latest = F.col("shown"), F.col("latest")
    return each.where("instances > 1").select(
        "key", *SERVER, "rows", "updates", "last_time",
        ((shown["value"] != latest["value"]) | (shown["len"] != latest["len"])).alias("outdated"))
