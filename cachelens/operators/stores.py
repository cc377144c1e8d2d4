"""Stores that a capture must have lost, and stores that put an outdated value back.

Rows of a key on a server instance are in order of (time, line_id). Each row learns what came before
it from running totals, so that a hot key spreads over its time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_seconds, is_get, is_hit
from cachelens.operators.metrics import rate
from cachelens.operators.ordered import KEY_BUCKET, running_totals, time_bucket
from cachelens.operators.value_lives import GROW_COMMANDS, LINE_ORDER, SERVER, is_miss
from cachelens.session import stored


def capture_loss(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """Per server instance and hour, its stores and hits, and the stores that the capture must have lost.

    A hit proves a lost store if it returns another value than the key's latest row that showed
    one, or if the key was deleted since. It proves nothing if the value could have changed
    otherwise: by append or prepend, whose row shows only the added part, or by incr or decr.
    """
    result, at = F.col("result"), F.struct(*LINE_ORDER)
    shows = (F.col("len") > 0) & ((result == "STORED") | is_hit())
    rows = log.where((F.col("key") != "") & (F.col("serverPort") != 0)).select(
        *SERVER, "key", *LINE_ORDER, "value", "len", (result == "STORED").alias("store"), (is_get() & shows).alias("hit"),
        shows.alias("shows"), F.col("command").isin(GROW_COMMANDS).alias("grows"), (result == "DELETED").alias("deletes"),
        F.col("command").isin("incr", "decr").alias("counts"))
    rows = running_totals(rows, [*SERVER, "key"], LINE_ORDER, time_bucket(bucket_seconds), include_current=False, maxes={
        "shown": F.when(F.col("shows"), F.struct(*LINE_ORDER, "value", "len", "grows")),
        "deleted": F.when(F.col("deletes"), at), "counted": F.when(F.col("counts"), at)})
    shown = F.col("shown")

    def since(event: str):
        return F.coalesce(F.col(event) > F.struct(shown["time"], shown["line_id"]), F.lit(False))

    other = (shown["value"] != F.col("value")) | (shown["len"] != F.col("len")) | since("deleted")
    hours = rows.groupBy(*SERVER, floor_seconds(F.col("time"), 3600).alias("hour")).agg(
        F.count_if("store").alias("stores"), F.count_if("hit").alias("hits"),
        F.count_if(F.col("hit") & ~shown["grows"] & ~since("counted") & other).alias("lost_stores"))
    return hours.select("*", rate(F.col("lost_stores"), F.col("stores") + F.col("lost_stores")).alias("lost_share"))


def stale_refills(log: DataFrame, bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """Stores of a client that missed the key just before, while others deleted it or stored another value.

    ``changes`` counts these deletes and stores, ``read_seconds`` is the time from the miss to the
    store, and ``hits_after`` the gets that the stored value served.
    """
    keys, store = [*SERVER, "key"], F.col("result") == "STORED"
    rows = log.where("key != ''").select(
        *keys, *LINE_ORDER, "poolName", "clientIp", "value", "len", is_miss().alias("miss"), (is_get() & is_hit()).alias("hit"),
        store.alias("store"), (store | (F.col("result") == "DELETED")).alias("changes"),
        (store & F.col("command").isin("set", "add")).alias("fills"))
    # rows with the same life lie between two changes of the key
    rows = running_totals(rows, keys, LINE_ORDER, time_bucket(bucket_seconds), sums={"life": F.col("changes")}, keep_bucket=True)
    read, client = F.struct(*LINE_ORDER, "miss", "life"), Window.partitionBy(*keys, "b", "clientIp").orderBy(*LINE_ORDER)
    rows = stored(rows.select("*", F.lag(read).over(client).alias("read"), F.lead("line_id").over(client).isNull().alias("last")), "key_changes")
    # a client's first row of a bucket follows its last one of an earlier bucket
    fill = F.when(F.col("fills") & F.col("read").isNull(), F.struct("poolName", "value", "len")).alias("fill")
    ends = rows.where("last or (fills and read is null)").select(*keys, "clientIp", *LINE_ORDER, "miss", "life", fill)
    ends = ends.withColumn("read", F.lag(read).over(Window.partitionBy(*keys, "clientIp").orderBy(*LINE_ORDER)))
    columns = [*keys, "clientIp", *LINE_ORDER, "life", "read", "poolName", "value", "len"]
    refills = rows.where("fills and read is not null").select(*columns).unionByName(
        ends.where("fill is not null").select("*", "fill.*").select(*columns))
    refills = refills.withColumn("between", F.col("life") - 1 - F.col("read")["life"]).where("read.miss and between > 0")
    # stores of the refill's own value change nothing: count those before the miss and before the refill
    value = [*keys, "value", "len"]
    refill = F.struct("line_id", "time", "poolName", "clientIp", "life", "read", "between")
    marks = refills.select(*value, refill.alias("refill"), F.inline(F.array(
        F.struct(F.col("read")["time"].alias("at"), F.col("read")["line_id"].alias("at_line"), F.lit(1).alias("sign")),
        F.struct(F.col("time").alias("at"), F.col("line_id").alias("at_line"), F.lit(-1).alias("sign")))))
    stores = rows.where("store").select(*value, F.col("time").alias("at"), F.col("line_id").alias("at_line"))
    both = marks.withColumn("store", F.lit(False)).unionByName(stores.withColumn("store", F.lit(True)), allowMissingColumns=True)
    both = running_totals(both, value, ["at", "at_line", "store"], time_bucket(bucket_seconds, "at"), sums={"same": F.col("store")})
    found = both.where("not store").groupBy(*keys, "refill").agg(F.sum(F.col("sign") * F.col("same")).alias("same"))
    found = found.select(*keys, "refill.*", (F.col("refill")["between"] + F.col("same")).alias("changes")).where("changes > 0")
    hits = rows.where("hit").groupBy(*keys, "life").agg(F.count(F.lit(1)).alias("hits"))
    return found.join(hits, [*keys, "life"], "left").select(
        "line_id", "poolName", *keys, "clientIp", "changes", (F.col("time") - F.col("read")["time"]).alias("read_seconds"),
        F.coalesce("hits", F.lit(0)).alias("hits_after"))
