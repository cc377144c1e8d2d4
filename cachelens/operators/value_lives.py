"""How long cached values live, what ends them, and what their absence costs.

A value lives from the row that stored it until it expires, is replaced, is
deleted or is flushed. Each job carries the latest such event of a key forward
to its later rows as a running maximum (:func:`running_totals`), so that no key is
gathered in one task. Rows are in order of (time, line_id) but for
:func:`access_patterns`, which shares the order of the update segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import is_get, is_hit, is_update
from cachelens.operators.metrics import rate
from cachelens.operators.ordered import KEY_BUCKET, running_totals, time_bucket
from cachelens.schema import MAX_RELATIVE_EXPIRE, ORDER_COLUMNS

LINE_ORDER = ["time", "line_id"]
SERVER = ["serverIp", "serverPort"]
# Commands that store a whole value; append and prepend add to one.
STORE_COMMANDS = ["set", "add", "replace", "cas"]
GROW_COMMANDS = ["append", "prepend"]
NEVER = float("inf")


def value_end(time: Column, expire: Column) -> Column:
    """Epoch second at which a value stored or touched at ``time`` ends; infinity for an expire of 0."""
    return (F.when(expire == 0, F.lit(NEVER)).when(expire < 0, time)
            .when(expire > MAX_RELATIVE_EXPIRE, expire.cast("double")).otherwise(time + expire))


def family() -> Column:
    """The key's text before its first colon."""
    return F.substring_index("key", ":", 1).alias("family")


def is_miss() -> Column:
    """A get that found nothing."""
    return is_get() & F.col("result").startswith("END")


def access_patterns(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """Per key family, the patterns that spoil the hit rate.

    ``unread_updates`` are values replaced before any get, ``same_updates``
    rewrite the value that the key's previous update had, and
    ``expired_misses`` are misses of a value whose expire time had passed. The
    last row that stored or deleted counts; append and prepend set no expire time.
    """
    at = F.struct(*ORDER_COLUMNS)
    u, g = is_update(), is_get()
    rows = log.select("key", *ORDER_COLUMNS, u.alias("u"), g.alias("g"), is_hit().alias("hit"), is_miss().alias("miss"))
    rows = running_totals(rows, ["key"], ORDER_COLUMNS, time_bucket(bucket_seconds), include_current=False, maxes={
        "used": F.when(F.col("u") | F.col("g"), F.struct(*ORDER_COLUMNS, "u")),
        "updated": F.when(F.col("u"), at),
        "changed": F.when(F.col("result").isin("STORED", "DELETED"), at)})
    updated, changed = F.col("updated"), F.col("changed")
    expired = (changed["result"] == "STORED") & (value_end(changed["time"], changed["expire"]) <= F.col("time"))
    out = rows.groupBy(family()).agg(
        F.count_if("g").alias("gets"), F.count_if(F.col("g") & F.col("hit")).alias("hits"), F.count_if("u").alias("updates"),
        F.count_if(F.col("u") & F.col("used")["u"]).alias("unread_updates"),
        F.count_if(F.col("u") & (updated["value"] == F.col("value")) & (updated["len"] == F.col("len"))).alias("same_updates"),
        F.count_if(F.col("miss") & expired).alias("expired_misses"))
    return out.select("family", "gets", "hits", rate(F.col("hits"), F.col("gets")).alias("hit_rate"),
                      "updates", "unread_updates", "same_updates", "expired_misses")


def miss_refills(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """One row per gap in which a key was missing on a server: its misses, their clients, and the seconds until it was back.

    A gap starts at a miss and ends at the next row that stores or returns the
    key's value; ``refill_seconds`` is null for a gap that stays open.
    """
    keys = [*SERVER, "key"]
    back = (F.col("result") == "STORED") | (is_get() & is_hit())
    rows = log.where((F.col("key") != "") & (is_miss() | back)).select(
        *keys, *LINE_ORDER, "poolName", "clientIp", is_miss().alias("miss"))
    rows = running_totals(rows, keys, LINE_ORDER, time_bucket(bucket_seconds), include_current=False,
                          sums={"gap": ~F.col("miss")}, maxes={"before": F.struct(*LINE_ORDER, "miss")})
    # of the rows that show a value, only those right after a miss end a gap
    miss = F.col("miss")
    gaps = rows.where(miss | F.col("before")["miss"]).groupBy(*keys, "gap").agg(
        F.min(F.when(miss, F.struct(*LINE_ORDER, "poolName"))).alias("first"), F.count_if(miss).alias("misses"),
        F.count_distinct(F.when(miss, F.col("clientIp"))).alias("clients"),
        F.max(F.when(~miss, F.col("time"))).alias("back"))
    return gaps.select("first.line_id", "first.poolName", *keys, "misses", "clients",
                       (F.col("back") - F.col("first.time")).alias("refill_seconds"))


def live_bytes_by_server_hour(log: DataFrame, bucket_seconds: float = 1.0, key_bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """Keys and bytes that each server instance holds at the end of every hour in which it has rows.

    Values enter the count in the hour that stores them and leave it in the
    first hour whose end they don't live to see; sums over an instance's hours do the rest.
    """
    store, grow = F.col("command").isin(STORE_COMMANDS), F.col("command").isin(GROW_COMMANDS)
    stored, flush, gone = F.col("result") == "STORED", F.col("command") == "flush_all", F.col("result") == "DELETED"
    rows = log.where((stored & (store | grow)) | gone | flush).select(
        *SERVER, "key", *LINE_ORDER, "len", value_end(F.col("time"), F.col("expire")).alias("end"),
        (stored & store).alias("store"), ((stored & store) | gone).alias("opens"), flush.alias("flush"))
    # a flush ends everything on its instance: values of different epochs never meet
    rows = running_totals(rows, SERVER, LINE_ORDER, time_bucket(bucket_seconds), sums={"epoch": F.col("flush")})
    flushes = rows.where("flush").select(*SERVER, (F.col("epoch") - 1).alias("epoch"), F.col("time").alias("flushed"))
    keys = [*SERVER, "epoch", "key"]
    rows = running_totals(rows.where("not flush"), keys, LINE_ORDER, time_bucket(key_bucket_seconds), sums={"life": F.col("opens")},
                          maxes={"value": F.when(F.col("opens"), F.struct(*LINE_ORDER, "store", "end"))})
    value = F.col("value")
    parts = rows.where(F.col("store") | (~F.col("opens") & value["store"] & (F.col("time") < value["end"]))).groupBy(
        *keys, "life", _hour("time").alias("h")).agg(
        F.count_if("store").alias("n"), F.sum("len").alias("bytes"), F.max(value["end"]).alias("end"))
    replaced = rows.where("opens and life > 1").select(*keys, (F.col("life") - 1).alias("life"), F.col("time").alias("replaced"))
    parts = parts.join(replaced, [*keys, "life"], "left").join(flushes, [*SERVER, "epoch"], "left")
    ended, end = F.least("replaced", "flushed"), F.when(F.col("end") < NEVER, F.col("end"))
    # the first hour whose end comes after the row that ended the value, or not before its expiry
    parts = parts.withColumn("left", F.least(F.floor(ended / 3600.0), F.ceil(end / 3600.0) - 1))
    steps = parts.where("left is null or left > h").select(*SERVER, F.inline(F.array(
        F.struct(F.col("h").alias("h"), F.col("n").alias("n"), F.col("bytes").alias("bytes")),
        F.struct(F.col("left").alias("h"), (-F.col("n")).alias("n"), (-F.col("bytes")).alias("bytes"))))).where("h is not null")
    hours = log.groupBy(*SERVER, _hour("time").alias("h")).agg(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("bytes"))
    both = steps.withColumn("seen", F.lit(False)).unionByName(hours.withColumn("seen", F.lit(True))).groupBy(*SERVER, "h").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max("seen").alias("seen"))
    so_far = "over (partition by serverIp, serverPort order by h rows between unbounded preceding and current row)"
    return both.select(*SERVER, F.timestamp_seconds(F.col("h") * 3600).alias("hour"), F.expr(f"sum(n) {so_far}").alias("live_keys"),
                       F.expr(f"sum(bytes) {so_far}").alias("live_bytes"), "seen").where("seen").drop("seen")


def _hour(time: str) -> Column:
    return F.floor(F.col(time) / 3600.0)


def touch_ttl_refresh(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """Per key family with touches, how often they extend a value's life and how many hits that saves.

    ``log`` has the new expire time of a touch in ``expire``. ``saved_gets`` are
    hits at a time when the value would have been gone without its touches.
    """
    touch, touched = F.col("command") == "touch", F.col("result") == "TOUCHED"
    rows = log.select("key", *LINE_ORDER, value_end(F.col("time"), F.col("expire")).alias("end"), touch.alias("touch"),
                      (touch & touched).alias("touched"), (is_get() & is_hit()).alias("hit"), (F.col("result") == "STORED").alias("store"),
                      F.col("result").isin("STORED", "DELETED").alias("opens"))
    rows = rows.where("touch or hit or opens")
    rows = running_totals(rows, ["key"], LINE_ORDER, time_bucket(bucket_seconds), include_current=False, maxes={
        "value": F.when(F.col("opens"), F.struct(*LINE_ORDER, "store", "end")),
        "renewal": F.when(F.col("touched"), F.struct(*LINE_ORDER, "end"))})
    value, renewal = F.col("value"), F.col("renewal")
    renewed = F.coalesce(F.struct(renewal["time"], renewal["line_id"]) > F.struct(value["time"], value["line_id"]), F.lit(False))
    end = F.when(renewed, renewal["end"]).otherwise(value["end"])
    return rows.groupBy(family()).agg(
        F.count_if("touch").alias("touches"), F.count_if("touched").alias("touched"),
        F.count_if(F.col("touched") & value["store"] & (F.col("end") > end)).alias("extended"),
        F.count_if(F.col("hit") & value["store"] & renewed & (F.col("time") >= value["end"])).alias("saved_gets")).where("touches > 0")
