"""Update-to-get sequence analytics.

Per key, in the order (time, command, result, len, value, expire), every
update opens a segment that lasts until the key's next update; the gets in
between are the reads the cached value served. Rows before a key's first
update are ignored.

The rows are scanned per key and time bucket, so a hot key spreads over as
many tasks as it has buckets. Most segments begin and end within a bucket and
are finished there. Only the rest, at most three rows per key and bucket,
goes on to a scan per key, where the gets of later buckets join the segment
that is still open and each segment learns when the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_at, has_error, is_delete, is_get, is_hit, is_update
from cachelens.operators.metrics import rate
from cachelens.operators.ordered import KEY_BUCKET, running_totals, time_bucket
from cachelens.schema import ORDER_COLUMNS
from cachelens.session import stored

SEGMENT_COLUMNS = ["key", "seg", "ut", "gets", "lg", "nu"]
SPAN_COLUMNS = ["key", "b", "s", "ut", "u", "gets", "lg", "nu", "nuu"]


def segment_rows(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """Gets and updates with ``seg``, the number of updates of the key up to the row; rows before the first are dropped."""
    rows = log.where(is_get() | is_update()).select("key", *ORDER_COLUMNS, is_update().alias("u"), is_get().alias("g"))
    return running_totals(rows, ["key"], ORDER_COLUMNS, time_bucket(bucket_seconds), sums={"seg": F.col("u")}).where("seg > 0")


def _spans(log: DataFrame, delete_ends_life: bool, bucket_seconds: float, first_n: int) -> DataFrame:
    """The stretches of each key and time bucket ``b``: number 0 before the first opening row, then one per opening row.

    ``ut`` and ``u`` are the time of the opening row and whether it is an update, ``nu`` and ``nuu`` the
    same of the next one in the bucket; ``gets``, ``lg`` and ``firsts`` the number of
    gets, the time of the last and of the first ``first_n``.
    """
    opens = is_update() | is_delete() if delete_ends_life else is_update()
    rows = log.where(is_get() | opens).select(
        "key", *ORDER_COLUMNS, "poolName", time_bucket(bucket_seconds).alias("b"), is_update().alias("u"), is_get().alias("g"), opens.alias("o"))
    order = Window.partitionBy("key", "b").orderBy(*ORDER_COLUMNS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"s": F.count_if("o").over(order), "n": F.count_if("g").over(order)})
    firsts = F.lit(None).cast("array<double>")
    if first_n:
        rows = rows.withColumn("n", F.col("n") - F.coalesce(F.max(F.when(F.col("o"), F.col("n"))).over(order), F.lit(0)))
        firsts = F.array_sort(F.collect_list(F.when(F.col("g") & (F.col("n") <= first_n), F.col("time"))))
    found = rows.groupBy("key", "b", "s").agg(
        F.max(F.when(F.col("o"), F.col("time"))).alias("ut"), F.bool_or(F.col("o") & F.col("u")).alias("u"),
        F.max(F.when(F.col("o"), F.col("poolName"))).alias("poolName"), F.count_if("g").alias("gets"),
        F.max(F.when(F.col("g"), F.col("time"))).alias("lg"), firsts.alias("firsts"))
    following = Window.partitionBy("key", "b").orderBy("s")
    return found.withColumns({"nu": F.lead("ut").over(following), "nuu": F.lead("u").over(following)})


def _numbered(spans: DataFrame) -> DataFrame:
    """The first two and the last stretch of each bucket with ``seg``, the number of opening rows of the key so far."""
    along = Window.partitionBy("key").orderBy("b", "s")
    opened = F.col("s") - F.when(F.lag("b").over(along) == F.col("b"), F.lag("s").over(along)).otherwise(0)
    return spans.where("s <= 1 or nu is null").withColumn("opened", opened).withColumn("seg", F.sum("opened").over(along))


def _finished(spans: DataFrame) -> DataFrame:
    """Segments that begin and end within a bucket and are not its first."""
    return spans.where("s > 1 and nu is not null")


def _linked(numbered: DataFrame) -> DataFrame:
    """Segments put together across buckets."""
    found = numbered.where("seg > 0").groupBy("key", "seg").agg(
        F.max("ut").alias("ut"), F.bool_or("u").alias("u"), F.sum("gets").alias("gets"), F.max("lg").alias("lg"),
        F.max("nu").alias("nu"), F.bool_or("nuu").alias("nuu"))
    following = Window.partitionBy("key").orderBy("seg")
    return found.withColumns({"nu": F.coalesce("nu", F.lead("ut").over(following)), "nuu": F.coalesce("nuu", F.lead("u").over(following))})


def segments(log: DataFrame, delete_ends_life: bool = False, bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """One row per segment, without its number: start ``ut``, gets, last get ``lg``, next start ``nu``; ``u`` and ``nuu``: is it an update."""
    spans = _spans(log, delete_ends_life, bucket_seconds, 0)
    columns = ["key", "ut", "u", "gets", "lg", "nu", "nuu"]
    return _finished(spans).select(*columns).unionByName(_linked(_numbered(spans)).select(*columns))


def update_segments(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """One row per (key, seg), seg counting the key's updates from 1."""
    return link_spans(stored(update_spans(log, bucket_seconds), "segment_spans"))


def update_spans(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """The stretches between updates within each key and time bucket ``b``; they depend on the rows of that bucket only."""
    return _spans(log, False, bucket_seconds, 0).select(*SPAN_COLUMNS)


def link_spans(spans: DataFrame) -> DataFrame:
    """The update segments of a table with the spans of all buckets; it is read along two branches."""
    numbered = _numbered(spans)
    before = numbered.where("s = 1 and nu is not null").select("key", "b", (F.col("seg") - 1).alias("before"))
    inner = _finished(spans).join(before, ["key", "b"]).withColumn("seg", F.col("before") + F.col("s"))
    return inner.select(*SEGMENT_COLUMNS).unionByName(_linked(numbered).select(*SEGMENT_COLUMNS))


def nth_gets(log: DataFrame, first_n: int, bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """The first ``first_n`` gets of every segment: ``key, n, ut, time, poolName``, the pool being that of the update."""
    spans = _spans(log, False, bucket_seconds, first_n)
    segment = Window.partitionBy("key", "seg").orderBy("b", "s")
    linked = _numbered(spans).where("seg > 0").select(
        "key", F.first("ut").over(segment).alias("ut"), F.first("poolName").over(segment).alias("poolName"), "firsts",
        F.coalesce(F.sum("gets").over(segment.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    every = _finished(spans).select("key", "ut", "poolName", "firsts", F.lit(0).cast("bigint").alias("before")).unionByName(linked)
    return every.select("key", "ut", "poolName", "before", F.posexplode("firsts").alias("at", "time")).select(
        "key", (F.col("before") + F.col("at") + 1).cast("int").alias("n"), "ut", "time", "poolName").where(F.col("n") <= first_n)


def _bin_range(df: DataFrame, d, start, end) -> DataFrame:
    df = df.select("*", floor_at(d, 1).alias("interval"))
    if start is not None:
        df = df.where(F.col("interval") >= F.lit(float(start)))
    if end is not None:
        df = df.where(F.col("interval") <= F.lit(float(end)))
    return df


def nth_get_interval(log: DataFrame, n: int = 1, start=None, end=None,
                     bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    hits = nth_gets(log, n, bucket_seconds).where(F.col("n") == n)
    binned = _bin_range(hits, F.col("time") - F.col("ut"), start, end)
    return binned.groupBy("interval").agg(F.count(F.lit(1)).alias("cnt")).orderBy("interval")


def first_n_get_interval(log: DataFrame, first_n: int = 3, start=None, end=None,
                         bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    hits = nth_gets(log, first_n, bucket_seconds)
    binned = _bin_range(hits, F.col("time") - F.col("ut"), start, end)
    return (binned.groupBy("n", "interval")
            .agg(F.count(F.lit(1)).alias("cnt")).orderBy("n", "interval"))


def last_get_interval(log: DataFrame, start=None, end=None, bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    seg = segments(log, bucket_seconds=bucket_seconds)
    seg = seg.where(F.col("nu").isNotNull() & (F.col("gets") > 0))
    binned = _bin_range(seg, F.col("nu") - F.col("lg"), start, end)
    return binned.groupBy("interval").agg(F.count(F.lit(1)).alias("cnt")).orderBy("interval")


def life_span(log: DataFrame, all_segments: bool = False, start=None, end=None,
              bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """Life of values until the next update; by default only values never read."""
    seg = segments(log, bucket_seconds=bucket_seconds).where(F.col("nu").isNotNull())
    if not all_segments:
        seg = seg.where(F.col("gets") == 0)
    binned = _bin_range(seg, F.col("nu") - F.col("ut"), start, end)
    return binned.groupBy("interval").agg(F.count(F.lit(1)).alias("cnt")).orderBy("interval")


def life_benefit(log: DataFrame, delete_ends_life: bool = False, start=None, end=None,
                 bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """Per life-span bin, the gets served by values of that life span."""
    seg = segments(log, delete_ends_life, bucket_seconds).where(F.col("nu").isNotNull())
    if delete_ends_life:
        seg = seg.where(F.col("u") & F.col("nuu"))
    binned = _bin_range(seg, F.col("nu") - F.col("ut"), start, end)
    return (binned.groupBy("interval").agg(F.sum("gets").cast("bigint").alias("gets"))
            .orderBy("interval"))


def first_get_delays(log: DataFrame, bucket_seconds: float = KEY_BUCKET) -> DataFrame:
    """Per segment with a get: its update's pool and the delay to the first get."""
    hits = nth_gets(log, 1, bucket_seconds)
    return hits.select("poolName", (F.col("time") - F.col("ut")).alias("d"))


# Memcached reads an expire above 30 days (in seconds) as an absolute Unix time.
RELATIVE_EXPIRE_LIMIT = 2592000


def key_ttl_fit(log: DataFrame, bucket_seconds: float = 1.0, long_factor: float = 10.0) -> DataFrame:
    """Per key family (key text before the first ':'), how set expire times fit observed use.

    Every update opens a value's life; its expire time is the TTL (an
    absolute expire is turned into seconds after the update). For values
    that was stored with a TTL the job counts those read after their TTL had passed
    (``ttl_too_short``) and those whose last read, or the update itself when
    never read, came before ``1/long_factor`` of the TTL (``ttl_too_long``). A
    value's use ends at its last get before the key's next update, or at the
    end of the capture.
    """
    rows = segment_rows(log, bucket_seconds=bucket_seconds)
    seg = rows.groupBy("key", "seg").agg(
        F.min("time").alias("ut"), F.count_if(F.col("g")).alias("gets"),
        F.min(F.when(F.col("g"), F.col("time"))).alias("fg"),
        F.max(F.when(F.col("g"), F.col("time"))).alias("lg"),
        F.max(F.when(F.col("u") & _stores(), F.col("expire"))).alias("expire"))
    ttl = (F.when(F.col("expire") > RELATIVE_EXPIRE_LIMIT, F.col("expire") - F.col("ut"))
           .otherwise(F.col("expire").cast("double")))
    seg = seg.select(F.substring_index("key", ":", 1).alias("family"), "gets",
                     (F.col("fg") - F.col("ut")).alias("first_get"), (F.col("lg") - F.col("ut")).alias("last_get"),
                     (F.coalesce("expire", F.lit(0)) > 0).alias("has_ttl"), ttl.alias("ttl"))
    has = F.col("has_ttl")
    used = F.coalesce(F.col("last_get"), F.lit(0.0))
    fam = seg.groupBy("family").agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(has).alias("updates_with_ttl"),
        F.avg(F.when(has, F.col("ttl"))).alias("avg_ttl"),
        F.min(F.when(has, F.col("ttl"))).alias("min_ttl"), F.max(F.when(has, F.col("ttl"))).alias("max_ttl"),
        F.count_if(F.col("gets") > 0).alias("read_values"),
        F.avg("first_get").alias("avg_first_get"), F.avg("last_get").alias("avg_last_get"),
        F.max("last_get").alias("max_last_get"),
        F.count_if(has & (F.col("last_get") > F.col("ttl"))).alias("ttl_too_short"),
        F.count_if(has & (used * F.lit(float(long_factor)) < F.col("ttl"))).alias("ttl_too_long"))
    return fam.select(
        "*", rate(F.col("ttl_too_short"), F.col("updates_with_ttl")).alias("ttl_too_short_share"),
        rate(F.col("ttl_too_long"), F.col("updates_with_ttl")).alias("ttl_too_long_share"))


def _stores() -> Column:
    """Commands that store a value with a fresh expire time, when they succeeded."""
    c = F.col("command")
    return ((c.startswith("set") | c.startswith("add") | c.startswith("replace") | c.startswith("cas"))
            & (F.col("result") == "STORED"))


def get_miss_causes(log: DataFrame, bucket_seconds: float = 1.0) -> DataFrame:
    """Per pool, get misses split by cause.

    A miss is a get whose result is known and neither a value nor an error. Looking at
    the key's latest earlier store (set, add, replace or cas answered
    ``STORED``) and latest earlier delete answered ``DELETED``, a miss is
    ``cold`` when the capture holds no earlier store, ``deleted`` when a
    delete came after the store, ``expired`` when the store's expire time had
    passed (an expire above 30 days is an absolute time, a negative one
    expires at once), and ``evicted`` otherwise: the value should still have
    been cached. ``touch`` and ``flush_all`` are not followed.

    The latest store and delete of each row's key are running maxima of the
    rows' order in :func:`running_totals`, so no key is gathered in one task
    and no join is needed.
    """
    stores = _stores()
    deletes = is_delete() & (F.col("result") == "DELETED")
    rows = log.where(stores | deletes | is_get()).select(
        "key", *ORDER_COLUMNS, "poolName", is_get().alias("g"), stores.alias("st"), deletes.alias("dl"))
    at = F.struct(*ORDER_COLUMNS)
    rows = running_totals(rows, ["key"], ORDER_COLUMNS, time_bucket(bucket_seconds),
                          maxes={"last_store": F.when(F.col("st"), at), "last_delete": F.when(F.col("dl"), at)})
    store, delete = F.col("last_store"), F.col("last_delete")
    exp, stored_at = store["expire"], store["time"]
    expires_at = (F.when(exp > RELATIVE_EXPIRE_LIMIT, exp.cast("double"))
                  .when(exp < 0, stored_at).otherwise(stored_at + exp))
    miss = ~is_hit() & ~has_error() & (F.col("result") != "")
    cold = store.isNull()
    deleted = ~cold & delete.isNotNull() & (delete > store)
    expired = ~cold & ~deleted & (exp != 0) & (F.col("time") >= expires_at)
    evicted = ~cold & ~deleted & ~expired
    per_pool = rows.where(F.col("g")).groupBy("poolName").agg(
        F.count(F.lit(1)).alias("gets"), F.count_if(miss).alias("misses"),
        F.count_if(miss & cold).alias("cold_misses"), F.count_if(miss & deleted).alias("deleted_misses"),
        F.count_if(miss & expired).alias("expired_misses"), F.count_if(miss & evicted).alias("evicted_misses"),
        F.avg(F.when(miss & evicted, F.col("time") - stored_at)).alias("avg_evicted_age"))
    return per_pool.select("*", rate(F.col("evicted_misses"), F.col("misses")).alias("evicted_share"))
