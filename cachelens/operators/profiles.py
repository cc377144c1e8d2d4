"""Traffic profiles: per pool and hour, per key, per key family, per client, per server minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_seconds, has_error, is_delete, is_get, is_hit, is_set, is_update
from cachelens.operators.metrics import rate
from cachelens.schema import ORDER_COLUMNS, PROTOCOL_KEY_LIMIT


def hit_rate_by_pool_hour(log: DataFrame) -> DataFrame:
    agg = log.groupBy("poolName", floor_seconds(F.col("time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_get()).alias("gets"),
        F.count_if(is_get() & is_hit()).alias("hits"), F.count_if(has_error()).alias("errors"))
    return agg.select("poolName", "hour", "requests", "gets", "hits",
                      rate(F.col("hits"), F.col("gets")).alias("hit_rate"), "errors")


def top_keys(log: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` keys of each pool by accesses (ties by key).

    The rank filter lets Spark cut each task's candidates to ``k`` per pool
    before the shuffle by pool (a group limit), so a pool with many keys never
    sends them all to one task.
    """
    per_key = log.groupBy("poolName", "key").agg(
        F.count(F.lit(1)).alias("accesses"), F.count_if(is_get()).alias("gets"),
        F.count_if(is_update()).alias("updates"))
    w = Window.partitionBy("poolName").orderBy(F.col("accesses").desc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "poolName", "key", F.col("rank").cast("int").alias("rank"), "accesses", "gets", "updates")


def key_family_profile(log: DataFrame) -> DataFrame:
    fam = log.withColumn("family", F.substring_index("key", ":", 1))
    return fam.groupBy("family").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("distinct_keys"),
        F.count_if(is_get()).alias("gets"), F.count_if(is_get() & is_hit()).alias("hits"),
        F.count_if(has_error()).alias("errors"), F.count_if(is_update()).alias("updates"),
        F.count_if(is_delete()).alias("deletes"),
        F.avg(F.when(is_set() & (F.col("len") > 0), F.col("len"))).alias("avg_set_len"),
        F.max(F.length("key")).cast("int").alias("max_key_len"))


def key_profile(log: DataFrame) -> DataFrame:
    """One row per key; the last expire comes from a partial ``max_by`` over the key's updates."""
    u = is_update()
    return log.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_get()).alias("gets"),
        F.count_if(is_get() & is_hit()).alias("hits"), F.count_if(u).alias("updates"),
        F.count_if(is_delete()).alias("deletes"),
        F.count_distinct(F.when(u & (F.col("len") > 0), F.struct("value", "len"))).alias("distinct_values"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.max_by(F.when(u, F.col("expire")), F.when(u, F.struct(*ORDER_COLUMNS))).alias("last_expire"))


def client_command_mix(log: DataFrame) -> DataFrame:
    return log.groupBy("clientIp", "poolName", "command").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has_error()).alias("errors"))


def server_minutes(log: DataFrame) -> DataFrame:
    """Per server instance and minute: requests, gets, updates, errors and exact distinct keys."""
    return log.groupBy("serverIp", "serverPort", floor_seconds(F.col("time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_get()).alias("gets"),
        F.count_if(is_update()).alias("updates"), F.count_if(has_error()).alias("errors"),
        F.count_distinct("key").alias("distinct_keys"))


def bad_minute(errors, requests, min_errors: int = 3, min_share: float = 0.2):
    return (errors >= F.lit(min_errors)) & (errors >= F.lit(min_share) * requests)


def error_bursts(log: DataFrame, min_errors: int = 3, min_share: float = 0.2) -> DataFrame:
    """Runs of adjacent bad minutes per server instance (gaps-and-islands over bad minutes)."""
    minutes = log.groupBy("serverIp", "serverPort", F.floor(F.col("time") / F.lit(60.0)).alias("m")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(has_error()).alias("errors"))
    bad = minutes.where(bad_minute(F.col("errors"), F.col("requests"), min_errors, min_share))
    w = Window.partitionBy("serverIp", "serverPort").orderBy("m")
    islands = bad.withColumn("grp", F.col("m") - F.row_number().over(w))
    bursts = islands.groupBy("serverIp", "serverPort", "grp").agg(
        F.min("m").alias("m0"), F.max("m").alias("m1"), F.count(F.lit(1)).alias("minutes"),
        F.sum("errors").alias("errors"), F.sum("requests").alias("requests"))
    return bursts.select(
        "serverIp", "serverPort", F.timestamp_seconds(F.col("m0") * 60).alias("start"),
        F.timestamp_seconds(F.col("m1") * 60 + 60).alias("end"), "minutes",
        F.col("errors").cast("bigint").alias("errors"), F.col("requests").cast("bigint").alias("requests"))


def large_values(log: DataFrame, min_len: int = 1 << 20) -> DataFrame:
    return log.where(F.col("len") >= min_len).groupBy("poolName", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.max("len").alias("max_len"), F.count_if(has_error()).alias("failed"))


def long_keys(log: DataFrame, limit: int = PROTOCOL_KEY_LIMIT) -> DataFrame:
    return log.where(F.length("key") > limit).groupBy("key").agg(F.count(F.lit(1)).alias("rows")).select(
        "key", F.length("key").cast("int").alias("key_len"),
        F.octet_length("key").cast("int").alias("key_bytes"), "rows")


def hot_key_share_by_minute(log: DataFrame) -> DataFrame:
    """Per server instance and minute, the busiest key and its share of the requests.

    Counts per (server, minute, key) are a partial aggregate, so a hot key is
    combined on the map side before the shuffle; the busiest key of each
    (server, minute) is then the minimum of (-count, key), again a partial
    aggregate. Rows without a key (``stats`` and unknown commands) count as
    requests but are never the busiest key.
    """
    minute = floor_seconds(F.col("time"), 60).alias("minute")
    per_key = log.groupBy("serverIp", "serverPort", minute, "key").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("key") != "", F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key"))))
    per_min = per_key.groupBy("serverIp", "serverPort", "minute").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count_if(F.col("key") != "").alias("keys"),
        best.alias("_top"))
    return per_min.select(
        "serverIp", "serverPort", "minute", "requests", "keys",
        F.col("_top.key").alias("top_key"), (-F.col("_top.neg")).alias("top_key_requests"),
        rate(-F.col("_top.neg"), F.col("requests")).alias("top_key_share"))


def client_error_share(log: DataFrame) -> DataFrame:
    """Per client IP and pool: requests, failed requests and their share, for gets and updates too."""
    err = has_error()
    agg = log.groupBy("clientIp", "poolName").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(err).alias("errors"),
        F.count_if(is_get()).alias("gets"), F.count_if(is_get() & err).alias("get_errors"),
        F.count_if(is_update()).alias("updates"), F.count_if(is_update() & err).alias("update_errors"),
        F.min(F.when(err, F.col("time"))).alias("first_error"),
        F.max(F.when(err, F.col("time"))).alias("last_error"))
    return agg.select(
        "clientIp", "poolName", "requests", "errors", rate(F.col("errors"), F.col("requests")).alias("error_share"),
        "gets", "get_errors", "updates", "update_errors", "first_error", "last_error")


def hit_rate_change(log: DataFrame, moment: float) -> DataFrame:
    """Per pool and key family, its part in the change of the pool's hit rate at a moment in epoch seconds.

    ``rate_effect`` is what the family's own hit rate did, ``mix_effect`` what
    its share of the pool's gets did; over the families of a pool they add up to the whole
    change. A family without gets in a period has the other period's hit rate there.
    Pools without gets before or after the moment are left out.
    """
    before = F.col("time") < F.lit(float(moment))
    counts = {"gets_before": before, "hits_before": before & is_hit(), "gets_after": ~before, "hits_after": ~before & is_hit()}
    families = log.where(is_get()).groupBy("poolName", F.substring_index("key", ":", 1).alias("family")).agg(
        *[F.count_if(c).alias(n) for n, c in counts.items()])
    pools = families.groupBy("poolName").agg(*[F.sum(n).alias(f"all_{n}") for n in counts]).where("all_gets_before > 0 and all_gets_after > 0")
    share1, share2 = F.col("gets_before") / F.col("all_gets_before"), F.col("gets_after") / F.col("all_gets_after")
    own1, own2 = rate(F.col("hits_before"), F.col("gets_before")), rate(F.col("hits_after"), F.col("gets_after"))
    rate1, rate2 = F.coalesce(own1, own2), F.coalesce(own2, own1)
    usual = (F.col("all_hits_before") / F.col("all_gets_before") + F.col("all_hits_after") / F.col("all_gets_after")) / 2
    return families.join(pools, "poolName").select(
        "poolName", "family", *counts, ((share1 + share2) / 2 * (rate2 - rate1)).alias("rate_effect"),
        ((share2 - share1) * ((rate1 + rate2) / 2 - usual)).alias("mix_effect"))
