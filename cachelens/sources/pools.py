"""The pool file and the pool lookup (the log's only dimension join).

Pool file lines are ``poolname member,member,...``. Each parsed access row
gets the pool whose member list holds its server ``ip:port``; failing that,
a member whose IP equals the client IP; failing that, ``default``. The member
table is tiny next to the log, so it is broadcast, but only after its row
count has been checked against a bound; beyond the bound Spark's ordinary
shuffle join is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.operators.joins import has_at_most
from cachelens.session import stored

# White space trimmed around pool file lines and members: space, tab, CR, LF.
POOL_BLANKS = " \t\r\n"
DEFAULT_POOL = "default"
# Length of the strings on which member lists and addresses meet in the substring lookup.
GRAM = 12


def _trim(c):
    return F.trim(c, F.lit(POOL_BLANKS))


def pool_lines(pool_file: DataFrame) -> DataFrame:
    """Usable pool file lines: ``line_no, pool, members`` (text after the first space)."""
    line = _trim(F.col("line"))
    pos = F.instr(line, F.lit(" "))
    split = pool_file.select(
        "line_no",
        F.when(pos > 0, F.substr(line, F.lit(1), pos - 1)).alias("pool"),
        F.when(pos > 0, F.substr(line, pos + 1)).alias("members"),
    )
    return split.where(
        F.col("pool").isNotNull() & (_trim(F.col("pool")) != "") & (_trim(F.col("members")) != "")
    ).select("line_no", _trim(F.col("pool")).alias("pool"), "members")


def pool_members(pool_file: DataFrame) -> DataFrame:
    """One row per member address of every usable pool line: ``line_no, pool, member``."""
    return (
        pool_lines(pool_file)
        .select("line_no", "pool", F.explode(F.split(F.col("members"), ",", -1)).alias("m"))
        .select("line_no", "pool", _trim(F.col("m")).alias("member"))
        .where(F.col("member") != "")
    )


def _first_pool(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min_by("pool", "line_no").alias("pool"))


def assign_pools(parsed: DataFrame, members: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Exact pool lookup: add ``poolName`` to rows holding ``server`` and ``clientIp``.

    A member listed by several pool lines belongs to the earliest line.
    """
    servers = _first_pool(members.select(F.col("member").alias("addr"), "pool", "line_no"), "addr")
    clients = _first_pool(
        members.select(F.substring_index("member", ":", 1).alias("ip"), "pool", "line_no"), "ip"
    )
    servers = servers.select(F.col("addr").alias("_srv"), F.col("pool").alias("_sp"))
    clients = clients.select(F.col("ip").alias("_cli"), F.col("pool").alias("_cp"))
    # Both lookup maps have at most as many rows as the member table.
    if has_at_most(members, max_broadcast_rows):
        servers, clients = F.broadcast(servers), F.broadcast(clients)
    out = (parsed.join(servers, parsed["server"] == servers["_srv"], "left")
           .join(clients, F.col("clientIp") == clients["_cli"], "left"))
    return out.withColumn("poolName", F.coalesce("_sp", "_cp", F.lit(DEFAULT_POOL))).drop(
        "_srv", "_sp", "_cli", "_cp")


def _first_pool_with(texts: DataFrame, lines: DataFrame, size: int = GRAM) -> DataFrame:
    """(text, pool) of the earliest pool line whose member list contains each ``text``.

    Lists and texts meet on equal strings of ``size`` characters: every one of a
    list, the last one of a text. Shorter texts meet strings of their own length.
    """
    def strings(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length("members") - (length - 1), F.lit(1))), lambda i: F.substr("members", i, F.lit(length)))

    sizes = [r[0] for r in texts.select(F.least(F.length("text"), F.lit(size))).distinct().collect()]  # at most size + 1
    grams = lines.select("line_no", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *map(strings, sizes)))).alias("gram"))
    met = texts.withColumn("gram", F.right("text", F.lit(size))).join(grams, "gram").join(lines, "line_no")
    return met.where(F.instr("members", F.col("text")) > 0).groupBy("text").agg(F.min_by("pool", "line_no").alias("pool"))


def assign_pools_substring(parsed: DataFrame, pool_file: DataFrame) -> DataFrame:
    """Pool lookup by substring on each raw member list, as the original tool matched.

    A line matches the server when its member text contains the server token,
    else the client when it contains ``clientIp + ':'``; the earliest matching
    line wins. Only distinct addresses are searched for, with joins on equal
    strings, and the result is joined back on the address.
    """
    lines = pool_lines(pool_file)
    seen = stored(parsed.select("server", "clientIp").distinct(), "pool_addresses")
    servers = _first_pool_with(seen.select(F.col("server").alias("text")).distinct(), lines)
    clients = _first_pool_with(seen.select(F.concat("clientIp", F.lit(":")).alias("text")).distinct(), lines)
    return (parsed.join(servers.select(F.col("text").alias("server"), F.col("pool").alias("_sp")), "server", "left")
            .withColumn("_c", F.concat("clientIp", F.lit(":")))
            .join(clients.select(F.col("text").alias("_c"), F.col("pool").alias("_cp")), "_c", "left")
            .withColumn("poolName", F.coalesce("_sp", "_cp", F.lit(DEFAULT_POOL))).drop("_sp", "_c", "_cp"))
