"""Parse raw capture lines into typed access-log rows.

A capture line is ``time server client command key flag expire setlen result
getflag getlen checksum`` separated by single spaces. Parsing is a single
projection of built-in expressions over ``split``; nothing leaves the JVM.

Every line gets a ``reason``: ``ok`` for kept lines, else the first failing
check among ``short`` (fewer than 12 tokens), ``bad_time`` (first token not a
finite decimal number) and ``too_long`` (value length above 4 MiB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import floor_at, int_token
from cachelens.schema import (
    GET_TOKENS, KNOWN_TOKENS, MAX_VALUE_LEN, MIN_TOKENS, SET_TOKENS,
)

# A finite decimal number: optional sign, digits with an optional fraction.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INF = float("inf")


def tokens(line: Column) -> Column:
    """Right-trim spaces, then split on single spaces; empty tokens count."""
    return F.split(F.rtrim(line, F.lit(" ")), " ", -1)


def _tok(t: Column, i: int) -> Column:
    return F.get(t, i)


def _ip(addr: Column) -> Column:
    return F.substring_index(addr, ":", 1)


def _port(addr: Column) -> Column:
    pos = F.instr(addr, F.lit(":"))
    rest = F.when(pos > 0, F.substr(addr, pos + 1))
    return int_token(rest, "int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a drop reason for every capture line.

    Input columns: ``line_id, file_id, line_no, line``. Output keeps those and
    adds ``reason, time, server, serverIp, serverPort, clientIp, clientPort,
    command, flag, expire, len, value, key, result`` (``server`` is the raw
    ``ip:port`` token used for pool matching). Fields of short lines are null.
    """
    t = F.col("_t")
    t0, t1, t2, t3 = _tok(t, 0), _tok(t, 1), _tok(t, 2), _tok(t, 3)
    g = t3.isin(GET_TOKENS)
    s = t3.isin(SET_TOKENS)
    known = t3.isin(KNOWN_TOKENS)
    time_ok = t0.rlike(_DECIMAL_PATTERN)
    raw_time = F.when(time_ok, t0.try_cast("double"))
    length = (F.when(g, int_token(_tok(t, 10), "int"))
              .when(s, int_token(_tok(t, 7), "int"))
              .otherwise(F.lit(0)))
    short = F.size(t) < MIN_TOKENS
    reason = (F.when(short, F.lit("short"))
              .when(raw_time.isNull() | (F.abs(raw_time) == F.lit(_INF)), F.lit("bad_time"))
              .when(length > MAX_VALUE_LEN, F.lit("too_long"))
              .otherwise(F.lit("ok")))
    return (
        # The tokens come out of a generator so that a later filter on the
        # reason is not pushed below it and the split runs once per line.
        lines.select("line_id", "file_id", "line_no", "line",
                     F.inline(F.array(F.struct(tokens(F.col("line")).alias("_t")))))
        .select(
            "line_id", "file_id", "line_no", "line",
            reason.alias("reason"),
            F.when(~short, floor_at(raw_time, 6)).alias("time"),
            t1.alias("server"),
            _ip(t1).alias("serverIp"),
            _port(t1).alias("serverPort"),
            _ip(t2).alias("clientIp"),
            _port(t2).alias("clientPort"),
            F.lower(t3).alias("command"),
            (F.when(g, int_token(_tok(t, 9), "int").cast("bigint"))
             .when(s, int_token(_tok(t, 5), "bigint"))
             .otherwise(F.lit(0).cast("bigint"))).alias("flag"),
            F.when(s, int_token(_tok(t, 6), "bigint")).otherwise(F.lit(0).cast("bigint")).alias("expire"),
            length.alias("len"),
            int_token(_tok(t, 11), "bigint").alias("value"),
            F.when(known, _tok(t, 4)).otherwise(F.lit("")).alias("key"),
            F.when(known, _tok(t, 8)).otherwise(F.lit("")).alias("result"),
        )
    )


def spread(lines: DataFrame) -> DataFrame:
    """Give parsing at least one task per core.

    A capture table stored as few large row groups scans as few tasks; parsing
    is CPU-bound, so such input is dealt round-robin over the cores first.
    Input that already scans as many tasks is left untouched (no shuffle).
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def kept(parsed: DataFrame, failfast: bool = False) -> DataFrame:
    """Only the lines the loader keeps.

    With ``failfast`` a line of full length whose time is not a number, or whose
    server or client has no port, fails the job.
    """
    usable = F.col("reason") == "ok"
    if failfast:
        portless = [~_tok(tokens(F.col("line")), i).rlike(":.*[^:]") for i in (1, 2)]
        bad = (F.col("reason") == "bad_time") | portless[0] | portless[1]
        usable = F.when((F.col("reason") != "short") & bad, F.raise_error(
            F.concat(F.lit("bad time or address in capture line: "), F.col("line"))).cast("boolean")).otherwise(usable)
    return parsed.where(usable)
