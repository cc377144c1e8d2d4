"""Command counters and hit rates, computed in one aggregate pass.

All counters of a report come from one ``agg`` of ``count_if`` expressions,
so a report costs one scan with map-side partial aggregation; grouped by pool
it is one shuffle of a handful of partial rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachelens.functions.columns import (
    ceil_at, has_error, is_delete, is_get, is_hit, is_update,
)
from cachelens.operators.filters import len_between, pool_key_filter
from cachelens.schema import MAX_VALUE_LEN

COUNTER_NAMES = ["gets", "gets_hits", "updates", "deletes", "delete_hits", "gets_fail",
                 "updates_fail", "deletes_fail", "deletes_hits"]

STATS_COLUMNS = ["gets", "gets_hits", "gets_hit_rate", "updates", "deletes", "delete_hits",
                 "delete_hit_rate", "deleted_rate", "gets_fail", "updates_fail", "deletes_fail",
                 "deletes_hits"]


def _counter_exprs(min_len, max_len) -> dict:
    bounded = len_between(min_len, max_len)
    g = is_get() & bounded
    u = is_update() & bounded
    d = is_delete()  # length bounds never apply to deletes
    return {
        "gets": F.count_if(g),
        "gets_hits": F.count_if(g & is_hit()),
        "gets_fail": F.count_if(g & has_error()),
        "updates": F.count_if(u),
        "updates_fail": F.count_if(u & has_error()),
        "deletes": F.count_if(d),
        # The original tool's "delete hits" counts every delete.
        "delete_hits": F.count_if(d),
        "deletes_fail": F.count_if(d & has_error()),
        "deletes_hits": F.count_if(d & (F.instr(F.col("result"), F.lit("DELETED")) > 0)),
    }


def counters(log: DataFrame, names=None, pool="all", key="all", min_len=0,
             max_len=MAX_VALUE_LEN, by: list | None = None) -> DataFrame:
    """Selected counters (default all) as one row, or one row per ``by`` group."""
    exprs = _counter_exprs(min_len, max_len)
    names = names or COUNTER_NAMES
    rows = log.where(pool_key_filter(pool, key))
    aggs = [exprs[n].alias(n) for n in names]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def rate(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def gets_hit_rate(log: DataFrame, pool="all", key="all", min_len=0, max_len=MAX_VALUE_LEN) -> DataFrame:
    c = counters(log, ["gets_hits", "gets"], pool, key, min_len, max_len)
    return c.select(rate(F.col("gets_hits"), F.col("gets")).alias("gets_hit_rate"))


def delete_hit_rate(log: DataFrame, pool="all", key="all") -> DataFrame:
    c = counters(log, ["delete_hits", "deletes_hits", "deletes"], pool, key)
    return c.select(rate(F.col("delete_hits"), F.col("deletes")).alias("delete_hit_rate"),
                    rate(F.col("deletes_hits"), F.col("deletes")).alias("deleted_rate"))


def stats(log: DataFrame, pool="all", key="all", min_len=0, max_len=MAX_VALUE_LEN,
          by_pool: bool = False) -> DataFrame:
    """The full counter report; the get hit rate is rounded up at 4 decimals."""
    by = ["poolName"] if by_pool else None
    c = counters(log, None, pool, key, min_len, max_len, by)
    cols = [
        F.col("gets"), F.col("gets_hits"),
        ceil_at(rate(F.col("gets_hits"), F.col("gets")), 4).alias("gets_hit_rate"),
        F.col("updates"), F.col("deletes"), F.col("delete_hits"),
        rate(F.col("delete_hits"), F.col("deletes")).alias("delete_hit_rate"),
        rate(F.col("deletes_hits"), F.col("deletes")).alias("deleted_rate"),
        F.col("gets_fail"), F.col("updates_fail"), F.col("deletes_fail"), F.col("deletes_hits"),
    ]
    return c.select(*(([F.col("poolName")] if by_pool else []) + cols))


def command_classes(log: DataFrame) -> DataFrame:
    """Rows per command class: ten prefix classes, ``update`` and ``with_value``.

    One aggregate pass produces a single wide row that is then unpivoted, so
    every class is present even when its count is 0.
    """
    from cachelens.schema import PREFIX_CLASSES
    exprs = [F.count_if(F.col("command").startswith(c)).alias(c) for c in PREFIX_CLASSES]
    exprs += [F.count_if(is_update()).alias("update"), F.count_if(F.col("len") > 0).alias("with_value")]
    wide = log.agg(*exprs)
    names = PREFIX_CLASSES + ["update", "with_value"]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("class"), F.col(f"`{n}`").alias("rows")) for n in names
    ])))
