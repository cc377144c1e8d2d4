"""Ad-hoc SQL over the access log registered as a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cachelens.operators.ingest import LOG_VIEW
from cachelens.schema import UPDATE_PREFIXES

# Result cap of ad-hoc queries that do not ask for a limit themselves.
DEFAULT_ROW_CAP = 1000


# Commands of each predicate, as the starts of lower-case words.
PREDICATES = {
    "isGet": ["get"], "isSet": ["set"], "isAdd": ["add"], "isReplace": ["replace"], "isCas": ["cas"], "isDelete": ["delete"],
    "isIncr": ["incr"], "isDecr": ["decr"], "isTouch": ["touch"], "isStats": ["stats"], "isUpdate": UPDATE_PREFIXES,
}


def _rounded(name: str, up: str) -> str:
    """A SQL function of (x, p) that rounds at p decimals; from 2**52 on every double is whole already."""
    scaled, scale = f"(x * power(10D, p){' + 0.5D' if name == 'roundAt' else ''})", "power(10D, p)"
    return f"{name}(x double, p int) returns double return if(abs({scaled}) < 4503599627370496D, cast({up}({scaled}) as double), {scaled}) / {scale}"


SQL_FUNCTIONS = [
    *[f"{name}(command string) returns boolean return {' or '.join(f'startswith(command, {word!r})' for word in words)}"
      for name, words in PREDICATES.items()],
    "isWithValue(len bigint) returns boolean return len > 0",
    """strMatch(text string, filter string) returns boolean return case
        when text is null or filter is null then null when filter in ('', 'all') then true
        when length(filter) >= 2 and startswith(filter, '/') and endswith(filter, '/')
        then text rlike concat('\\\\A(?:', substr(filter, 2, length(filter) - 2), ')\\\\z') else contains(text, filter) end""",
    """str2ts(text string) returns double return cast(unix_seconds(to_timestamp(
        concat(text, ' UTC'), 'yyyy/MM/dd HH:mm:ss VV')) as double)""",
    _rounded("truncateAt", "floor"), _rounded("roundAt", "floor"), _rounded("ceilAt", "ceil"),
]


def register(log: DataFrame, view: str = LOG_VIEW) -> str:
    """Register (or replace) ``view`` over ``log``, and the SQL functions; returns the view name.

    SQL texts can call the tests of a command (``isGet``, ``isUpdate``, ...),
    ``isWithValue(len)``, ``strMatch(text, filter)`` with the rule of the string
    filters, ``str2ts(text)`` for a wall-clock time in UTC, and ``truncateAt``,
    ``roundAt`` and ``ceilAt`` (x, decimals). They are SQL themselves, so Spark
    plans them like built-in functions. Null gives null.
    """
    log.createOrReplaceTempView(view)
    for function in SQL_FUNCTIONS:
        log.sparkSession.sql(f"create or replace temporary function {function}")
    return view


def run_sql(spark: SparkSession, query: str, cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Run ``query``; unless its text contains lower-case 'limit', keep at most ``cap`` rows."""
    df = spark.sql(query)
    return df if "limit" in query else df.limit(cap)
