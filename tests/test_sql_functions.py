"""The functions that SQL texts over the log view can call."""

import pytest

from cachelens.operators.sqlview import register, run_sql
from tests.helpers import log_frame


@pytest.fixture(scope="module")
def value(spark):
    register(log_frame(spark, [(1, "get", "a", 5, 1, 0, "VALUE"), (2, "append", "b", 0, 1, 0, "STORED"), (3, "cas", "c", 1, 1, 0, "STORED")]))
    return lambda text: run_sql(spark, f"select {text}").first()[0]


@pytest.mark.parametrize("text, expected", [
    ("isGet('gets')", True), ("isGet('GET')", False), ("isUpdate('append')", False), ("isUpdate('incr')", True), ("isTouch(null)", None),
    ("isWithValue(0)", False), ("isWithValue(1)", True),
    ("strMatch('item:7', 'm:')", True), ("strMatch('item:7', '/item/')", False), ("strMatch('item:7', '/item:[0-9]/')", True),
    ("strMatch('a\\\\nb', '/a/')", False), ("strMatch('x', 'all')", True), ("strMatch('x', '')", True), ("strMatch('x', '/')", False),
    ("strMatch('', '//')", True), ("strMatch(null, 'all')", None),
    ("str2ts('2026/05/11 12:00:00')", 1778500800.0), ("str2ts(null)", None),
    ("truncateAt(1.29, 1)", 1.2), ("truncateAt(-1.21, 1)", -1.3), ("roundAt(1.25, 1)", 1.3), ("roundAt(-1.25, 1)", -1.2),
    ("ceilAt(0.12341, 4)", 0.1235), ("ceilAt(1e300, 1)", 1e300), ("roundAt(null, 1)", None),
])
def test_functions(value, text, expected):
    assert value(text) == expected


def test_functions_work_on_columns_without_python(spark, value):
    df = run_sql(spark, "select key from cache_log where isUpdate(command) or strMatch(key, result)")
    assert [r.key for r in df.collect()] == ["c"]
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_malformed_time_is_an_error(value):
    with pytest.raises(Exception, match="2026-05-11"):
        value("str2ts('2026-05-11')")
