"""A log table that later sessions go on from."""

import uuid

import pytest

from cachelens.operators import lasting
from cachelens.session import shared_dir
from cachelens.sources import tables
from tests.helpers import lines_frame


@pytest.fixture
def root(spark):
    """A capture folder of one file, in a session that keeps its log tables."""
    base = f"{shared_dir(spark)}/tests/lasting/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, "p 10.0.0.1:1,")], "line_no bigint, line string").write.parquet(f"{base}/pool_file.parquet")
    add(spark, base, "a")
    spark.conf.set(tables.LOG_DIR_SETTING, f"{base}/kept")
    yield base
    spark.conf.unset(tables.LOG_DIR_SETTING)


def add(spark, root, key, mode="append"):
    lines_frame(spark, [f"10 10.0.0.1:1 10.1.0.1:4 set {key} 0 0 5 STORED 0 0 7"]).coalesce(1).write.mode(mode).parquet(
        f"{root}/capture_lines.parquet")


def test_new_session_parses_new_files_only(spark, root, monkeypatch):
    parsed = []
    parse = lasting.parse_with_pools
    monkeypatch.setattr(lasting, "parse_with_pools", lambda lines, pools: parsed.append(len(lines.inputFiles())) or parse(lines, pools))

    def keys():
        tables._MATERIALIZED.clear()  # a new session remembers nothing
        return sorted(r.key for r in tables.access_log(spark, root).collect())

    assert keys() == ["a"] and keys() == ["a"] and len(parsed) == 1
    before = parsed[0]
    add(spark, root, "b")
    assert keys() == ["a", "b"] and len(parsed) == 2 and parsed[1] <= before
    add(spark, root, "c", mode="overwrite")  # files that are gone leave the log
    assert keys() == ["c"]
