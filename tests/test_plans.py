"""Physical plan properties: built-in expressions only, broadcast pool joins, bounded groups."""

import re

import pytest

from cachelens.operators import profiles, runs, segments
from cachelens.plans import ingest, sequences, value_lives
from cachelens.sources.tables import access_log, parsed_access_log


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_jobs(spark, small_root):
    log = access_log(spark, small_root)
    for df in (segments.update_segments(log), runs.update_runs(log), profiles.key_profile(log)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_pool_lookup_is_a_broadcast_join(spark, small_root):
    text = parsed_access_log(spark, small_root)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text


def test_stored_log_scan_prunes_columns_and_pushes_filters(spark, small_root):
    from cachelens.operators.filters import select_rows
    df = select_rows(access_log(spark, small_root), "gets").select("key", "len")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "StringStartsWith(command,get)" in text
    assert "ReadSchema: struct<command:string,len:int,key:string>" in text


def test_segment_windows_are_bucketed(spark, small_root):
    # windows over rows partition by key and time bucket, never by key alone
    text = segments.segments(access_log(spark, small_root))._jdf.queryExecution().optimizedPlan().toString()
    over_rows = re.findall(r"windowspecdefinition\((.*?), time#", text)
    assert over_rows and all(re.fullmatch(r"key#\d+, b#\d+L?", w) for w in over_rows)


def test_top_keys_limits_groups_before_the_shuffle(spark, small_root):
    text = profiles.top_keys(access_log(spark, small_root), 10)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


SEQUENCES = [
    (sequences.update_segments, 3), (sequences.nth_get_interval, 3), (sequences.first_n_get_interval, 3), (sequences.last_get_interval, 3),
    (sequences.life_span, 3), (sequences.life_benefit_delete_ends, 3), (sequences.update_runs, 3), (sequences.update_same_count, 3),
    (sequences.update_same_interval, 3),
]


@pytest.mark.parametrize("job, most", SEQUENCES)
def test_sequence_jobs_shuffle_rows_once(spark, small_root, job, most):
    """All rows are dealt out once by key and bucket; the other shuffles carry summaries (reused ones are read, not written again)."""
    plan = executed(job(spark, small_root))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert 0 < len(shuffles) <= most, shuffles
    assert "Python" not in plan and "Cartesian" not in plan


def executed(df):
    """The plan with reused exchanges, as it ran."""
    rows = df._jdf.queryExecution()
    rows.toRdd().count()
    return rows.executedPlan().toString().split("Initial Plan")[0]


def test_substring_lookup_joins_on_equal_strings(spark, small_root):
    text = executed(ingest.pool_lookup_substring(spark, small_root))
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_stale_refills_deal_out_all_rows_once(spark, small_root):
    # the rows are stored once in order; only refills, their marks and the ends of time buckets are dealt out again
    plan = value_lives.stale_refills(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= 7


def test_segments_sum_up_keys_by_hour(spark, small_root):
    plan = sequences.last_get_interval(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"FLOOR\(\(time#\d+ / 3600\.0\)\) AS b#", plan)


def test_live_bytes_sum_up_keys_by_hour(spark, small_root):
    plan = value_lives.live_bytes_by_server_hour(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"FLOOR\(\(time#\d+ / 3600\.0\)\) AS _b#", plan)
