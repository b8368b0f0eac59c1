"""Type-2 history: set-based merges against a sequential plain-Python simulation."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.functions.keys import packed_id, unpacked_id
from feedwright.operators.history import current_rows, later_starts, merge_pulls, replay_history
from feedwright.plans import warehouse as W
from feedwright.session import ROWS_PER_PARTITION, partitions_for

T0 = dt.datetime(2026, 1, 1, 6, 0, 0)
SCHEMA = "primary_key string, value string, updated_at timestamp_ntz, seq int"


def simulate(pulls):
    """Apply pulls one at a time, in list order, by the history rule.

    ``pulls`` is a list of (time, [(key, value), ...]).  Returns rows
    (key, value, updated_at, valid_from, valid_to).
    """
    open_rows, closed = {}, []
    for at, rows in pulls:
        by_key = {}
        for k, v in rows:
            by_key.setdefault(k, []).append(v)
        for k, values in by_key.items():
            current = open_rows.get(k)
            if current and at <= current[0][1]:
                continue
            if current:
                closed.extend((k, v, frm, frm, at) for v, frm in current)
            open_rows[k] = [(v, at) for v in values]
    out = closed + [(k, v, frm, frm, None) for k, vs in open_rows.items() for v, frm in vs]
    return sorted(out, key=repr)


def _rows(spark, pulls):
    data = [(k, v, at, i) for i, (at, rows) in enumerate(pulls) for k, v in rows]
    return spark.createDataFrame(data, SCHEMA)


def _project(df):
    return sorted((tuple(r) for r in df.select("primary_key", "value", "updated_at", "valid_from", "valid_to")
                   .collect()), key=repr)


pull_lists = st.lists(
    st.tuples(st.integers(0, 6), st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from("xyz")), max_size=4)),
    min_size=1, max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pull_lists)
def test_batch_in_landing_order_equals_sequential(spark, raw):
    pulls = [(T0 + dt.timedelta(days=d), rows) for d, rows in raw]
    df = _rows(spark, pulls)
    versions, _ = merge_pulls(df, order=["seq"])
    assert _project(versions) == simulate(pulls)


def test_in_order_pulls_equal_replay(spark):
    pulls = [(T0 + dt.timedelta(days=d), [("a", "x"), ("a", "x"), ("b", "y")] if d % 2 else [("a", "z")])
             for d in range(5)]
    df = _rows(spark, pulls)
    assert _project(replay_history(df.drop("seq"))) == simulate(pulls)
    current = sorted(tuple(r) for r in current_rows(df).select("primary_key", "value").collect())
    assert current == sorted((k, v) for k, v, *_rest, to in simulate(pulls) if to is None)


def test_marts_look_up_articles_after_joining_cases(spark, sf001):
    plan = W.gold_inactive_cases(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "_ch_code" in joins[0] and "_ch_case_id" in joins[1]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merging_shuffles_neither_rows_nor_starts_twice(spark):
    rows = _rows(spark, [(T0, [("a", "x"), ("b", "x")]), (T0 + dt.timedelta(days=1), [("a", "y")])])
    versions, _ = merge_pulls(rows)
    assert "hashpartitioning" not in _plan(versions)
    starts = later_starts(rows.withColumnRenamed("updated_at", "valid_from"))
    assert _plan(starts).count("hashpartitioning") == 1
    assert [tuple(r) for r in starts.collect()] == [("a", T0, T0 + dt.timedelta(days=1))]


def test_times_that_are_missing_count_as_another_pull(spark):
    rows = spark.createDataFrame([("a", "x", T0, 1), ("a", "y", T0, None), ("b", "x", T0, 1)], SCHEMA)
    # The pull without a place in the order comes first, so the other one isn't later.
    assert [r.primary_key for r in merge_pulls(rows, order=["seq"])[0].collect()] == ["b"]


def test_keys_of_any_text_find_their_later_starts(spark):
    keys = ["0" * 32, "0" * 31 + "A", "0" * 32 + "\n", "", "\u00e9"]
    starts = spark.createDataFrame([(k, T0 + dt.timedelta(days=d)) for k in keys for d in (0, 1)], "primary_key string, valid_from timestamp_ntz")
    assert sorted(r.primary_key for r in later_starts(starts).collect()) == sorted(keys)


def test_ids_are_packed_and_come_back(spark):
    uuid = "00112233-4455-6677-8899-aabbccddeeff"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", "7", "\0\u00e9", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    rows = packed.select("id", "packed", unpacked_id("packed").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert [r.id for r in rows if r.packed is not None and len(r.packed) == 16] == [uuid]
    assert len({r.packed for r in rows}) == len(ids)


def test_marts_shuffle_case_ids_as_bytes(spark, sf001):
    mart = W.gold_active_cases(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in mart[mart.index("_ch_case_id", mart.index("Join LeftOuter")):]


def test_shuffles_begin_with_partitions_for_their_rows(spark):
    setting, least = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = spark.range(10).groupBy((F.col("id") % 3).alias("key")).count()
    before = spark.conf.get(setting, None)
    for rows, expected in ((100, least), (40 * ROWS_PER_PARTITION, 40)):
        with partitions_for(spark, rows):
            assert f", {expected}, ENSURE_REQUIREMENTS" in _plan(keys.select("*")).replace("), ", ", ")
    assert spark.conf.get(setting, None) == before
