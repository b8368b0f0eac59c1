"""The incremental refresh: a restartable stream over landed documents.

The stream's outputs are checked against the batch jobs over the same documents, and its base
history against a sequential application of every valid base document in landing order.
"""

import os

import pytest
from pyspark.sql import functions as F

from feedwright.plans import feeds as FD
from feedwright.sources.landing import land_documents
from feedwright.sources.tables import read_documents
from feedwright.streaming import incremental as INC
from tests.test_history import simulate

BASE_VALUE = ["base", "base_name", "state_abv", "state", "phone_number"]


@pytest.fixture(scope="module")
def base_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def unbroken(spark, base_dir):
    return INC.run_landed(spark, base_dir)


def _history_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_landing_day_is_written_by_several_tasks(spark, base_dir, tmp_path):
    docs = read_documents(spark, base_dir)
    day = docs.filter(F.to_date("landed_at") == docs.agg(F.to_date(F.min("landed_at"))).first()[0])
    merges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merges, "false")  # a small day would fit into one file
    try:
        assert list(land_documents(day, str(tmp_path / "landing"), group="day")) == [1]
    finally:
        spark.conf.set(merges, "true")
    landed = spark.read.parquet(str(tmp_path / "landing"))
    assert sorted(r[0] for r in landed.select("doc_id").collect()) == sorted(r[0] for r in day.select("doc_id").collect())
    ranges = sorted(tuple(r)[1:] for r in landed.groupBy(F.input_file_name()).agg(
        F.min(F.struct(*INC.ORDER)), F.max(F.struct(*INC.ORDER))).collect())
    assert len(ranges) > 1
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:], strict=False))


def test_base_history_equals_sequential_landing_order(spark, base_dir, unbroken):
    docs = read_documents(spark, base_dir)
    valid = FD.valid_documents(docs, FD.parse(docs))
    rows = FD.bases_rows(valid).select("doc_id", "landed_at", "updated_at", "primary_key", *BASE_VALUE).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault((r.landed_at, r.doc_id, r.updated_at), []).append(
            (r.primary_key, tuple(r[c] for c in BASE_VALUE)))
    pulls = [(at, by_doc[(landed, doc, at)]) for landed, doc, at in sorted(by_doc)]
    want = simulate(pulls)
    got = unbroken.history("base_loads").select(
        "primary_key", F.struct(*BASE_VALUE).alias("v"), "updated_at", "valid_from", "valid_to").collect()
    got = sorted(((r.primary_key, tuple(r.v), r.updated_at, r.valid_from, r.valid_to) for r in got), key=repr)
    assert got == want


def test_restart_inside_a_batch_changes_nothing(spark, base_dir, unbroken):
    restarted = INC.run_landed(spark, base_dir, stop_in_batch=1)
    for table in FD.RAW_TO_LOAD.values():
        cols = [c for c in unbroken.history(table).columns if c not in INC.ORDER]
        assert _history_rows(restarted.history(table).select(*cols)) == \
            _history_rows(unbroken.history(table).select(*cols)), table


def test_stream_quarantine_equals_batch(spark, base_dir, unbroken):
    want = _history_rows(FD.feed_quarantine(spark, base_dir))
    assert _history_rows(unbroken.quarantine()) == want


def test_stream_case_charges_equal_batch_load(spark, base_dir, unbroken):
    got = unbroken.case_charges()
    want = FD.case_charges_feed_load(spark, base_dir)
    key = ["code", "prefix", "updated_at"]
    assert _history_rows(got.select(*key)) == _history_rows(want.select(*key))
    # Parents: the same partition of rows into parents, whatever the generated ids.
    def parents(df):
        return sorted(tuple(sorted(map(repr, r.rows))) for r in
                      df.groupBy("case_id").agg(F.collect_list(F.struct(*key)).alias("rows")).collect())
    assert parents(got) == parents(want)
    assert got.filter(F.col("primary_key") != F.md5(F.concat("code", "case_id"))).isEmpty()


def test_stream_pull_counts(spark, base_dir, unbroken):
    got = {(r.feed, r.pull_date): (r.n_documents, r.n_bytes) for r in unbroken.pull_counts().collect()}
    docs = read_documents(spark, base_dir)
    valid = FD.valid_documents(docs, FD.parse(docs))
    want = {(r.feed, r.d): (r.n, r.b) for r in valid.groupBy("feed", F.to_date("pulled_at").alias("d"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b")).collect()}
    assert got == want
