"""Streaming and batch-merge queries: final state equals the whole-table aggregate."""

import os

import pytest
from pyspark.sql import functions as F

from plexus.plans import incremental, inputs
from plexus.streaming import components_stream, follows_stream, upserts
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, assert_rows_equal, duck_rows

CASES = [
    (incremental.streaming_degrees, incremental.STREAMING_DEGREES_SQL),
    (incremental.streaming_components, incremental.STREAMING_COMPONENTS_SQL),
    (incremental.windowed_follow_counts, incremental.WINDOWED_FOLLOW_COUNTS_SQL),
    (incremental.incremental_edge_merge, incremental.INCREMENTAL_EDGE_MERGE_SQL),
    (incremental.degree_batch_merge, incremental.DEGREE_BATCH_MERGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def _land_batches(spark, data_dir, landing, parts=6):
    """Split the follow table into files by batch id, as a loader would land them."""
    follows = inputs.follows(spark, data_dir)
    lo, hi = follows.agg(F.min("batch_id"), F.max("batch_id")).first()
    step = -(-(hi - lo + 1) // parts)
    paths = []
    for i, start in enumerate(range(lo, hi + 1, step)):
        p = os.path.join(landing, f"part-{i:03d}")
        (follows.where(F.col("batch_id").between(start, start + step - 1))
         .coalesce(1).write.parquet(p))
        paths.append(p)
    return paths


def test_streaming_degrees_survive_restart(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    _land_batches(spark, sf0001, staged)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    outputs = follows_stream.StreamOutputs(os.path.join(scratch_dir, "ck"),
                                           os.path.join(scratch_dir, "updates"),
                                           os.path.join(scratch_dir, "table"))
    parts = sorted(os.listdir(staged))
    # First run sees half of the batches, one file per micro-batch.
    for name in parts[:3]:
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
    follows_stream.stream_degrees(spark, landing + "/*", outputs, max_files_per_trigger=1)
    # The restarted query resumes from its checkpoint with the rest.
    for name in parts[3:]:
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
    final = follows_stream.stream_degrees(spark, landing + "/*", outputs,
                                          max_files_per_trigger=1)
    assert len(os.listdir(outputs.updates)) >= 6
    assert_matches_sql(final, sf0001, incremental.STREAMING_DEGREES_SQL)


def test_merge_is_idempotent_and_order_free(spark, sf0001, scratch_dir):
    follows = inputs.follows(spark, sf0001)
    lo, hi = follows.agg(F.min("batch_id"), F.max("batch_id")).first()
    mid = (lo + hi) // 2
    store = upserts.VersionedStore(spark, os.path.join(scratch_dir, "store"),
                                   upserts.degree_merge_spec())
    late = follows.where(F.col("batch_id") > mid)
    early = follows.where(F.col("batch_id") <= mid)
    store.apply(late)
    store.apply(early)
    store.apply(late)  # re-applied after a pretended failure: a no-op
    version = store.current_version()
    assert version == 2
    expected = duck_rows(sf0001, incremental.DEGREE_BATCH_MERGE_SQL)
    assert_rows_equal([tuple(r) for r in store.table().collect()], expected)


def test_daily_counts_admit_late_rows_across_batches(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    _land_batches(spark, sf001, staged, parts=8)
    outputs = follows_stream.StreamOutputs(os.path.join(scratch_dir, "ck"),
                                           os.path.join(scratch_dir, "updates"),
                                           os.path.join(scratch_dir, "table"))
    final = follows_stream.stream_daily_follows(spark, staged + "/*", outputs,
                                                max_files_per_trigger=1)
    assert len(os.listdir(outputs.updates)) >= 8
    assert_matches_sql(final, sf001, incremental.WINDOWED_FOLLOW_COUNTS_SQL)


def test_uncommitted_version_is_ignored(spark, sf0001, scratch_dir):
    follows = inputs.follows(spark, sf0001)
    root = os.path.join(scratch_dir, "store")
    store = upserts.VersionedStore(spark, root, upserts.edge_merge_spec())
    store.apply(follows.where(F.col("batch_id") < 10))
    assert store.current_version() == 1
    # A later version whose commit never finished: files present, no success marker.
    ledger = os.path.join(root, "ledger", "version=2")
    store.applied_batches().write.parquet(ledger)
    os.remove(os.path.join(ledger, "_SUCCESS"))
    assert store.current_version() == 1
    final = store.apply(follows)
    assert store.current_version() == 2
    assert_matches_sql(final, sf0001, incremental.INCREMENTAL_EDGE_MERGE_SQL)


def test_streaming_components_merge_and_survive_restart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    outputs = follows_stream.StreamOutputs(*(f"{scratch_dir}/{name}" for name in ("ck", "updates", "table")))

    def land(name, pairs):
        rows = spark.createDataFrame(pairs, "source long, target long")
        missing = [F.lit(None).cast(t).alias(c) for c, t in inputs.follows(spark, data_root() + "/odd").dtypes if c not in rows.columns]
        rows.select("*", *missing).coalesce(1).write.parquet(f"{landing}/{name}")

    def components():
        table = components_stream.stream_components(spark, landing + "/*", outputs, max_files_per_trigger=1)
        return dict(map(tuple, table.collect()))

    land("a", [(5, 6), (7, 6), (None, 1), (9, 9)])
    land("b", [(20, 21), (21, 22), (30, 31)])
    assert components() == {5: 5, 6: 5, 7: 5, 9: 9, 20: 20, 21: 20, 22: 20, 30: 30, 31: 30}
    land("c", [(22, 7), (31, 40), (5, 6)])
    land("d", [(3, 40), (3, None)])
    merged = {5: 5, 6: 5, 7: 5, 9: 9, 20: 5, 21: 5, 22: 5, 30: 3, 31: 3, 40: 3, 3: 3}
    assert components() == merged
    assert components() == merged, "a run without new rows changes nothing"
    # A batch that is applied again after a failure.
    again = spark.createDataFrame([(22, 7), (31, 40)], "src long, dst long")
    assert components_stream.changed_labels(components_stream.current_labels(spark, outputs.updates), again).isEmpty()
