"""Streaming and batch-merge queries over the follow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.plans import inputs
from plexus.plans.connectivity import CONNECTED_COMPONENTS_SQL
from plexus.plans.degrees import VERTEX_DEGREES_SQL
from plexus.session import output_path
from plexus.streaming import components_stream, follows_stream, upserts


def _outputs(spark: SparkSession, label: str, out_dir: str | None) -> follows_stream.StreamOutputs:
    root = out_dir or output_path(spark, label)
    return follows_stream.StreamOutputs(f"{root}/checkpoint", f"{root}/updates", f"{root}/table")


def streaming_degrees(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running degrees of a follow stream; returns the final degree table."""
    source = follows_stream.glob_source(inputs.table_path(data_dir, "follows"))
    return follows_stream.stream_degrees(spark, source, _outputs(spark, "stream-degrees", out_dir),
                                         max_files_per_trigger)


STREAMING_DEGREES_SQL = VERTEX_DEGREES_SQL


def windowed_follow_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """New followers per account per UTC day, counted as rows stream in (31 days late allowed)."""
    source = follows_stream.glob_source(inputs.table_path(data_dir, "follows"))
    return follows_stream.stream_daily_follows(
        spark, source, _outputs(spark, "stream-daily-follows", out_dir), max_files_per_trigger)


def streaming_components(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Connected components of a follow stream; returns the final component table."""
    source = follows_stream.glob_source(inputs.table_path(data_dir, "follows"))
    return components_stream.stream_components(spark, source, _outputs(spark, "stream-components", out_dir),
                                               max_files_per_trigger)


STREAMING_COMPONENTS_SQL = CONNECTED_COMPONENTS_SQL


WINDOWED_FOLLOW_COUNTS_SQL = """SELECT target, CAST(timezone('UTC', created_at) AS DATE) AS day,
  COUNT(*) AS follows
FROM follows WHERE target IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""


def apply_in_waves(spark: SparkSession, store: upserts.VersionedStore, rows: DataFrame,
                   waves: int) -> DataFrame:
    """Apply the batches of ``rows`` in ``waves`` ascending ranges of batch id."""
    lo, hi = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    if lo is None:
        return store.table()
    step = max(1, -(-(hi - lo + 1) // waves))
    for start in range(lo, hi + 1, step):
        store.apply(rows.where(F.col("batch_id").between(start, start + step - 1)))
    return store.table()


def incremental_edge_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           waves: int = 4) -> DataFrame:
    """Upsert load batches into a deduplicated edge table keyed by (source, target)."""
    store = upserts.VersionedStore(spark, out_dir or output_path(spark, "edge-merge"),
                                   upserts.edge_merge_spec())
    return apply_in_waves(spark, store, inputs.follows(spark, data_dir), waves)


INCREMENTAL_EDGE_MERGE_SQL = """SELECT source, target, COUNT(*) AS follow_rows,
  MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at,
  MAX(batch_id) AS last_batch_id
FROM follows WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY source, target"""


def degree_batch_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       waves: int = 4) -> DataFrame:
    """Upsert per-batch degree counts into a stored degree table."""
    store = upserts.VersionedStore(spark, out_dir or output_path(spark, "degree-merge"),
                                   upserts.degree_merge_spec())
    return apply_in_waves(spark, store, inputs.follows(spark, data_dir), waves)


DEGREE_BATCH_MERGE_SQL = """WITH e AS (SELECT source AS src, target AS dst, batch_id FROM follows
  WHERE source IS NOT NULL AND target IS NOT NULL),
s AS (SELECT src AS id, 0 AS i, 1 AS o, batch_id FROM e UNION ALL SELECT dst, 1, 0, batch_id FROM e)
SELECT id, CAST(SUM(i) AS BIGINT) AS in_degree, CAST(SUM(o) AS BIGINT) AS out_degree,
       CAST(SUM(i) + SUM(o) AS BIGINT) AS degree, COUNT(DISTINCT batch_id) AS batches
FROM s GROUP BY id"""
