"""Connected components kept up to date while follow rows arrive.

Every micro-batch looks up the components of its accounts, joins components that the
new follows connect, and writes only the vertices that are new or change their label.
Components only merge, so labels only become smaller: the present label of a vertex is
the smallest ever written for it.  A batch that is applied twice therefore changes
nothing, and a restart goes on from the written labels.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.components import connected_components
from plexus.operators.iterate import StateWriter
from plexus.operators.skew import heavy_keys, join_spread
from plexus.operators.structure import vertices as vertex_set
from plexus.streaming.follows_stream import StreamOutputs, read_follow_stream

LABELS = "id bigint, component bigint, epoch bigint"


def current_labels(spark: SparkSession, updates: str, before: int | None = None) -> DataFrame:
    """``(id, component)`` of all vertices seen so far, or before a given epoch."""
    try:
        written = spark.read.schema(LABELS).parquet(updates)
    except AnalysisException:  # nothing has been written yet
        written = spark.createDataFrame([], LABELS)
    if before is not None:
        written = written.where(F.col("epoch") < before)
    return written.groupBy("id").agg(F.min("component").alias("component"))


def changed_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` of the vertices that ``edges`` add, or whose label they change.

    Only the components that the edges touch are searched, each as a single vertex.
    """
    ends = vertex_set(edges)
    touched = ends.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.col("component").isNull().alias("new"))
    between = edges
    for end in ("src", "dst"):
        of_end = touched.select(F.col("id").alias(end), F.col("component").alias(f"{end}_label"))
        between = join_spread(between, of_end, end, heavy_keys(edges, end))
    merged = connected_components(edges.sparkSession, between.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct())
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("into"))
    added = touched.where("new").select("id", "component").join(merged, "component").select("id", F.col("into").alias("component"))
    moving = merged.where("into <> component")
    moved = join_spread(labels, moving, "component", heavy_keys(labels, "component")).select("id", F.col("into").alias("component"))
    return added.unionByName(moved)


def stream_components(spark: SparkSession, source: str, outputs: StreamOutputs,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the follow rows that have landed under ``source`` since the last run; write and return all components.

    Rows without a source or target are ignored.
    """
    def bring_up_to_date(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        writer = StateWriter(session, "component-batch")
        edges = writer.pin(batch.where("source is not null and target is not null")
                           .select(F.col("source").alias("src"), F.col("target").alias("dst")).distinct())
        labels = writer.pin(current_labels(session, outputs.updates, epoch))
        changed_labels(labels, edges).write.mode("overwrite").parquet(f"{outputs.updates}/epoch={epoch}")
        writer.release()

    (read_follow_stream(spark, source, max_files_per_trigger).writeStream
     .option("checkpointLocation", outputs.checkpoint).foreachBatch(bring_up_to_date)
     .trigger(availableNow=True).start().awaitTermination())
    current_labels(spark, outputs.updates).write.mode("overwrite").parquet(outputs.table)
    return spark.read.parquet(outputs.table)
