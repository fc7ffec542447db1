"""Structured Streaming over follow rows as they land.

Both queries keep their running state in Spark's state store and commit
progress to a checkpoint folder, so a stop and restart neither loses nor
double-counts rows.  Results leave through ``foreachBatch``: each
micro-batch's changed rows are written to ``updates/epoch=N``, overwriting
that epoch's folder, so a batch replayed after a failure replaces its own
output instead of adding to it.  The current table is then, per key, the row
of the latest epoch -- one aggregation over the update folders.

For production loads the RocksDB state store provider keeps state off-heap
(``spark.sql.streaming.stateStore.providerClass``); the queries do not
depend on which provider is configured.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.activity import utc_day
from plexus.sources import schemas

LATE_LIMIT = "31 days"


def glob_source(path: str) -> str:
    """A glob matching exactly ``path``; the file source then accepts a single file too."""
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def read_follow_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow rows from Parquet files as they appear under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.FOLLOWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


@dataclass
class StreamOutputs:
    checkpoint: str
    updates: str
    table: str


def _epoch_writer(updates: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/epoch={epoch_id}")
    return write


def _run(query_df: DataFrame, outputs: StreamOutputs, available_now: bool,
         processing_time: str | None):
    writer = (query_df.writeStream.outputMode("update")
              .option("checkpointLocation", outputs.checkpoint)
              .foreachBatch(_epoch_writer(outputs.updates)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def running_degrees(follows: DataFrame) -> DataFrame:
    """Streaming aggregation: in, out and total degree per vertex id."""
    edges = follows.where(F.col("source").isNotNull() & F.col("target").isNotNull())
    sides = F.array(F.struct(F.col("source").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                    F.struct(F.col("target").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    return (edges.select(F.inline(sides)).groupBy("id")
            .agg(F.sum("i").cast("bigint").alias("in_degree"),
                 F.sum("o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def daily_new_followers(follows: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    """Streaming aggregation: follow rows per (target, UTC day of created_at).

    The watermark admits rows arriving up to ``late_limit`` after their event
    time and lets Spark drop the state of days older than that.
    """
    rows = follows.where(F.col("target").isNotNull() & F.col("created_at").isNotNull())
    return (rows.withWatermark("created_at", late_limit)
            .groupBy("target", F.window("created_at", "1 day"))
            .agg(F.count("*").cast("bigint").alias("follows"))
            .select("target", utc_day(F.col("window.start")).alias("day"), "follows"))


def latest_rows(spark: SparkSession, updates: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    stored = spark.read.parquet(updates)
    values = [c for c in stored.columns if c not in keys and c != "epoch"]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def stream_degrees(spark: SparkSession, source: str, outputs: StreamOutputs,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str | None = None) -> DataFrame:
    """Run (or resume) the running-degree stream, then write and return the degree table.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    query = _run(running_degrees(read_follow_stream(spark, source, max_files_per_trigger)),
                 outputs, available_now, processing_time)
    if not available_now:
        return query
    query.awaitTermination()
    final = latest_rows(spark, outputs.updates, ["id"])
    final.write.mode("overwrite").parquet(outputs.table)
    return spark.read.parquet(outputs.table)


def stream_daily_follows(spark: SparkSession, source: str, outputs: StreamOutputs,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None, late_limit: str = LATE_LIMIT):
    """Run (or resume) the per-day follower count stream; write and return the window table."""
    query = _run(daily_new_followers(read_follow_stream(spark, source, max_files_per_trigger),
                                     late_limit),
                 outputs, available_now, processing_time)
    if not available_now:
        return query
    query.awaitTermination()
    final = latest_rows(spark, outputs.updates, ["target", "day"])
    final.write.mode("overwrite").parquet(outputs.table)
    return spark.read.parquet(outputs.table)
