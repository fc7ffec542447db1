"""Ordered positions without pulling rows into one task.

``top_k`` keeps the k first rows (Spark plans it as ``TakeOrderedAndProject``:
each task keeps its own k best, so only k rows per task move).  ``positions``
numbers *every* row 1..N in a total order: a range-partitioned sort, then
per-partition counts turned into offsets.  Only one small row per partition
reaches the driver-side plan; no window without a partition key is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.session import scratch_path


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (k is a small parameter)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group.

    The window sorts each group; Spark inserts a ``WindowGroupLimit`` before
    the shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= k))


def positions(spark: SparkSession, df: DataFrame, order: Sequence[Column],
              position: str = "position") -> DataFrame:
    """Number all rows 1..N in a total ``order`` (the order must break all ties)."""
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id()))
    # Materialise once so the counts and the rows come from the same sort.
    path = scratch_path(spark, "positions")
    sorted_rows.write.parquet(path)
    stored = spark.read.parquet(path)
    offsets = (stored.groupBy("_part").agg(F.count("*").alias("_n"))
               .withColumn("_offset", F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (stored.join(F.broadcast(offsets), "_part")
            .withColumn(position, (F.col("_offset") + within + 1).cast("bigint"))
            .drop("_part", "_mono", "_offset"))
