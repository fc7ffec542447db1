"""Joins in which a few keys hold a large part of all rows.

Spark splits a skewed join only where both inputs are scans or stored tables.
Graph algorithms join with aggregates, and one account or community may hold a
third of the rows.  Here the keys with more than two fair task shares, or more than
``MOST_ROWS`` rows, are found first; they are few, as each holds so many rows.
Their rows are dealt over several parts for each task, and the one row they
meet is repeated for each part.  All other rows join as they would without this.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A key with no more rows than this is no burden for one task.
LIGHT_ROWS = 10_000
#: A key with more rows than this is heavy however large the table is, so that no task's memory grows with it.
MOST_ROWS = 200_000
#: Parts for each parallel task that the rows of a heavy key are dealt over.
PARTS_PER_TASK = 4
#: Rows that one task sorts or joins in well under a gigabyte of memory.
ROWS_PER_TASK = 1_000_000


def heavy_share(df: DataFrame, rows: float) -> float:
    """The rows above which a key is heavy in a table of ``rows`` rows."""
    return max(LIGHT_ROWS, min(MOST_ROWS, 2.0 * rows / df.sparkSession.sparkContext.defaultParallelism))


def heavy_keys(df: DataFrame, key: str, rows: int | None = None) -> list:
    """The keys that hold more than two fair task shares of ``df``; null is never one."""
    limit = heavy_share(df, df.count() if rows is None else rows)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    return [row[0] for row in counts.where(F.col("_n") > limit).select(key).collect()]


def dealt_by_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of ``rows`` rows dealt by ``keys`` over more tasks than the session's usual number, where it needs them."""
    parts = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts > usual else df


def _parts(spark: SparkSession) -> int:
    return PARTS_PER_TASK * spark.sparkContext.defaultParallelism


def _is_heavy(key: str, heavy: list) -> Column:
    return F.coalesce(F.col(key).isin(heavy), F.lit(False))


def join_spread(rows: DataFrame, keyed: DataFrame, key: str, heavy: list, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row per ``key``, inner or left.

    ``heavy`` lists the keys whose rows are dealt over many tasks, as found by
    ``heavy_keys``.  The part is a hash of the whole row, so a repeated task
    deals its rows the same way.
    """
    if not heavy:
        return rows.join(keyed, key, how)
    return _deal(rows, key, heavy).join(_repeat(keyed, key, heavy), [key, "_part"], how).drop("_part")


def _deal(rows: DataFrame, key: str, heavy: list) -> DataFrame:
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(_parts(rows.sparkSession)))
    return rows.withColumn("_part", F.when(_is_heavy(key, heavy), part).otherwise(0))


def _repeat(keyed: DataFrame, key: str, heavy: list) -> DataFrame:
    last = F.when(_is_heavy(key, heavy), _parts(keyed.sparkSession) - 1).otherwise(0)
    return keyed.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))


class DealtRows:
    """A table that a loop joins with new values for its ``key`` in every round.

    The rows are dealt over the tasks once, those of a heavy key over several parts, and
    cached.  A round then moves one row for each key, not the table.  ``release`` frees it.
    """

    def __init__(self, rows: DataFrame, key: str, heavy: list):
        self.key, self.heavy = key, heavy
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.rows = _deal(rows, key, heavy).repartition(partitions, key, "_part").persist(StorageLevel.MEMORY_AND_DISK)
        # Spark knows how a cached table is dealt, and leaves it in place, only once it is filled.
        self.rows.count()

    def join(self, keyed: DataFrame) -> DataFrame:
        """Inner join with ``keyed``, which has one row per key; a task's share of those rows fits in memory."""
        repeated = _repeat(keyed, self.key, self.heavy).hint("shuffle_hash")
        return self.rows.join(repeated, [self.key, "_part"]).drop("_part")

    def release(self) -> None:
        self.rows.unpersist()
