"""Typed tables and edge lists in Parquet or CSV.

Every reader passes an explicit schema, so Spark neither samples the files
nor guesses types, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.sources import schemas


def read_follows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FOLLOWS).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ACCOUNTS).parquet(path)


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.GROUPS).parquet(path)


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ACCESS_LOG).parquet(path)


def follow_edges(follows: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` of a follows table: rows with both ends present, all kept."""
    return (follows
            .where(F.col("source").isNotNull() & F.col("target").isNotNull())
            .select(F.col("source").alias("src"), F.col("target").alias("dst")))


def null_end_rows(follows: DataFrame) -> DataFrame:
    """One-row count of follows rows dropped because an end is missing."""
    return (follows
            .agg(F.count_if(F.col("source").isNull() | F.col("target").isNull())
                 .alias("dropped_null_end")))


class EdgeLoad(NamedTuple):
    """Edges of a typed table, with a lazy one-row report of what was dropped."""
    edges: DataFrame
    dropped: DataFrame


def load_edge_table(spark: SparkSession, path: str) -> EdgeLoad:
    """Read a follows table with its explicit schema and keep rows with both ends."""
    follows = read_follows(spark, path)
    return EdgeLoad(follow_edges(follows), null_end_rows(follows))


def read_edge_parquet(spark: SparkSession, path: str, src: str = "source",
                      dst: str = "target") -> DataFrame:
    """Edges from any Parquet table with two id columns; only those columns are read."""
    df = spark.read.parquet(path).select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return df.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def read_edge_csv(spark: SparkSession, path: str, src: str = "source", dst: str = "target",
                  sep: str = ",", id_type: T.DataType | None = None) -> DataFrame:
    """Edges from a CSV file with a header; other columns are ignored.

    With ``id_type`` the two columns are cast to it (e.g. ``LongType()``); with
    ``None`` they stay text, so ``007`` and ``7`` remain different ids.
    Rows with a missing end are dropped.
    """
    # Quoted fields may hold line breaks, delimiters and doubled quotes.
    df = (spark.read.option("header", True).option("sep", sep).option("multiLine", True)
          .option("escape", '"').csv(path)
          .select(F.col(src).alias("src"), F.col(dst).alias("dst")))
    if id_type is not None:
        df = df.select(F.col("src").cast(id_type).alias("src"),
                       F.col("dst").cast(id_type).alias("dst"))
    return df.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row: exact copies (nulls equal to nulls) collapse, nothing else.

    ``distinct`` groups on every column, so Spark pre-aggregates on the map
    side before the shuffle; redelivered copies never travel twice.
    """
    return df.distinct()
