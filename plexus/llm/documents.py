"""Shared steps of the corpus operators: reading, storing and numbering rows.

Documents are told apart by ``(doc_id, text)``.  Exact repeated rows count as
one document wherever rows are matched, and two texts under one id stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.operators.iterate import StateWriter

#: ASCII white space, the only characters that separate words.
SPACES = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps then reuse the rows instead of recomputing them, also after an
    executor is lost, and Spark plans joins from real file sizes.
    """
    return StateWriter(df.sparkSession, label).pin(df)


#: Stands for a null ``doc_id`` in join keys.
NO_ID = -(1 << 63)


def id_key() -> Column:
    """``doc_id`` as a join key that is never null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def text_key(text: str = "text") -> Column:
    """Tells apart different texts that share one ``doc_id``; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str,
                  tiles: int = 256) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without gathering a group in one task.

    A group is dealt over ``tiles`` by a hash of its order columns; rows are
    numbered within a tile and shifted by the sizes of the tiles before it.
    The table of sizes has at most ``tiles`` rows per group.  Rows that are
    equal in every order column get neighbouring numbers.
    """
    keys = [*groups, "_tile"]
    tiled = df.withColumn("_tile", F.pmod(F.xxhash64(*order), F.lit(tiles)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_tile").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (tiled.groupBy(*keys).agg(F.count("*").alias("_n"))
              .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (tiled.withColumn("_inside", inside).join(shifts, keys)
            .withColumn(name, F.col("_shift") + F.col("_inside"))
            .drop("_tile", "_inside", "_shift"))
