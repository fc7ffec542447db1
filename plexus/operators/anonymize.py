"""Replacing vertex ids by numbers that say nothing about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.iterate import StateWriter
from plexus.operators.ranking import positions
from plexus.operators.skew import heavy_keys, join_spread
from plexus.operators.structure import vertices


def renumber(spark: SparkSession, edges: DataFrame, secret: str) -> DataFrame:
    """``edges`` with vertices numbered from 0 in the order of the SHA-256 digests of ``secret:id``.

    Whoever knows the secret can repeat the numbering; without it, numbers cannot be led
    back to ids by trying them out.
    """
    digest = F.sha2(F.concat(F.lit(f"{secret}:"), F.col("id").cast("string")), 256)
    writer = StateWriter(spark, "vertex-numbers")
    numbers = positions(spark, vertices(edges).withColumn("digest", digest), [F.col("digest")], "number")
    numbers = writer.pin(numbers.select("id", (F.col("number") - 1).alias("number")))
    for end in ("src", "dst"):
        of_end = numbers.select(F.col("id").alias(end), F.col("number").alias(f"new_{end}"))
        edges = join_spread(edges, of_end, end, heavy_keys(edges, end))
    return edges.select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
