"""Endpoints, vertex sets, symmetrisation, subgraphs and the simple graph.

The edge table is ``(src, dst)``; every row is one edge, repeats and
self-loops included.  The *simple graph* used by clustering, communities and
paths drops self-loops and keeps one undirected edge per unordered pair,
stored as ``(lo, hi)`` with ``lo < hi``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def endpoints(edges: DataFrame) -> DataFrame:
    """Both ends of every edge, one row per occurrence (2E rows), from one scan."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge."""
    return endpoints(edges).distinct()


def symmetrize(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, repeats kept (2E rows)."""
    both = F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                   F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.select(F.inline(both))


def induced_subgraph(edges: DataFrame, vertex_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Edges whose two ends are both in ``vertex_ids`` (two semi-joins)."""
    keep = vertex_ids.select(F.col(id_col).alias("_v"))
    return (edges
            .join(keep.withColumnRenamed("_v", "src"), "src", "left_semi")
            .join(keep.withColumnRenamed("_v", "dst"), "dst", "left_semi")
            .select("src", "dst"))


def graph_size(edges: DataFrame) -> DataFrame:
    """One row: ``num_nodes`` N and ``num_edges`` E (both 0 for no edges).

    One scan: the endpoint explode feeds both the distinct count and the
    occurrence count, and E is half the number of endpoint occurrences.
    """
    ends = endpoints(edges)
    return ends.agg(F.count_distinct("id").cast("bigint").alias("num_nodes"),
                    (F.count("*") / 2).cast("bigint").alias("num_edges"))


def endpoint_cardinality(edges: DataFrame) -> DataFrame:
    """Distinct sources, distinct targets, and their plain sum."""
    return (edges.agg(F.count_distinct("src").alias("num_sources"),
                      F.count_distinct("dst").alias("num_targets"))
            .select(F.col("num_sources").cast("bigint"), F.col("num_targets").cast("bigint"),
                    (F.col("num_sources") + F.col("num_targets")).cast("bigint").alias("total")))


def simple_edges(edges: DataFrame) -> DataFrame:
    """The undirected simple graph: ``(lo, hi)`` with ``lo < hi``, one row per pair."""
    return (edges
            .where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
            .distinct())


def simple_neighbors(simple: DataFrame) -> DataFrame:
    """Both orientations of the simple graph as ``(id, nbr)``; each neighbour once."""
    both = F.array(F.struct(F.col("lo").alias("id"), F.col("hi").alias("nbr")),
                   F.struct(F.col("hi").alias("id"), F.col("lo").alias("nbr")))
    return simple.select(F.inline(both))


def simple_degrees(vertex_ids: DataFrame, simple: DataFrame) -> DataFrame:
    """Degree ``k`` in the simple graph for every vertex, 0 for vertices with no simple edge."""
    k = simple_neighbors(simple).groupBy("id").agg(F.count("*").alias("k"))
    return (vertex_ids.join(k, "id", "left")
            .select("id", F.coalesce("k", F.lit(0)).cast("bigint").alias("k")))
