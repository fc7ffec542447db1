"""Weakly connected components by alternating large-star and small-star rounds.

The method of Kiveris et al. (2014, "Connected Components in MapReduce and
Beyond") on DataFrames.  The undirected simple graph is kept as
``(child, parent)`` pairs with ``parent < child``.

* large-star: every vertex u finds m(u), the smallest of itself and its
  neighbours, and hands its larger neighbours to m(u);
* small-star: every vertex hands itself and its smaller neighbours to the
  smallest of them.

Each round is one aggregation (a partial ``min`` before the shuffle, so hubs
cost one row per task) and one join back to the pairs, in which the pairs of a
giant component's root are dealt over many tasks.  The pair table never
exceeds the edge count plus the vertex count.  The loop ends when the pairs
form stars -- every child has one parent and no parent has a parent -- after
O(log^2 N) rounds, so a long chain does not need one round per link.
Components are labelled by their smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.iterate import StateWriter
from plexus.operators.skew import heavy_keys, heavy_share, join_spread
from plexus.operators.structure import simple_edges
from plexus.operators.structure import vertices as vertex_set


def _large_star(pairs: DataFrame, heavy: list) -> DataFrame:
    both = pairs.select(F.col("child").alias("u"), F.col("parent").alias("w")).unionByName(
        pairs.select(F.col("parent").alias("u"), F.col("child").alias("w")))
    smallest = both.groupBy("u").agg(F.min("w").alias("m"))
    smallest = smallest.select(F.col("u").alias("parent"), F.least("u", "m").alias("m"))
    # Each pair (child, parent) has parent as its lower end: the child is a
    # larger neighbour of the parent and moves to m(parent).
    return (join_spread(pairs, smallest, "parent", heavy)
            .select("child", F.col("m").alias("parent"))
            .distinct())


def _small_star(pairs: DataFrame, heavy: list) -> DataFrame:
    smallest = pairs.groupBy("child").agg(F.min("parent").alias("m"))
    moved = (join_spread(pairs, smallest, "child", heavy).where(F.col("parent") != F.col("m"))
             .select(F.col("parent").alias("child"), F.col("m").alias("parent")))
    own = smallest.select("child", F.col("m").alias("parent"))
    return moved.unionByName(own).distinct()


def _shape(pairs: DataFrame) -> tuple[bool, list, list]:
    """Whether the pairs form stars, and the heavy parents and heavy children among them.

    A large-star step never gives a child more pairs than it had, so the lists
    hold for both steps of the next round.
    """
    limit = heavy_share(pairs, pairs.count())
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("child").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("parent").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    row = (ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
           .agg(F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).alias("open"),
                F.collect_list(F.when(F.col("down") > limit, F.col("id"))).alias("parents"),
                F.collect_list(F.when(F.col("up") > limit, F.col("id"))).alias("children")).first())
    return row["open"] == 0, row["parents"], row["children"]


def component_pairs(spark: SparkSession, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(child, parent)`` pairs, one per vertex that is not its component's smallest id."""
    simple = simple_edges(edges)
    writer = StateWriter(spark, "components")
    pairs = writer.store(simple.select(F.col("hi").alias("child"), F.col("lo").alias("parent")))
    for _ in range(max_rounds):
        stars, parents, children = _shape(pairs)
        if stars:
            return pairs
        pairs = writer.store(_small_star(_large_star(pairs, parents), children))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(spark: SparkSession, edges: DataFrame,
                         vertex_ids: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` for every vertex; ``component`` is the smallest id in it.

    ``vertex_ids`` adds vertices without edges (each its own component) and
    defaults to the ends of ``edges``.
    """
    v = vertex_ids if vertex_ids is not None else vertex_set(edges)
    pairs = component_pairs(spark, edges)
    return (v.select("id").distinct()
            .join(pairs.withColumnRenamed("child", "id"), "id", "left")
            .select("id", F.coalesce("parent", "id").alias("component")))


def component_count(spark: SparkSession, edges: DataFrame,
                    vertex_ids: DataFrame | None = None) -> DataFrame:
    """One row: the number of weakly connected components (0 for an empty graph)."""
    comps = connected_components(spark, edges, vertex_ids)
    return comps.agg(F.count_distinct("component").cast("bigint").alias("num_components"))


def component_sizes(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Vertices and edge rows per component.

    Both ends of an edge share a component, so each edge row is charged to
    the component of its source: one join, then one aggregation whose map
    side pre-sums, so a giant component costs one partial row per task.
    """
    comps = connected_components(spark, edges)
    nodes = comps.groupBy("component").agg(F.count("*").alias("num_nodes"))
    edge_rows = (join_spread(edges, comps.withColumnRenamed("id", "src"), "src", heavy_keys(edges, "src"))
                 .groupBy("component").agg(F.count("*").alias("num_edges")))
    return (nodes.join(edge_rows, "component", "left")
            .select("component", F.col("num_nodes").cast("bigint"),
                    F.coalesce("num_edges", F.lit(0)).cast("bigint").alias("num_edges")))
