"""Degrees and everything built from them.

Every edge row counts (repeats add one each; a self-loop adds one to each
side and two to the total).  Degrees come from one explode of both ends and
one ``groupBy``: the partial aggregation runs before the shuffle, so a
celebrity that is the target of a third of all rows sends one partial count
per task, not a third of the table, through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.ranking import positions, top_k
from plexus.operators.structure import graph_size, vertices


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every vertex, in one shuffle."""
    sides = F.array(F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                    F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    return (edges.select(F.inline(sides))
            .groupBy("id")
            .agg(F.sum("i").cast("bigint").alias("in_degree"),
                 F.sum("o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def account_degrees(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Degrees for every account row, zeros for accounts that are not vertices."""
    d = degrees(edges).withColumnRenamed("id", "user_id")
    return (accounts.select("user_id", "state").join(d, "user_id", "left")
            .select("user_id", "state",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("in_degree", "out_degree", "degree")]))


def average_degree(edges: DataFrame) -> DataFrame:
    """Mean total degree, 2E/N; null when there are no vertices."""
    return graph_size(edges).select(
        F.when(F.col("num_nodes") > 0,
               2.0 * F.col("num_edges").cast("double") / F.col("num_nodes").cast("double"))
        .alias("average_degree"))


def _density(size: DataFrame, numerator_factor: float) -> DataFrame:
    n = F.col("num_nodes").cast("double")
    e = F.col("num_edges").cast("double")
    return size.select(F.when(F.col("num_nodes") > 1, numerator_factor * e / (n * (n - 1.0)))
                       .otherwise(F.lit(0.0)).alias("density"))


def density_undirected(edges: DataFrame) -> DataFrame:
    """2E / (N(N-1)) in doubles, unclamped; 0.0 when N <= 1."""
    return _density(graph_size(edges), 2.0)


def density_directed(edges: DataFrame) -> DataFrame:
    """E / (N(N-1)) in doubles, unclamped; 0.0 when N <= 1."""
    return _density(graph_size(edges), 1.0)


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``(degree, node_count, frequency)``; frequency divides by N.

    N is the sum of node counts over the (small) per-degree table, taken with
    an unpartitioned window over that table rather than a second scan.
    """
    from pyspark.sql import Window
    per_degree = degrees(edges).groupBy("degree").agg(F.count("*").alias("node_count"))
    total = F.sum("node_count").over(Window.partitionBy(F.lit(1)))
    return per_degree.select(
        F.col("degree").cast("bigint"), F.col("node_count").cast("bigint"),
        (F.col("node_count").cast("double") / total.cast("double")).alias("frequency"))


def degree_distribution_head(edges: DataFrame, k: int = 15) -> DataFrame:
    """The k smallest degree values of the distribution (frequency still over all of N)."""
    return degree_distribution(edges).orderBy("degree").limit(k)


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Sorted out-neighbour list per source, one entry per edge row."""
    return (edges.groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))


def first_vertices(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k smallest vertex ids (numeric or code-point order, by the id type)."""
    return top_k(vertices(edges), [F.col("id").asc()], k)


def adjacency_matrix_head(edges: DataFrame, k: int = 10) -> DataFrame:
    """Long-form edge counts among the k smallest vertex ids.

    The k ids are a bounded, parameter-sized list, so they travel as literals;
    edges are filtered by ``isin`` (pushed into the scan) and each source with
    an edge into the set is expanded over the k columns by ``explode``.
    """
    first = [r["id"] for r in first_vertices(edges, k).select("id").collect()]
    if not first:
        schema = "src {t}, dst {t}, edge_count bigint".format(
            t=edges.schema["src"].dataType.simpleString())
        return edges.sparkSession.createDataFrame([], schema)
    inside = edges.where(F.col("src").isin(first) & F.col("dst").isin(first))
    cells = inside.groupBy("src", "dst").agg(F.count("*").alias("edge_count"))
    grid = (cells.select("src").distinct()
            .select("src", F.explode(F.array(*[F.lit(v) for v in first])).alias("dst")))
    return (grid.join(cells, ["src", "dst"], "left")
            .select("src", "dst", F.coalesce("edge_count", F.lit(0)).cast("bigint")
                    .alias("edge_count")))


def degree_ranking(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every vertex with its position 1..N by degree descending, then id ascending."""
    d = degrees(edges).select("id", "degree")
    return positions(spark, d, [F.col("degree").desc(), F.col("id").asc()])


def top_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k best-connected vertices with their degrees and positions 1..k."""
    return top_k(degrees(edges), [F.col("degree").desc(), F.col("id").asc()], k)


def max_degree(edges: DataFrame) -> DataFrame:
    return degrees(edges).agg(F.coalesce(F.max("degree"), F.lit(0)).cast("bigint")
                              .alias("max_degree"))


def connected_accounts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts flagged ``connected`` when they are an end of at least one edge."""
    ends = vertices(edges).withColumnRenamed("id", "user_id")
    marked = ends.withColumn("connected", F.lit(True))
    return (accounts.join(marked, "user_id", "left")
            .withColumn("connected", F.coalesce("connected", F.lit(False))))


def isolated_accounts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with no edge in either direction, handle and state as stored."""
    ends = vertices(edges).withColumnRenamed("id", "user_id")
    return (accounts.select("user_id", "handle", "state")
            .join(ends, "user_id", "left_anti"))


def isolated_account_counts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(num_nodes, isolated, connected)`` over the accounts table."""
    flagged = connected_accounts(edges, accounts.select("user_id"))
    return (flagged.agg(F.count("*").alias("num_nodes"),
                        F.count_if(~F.col("connected")).alias("isolated"))
            .select(F.col("num_nodes").cast("bigint"), F.col("isolated").cast("bigint"),
                    (F.col("num_nodes") - F.col("isolated")).cast("bigint").alias("connected")))
