"""Cheap estimates for graphs too large for exact answers.

* vertex count: HyperLogLog++ (``approx_count_distinct``), order-independent;
* degree quantiles: Greenwald-Khanna style sketch (``percentile_approx``);
* heavy hitters: a Bernoulli edge sample nominates candidates, then one pass
  counts only those candidates exactly (their number is bounded by the
  threshold, so they are broadcast);
* triangles: the first arc of each oriented 2-path is kept with probability
  p (by hash), and the closed paths found are scaled by 1/p;
* mean clustering: a hashed share of the vertices, each tested with many
  random neighbour pairs (wedges) chosen by min/max hash -- no vertex's
  neighbour pairs are ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators.degree import degrees, in_degrees
from plexus.operators.structure import endpoints, simple_degrees, simple_edges, simple_neighbors
from plexus.operators.structure import vertices as vertex_set
from plexus.operators.triangles import oriented_edges

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _unit_hash(seed: int, *cols) -> F.Column:
    """A value in [0, 1) from a seeded 64-bit hash of the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 40)).cast("double") / float(1 << 40)


def vertex_count_estimate(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    return endpoints(edges).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("num_nodes_estimate"))


def degree_quantiles(edges: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    qs = [float(q) for q in quantiles]
    est = degrees(edges).agg(F.percentile_approx("degree", qs, accuracy).alias("d"))
    return est.select(F.posexplode("d").alias("i", "degree")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("degree").cast("bigint"))


def top_followed(edges: DataFrame, report_share: float = 0.0075, nominate_share: float = 0.004,
                 sample_rows: int = 2_000_000, seed: int = 7) -> DataFrame:
    """Accounts receiving at least ``report_share`` of all edges, with their counts.

    A Bernoulli sample of about ``sample_rows`` edges nominates every target
    holding more than ``nominate_share`` of the sample; at most
    1 / ``nominate_share`` targets can, so the candidate list is small and
    its exact counts come from one broadcast semi-join over the edges.
    """
    total = edges.count()
    if total == 0:
        return edges.sparkSession.createDataFrame(
            [], f"id {edges.schema['dst'].dataType.simpleString()}, in_degree_estimate bigint")
    fraction = min(1.0, sample_rows / total)
    sample = edges.where(F.rand(seed) < fraction)
    candidates = (in_degrees(sample)
                  .where(F.col("in_degree") >= F.lit(nominate_share * total * fraction))
                  .select("id"))
    exact = in_degrees(edges.join(F.broadcast(candidates.withColumnRenamed("id", "dst")),
                                  "dst", "left_semi"))
    return (exact.where(F.col("in_degree") >= F.lit(report_share * total))
            .select("id", F.col("in_degree").alias("in_degree_estimate")))


def triangle_estimate(edges: DataFrame, keep: float = 0.5, seed: int = 11) -> DataFrame:
    simple = simple_edges(edges)
    k = simple_degrees(vertex_set(edges), simple)
    arcs = oriented_edges(simple, k)
    first = (arcs.where(_unit_hash(seed, F.col("u"), F.col("v")) < keep)
             .select(F.col("u").alias("a"), F.col("v").alias("b")))
    second = arcs.select(F.col("u").alias("b"), F.col("v").alias("c"))
    closing = arcs.select(F.col("u").alias("a"), F.col("v").alias("c"))
    found = first.join(second, "b").join(closing, ["a", "c"], "left_semi")
    return found.agg((F.count("*") / F.lit(keep)).cast("double").alias("triangles_estimate"))


def clustering_estimate(edges: DataFrame, vertex_share: float = 0.5, trials: int = 64,
                        seed: int = 13) -> DataFrame:
    """Mean local clustering estimated on a hashed ``vertex_share`` of the vertices."""
    simple = simple_edges(edges)
    v = vertex_set(edges)
    chosen = v.where(_unit_hash(seed, F.col("id")) < vertex_share)
    nbrs = simple_neighbors(simple).join(chosen, "id", "left_semi")
    picks = []
    for j in range(trials):
        h = F.xxhash64(F.lit(seed), F.lit(j), F.col("id"), F.col("nbr"))
        picks.append(F.min(F.struct(h.alias("h"), F.col("nbr").alias("n"))).alias(f"a{j}"))
        picks.append(F.max(F.struct(h.alias("h"), F.col("nbr").alias("n"))).alias(f"b{j}"))
    wedges = nbrs.groupBy("id").agg(F.count("*").alias("k"), *picks).where(F.col("k") >= 2)
    tried = wedges.select("id", F.inline(F.array(*[
        F.struct(F.least(F.col(f"a{j}.n"), F.col(f"b{j}.n")).alias("lo"),
                 F.greatest(F.col(f"a{j}.n"), F.col(f"b{j}.n")).alias("hi"))
        for j in range(trials)])))
    closed = (tried.join(simple.withColumn("closed", F.lit(1)), ["lo", "hi"], "left")
              .groupBy("id").agg((F.sum(F.coalesce("closed", F.lit(0))) / F.lit(trials))
                                 .alias("c")))
    return (chosen.join(closed, "id", "left")
            .agg(F.avg(F.coalesce("c", F.lit(0.0))).alias("average_clustering_estimate")))
