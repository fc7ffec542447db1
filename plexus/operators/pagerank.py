"""PageRank as a loop of joins and aggregations.

One parameterised loop covers the whole-graph form (start 1, base 0.15,
rescaled to sum to N) and the sampled forms (start 1/n, base 0.15/n, no
rescaling):

    r'(x) = base + (1 - reset) * sum over edges u -> x of r(u) / out(u)

Repeated edges are first folded into one weighted link ``(src, dst, share)``
with ``share = copies / out(src)``; the links are computed once, hash
partitioned by ``src`` and cached, so each round shuffles only the rank
vector (or broadcasts it, when Spark's size check finds it small) and the
partial sums per target.  A target that receives a third of all links gets
one partial sum per task, never a third of the table.  Rank at a vertex
without out-links is passed to nobody.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.iterate import StateWriter
from plexus.operators.skew import heavy_keys, join_spread
from plexus.operators.structure import vertices as vertex_set


def weighted_links(edges: DataFrame, heavy: list) -> DataFrame:
    """``(src, dst, share)``: the fraction of ``src``'s out-edges that point at ``dst``.

    ``heavy`` lists sources with a large part of all edges.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count("*").cast("double").alias("w"))
    out = pairs.groupBy("src").agg(F.sum("w").alias("out"))
    return join_spread(pairs, out, "src", heavy).select("src", "dst", (F.col("w") / F.col("out")).alias("share"))


def pagerank(spark: SparkSession, edges: DataFrame, vertex_ids: DataFrame | None = None,
             reset: float = 0.15, iterations: int = 10, normalised_start: bool = False,
             rescale: bool = True, store_every: int = 5) -> DataFrame:
    """``(id, pagerank)`` for every vertex.

    ``vertex_ids`` defaults to the ends of ``edges``; vertices without edges
    get the base rank.  ``normalised_start`` starts from 1/n with base
    reset/n (the sampled variants); ``rescale`` multiplies the final ranks
    by n / sum so they sum to n (the whole-graph variant).  The rank table
    is stored (lineage cut) every ``store_every`` rounds; the rounds in
    between run as one job.
    """
    v = (vertex_ids if vertex_ids is not None else vertex_set(edges)).select("id")
    writer = StateWriter(spark, "pagerank")
    v = writer.pin(v.distinct())
    n = v.count()
    id_type = v.schema["id"].dataType.simpleString()
    if n == 0:
        writer.release()
        return spark.createDataFrame([], f"id {id_type}, pagerank double")
    start = 1.0 / n if normalised_start else 1.0
    base = reset / n if normalised_start else reset
    # A source with a large part of all links would fill one cached partition, so
    # links are then dealt evenly and the ranks of heavy sources repeated instead.
    heavy = heavy_keys(edges, "src")
    links = weighted_links(edges, heavy)
    links = ((links.repartition("src", "dst") if heavy else links.repartition("src"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    # Vertices that no link reaches keep the base rank in every round; stored
    # once, they are appended to each round's sums instead of joining all
    # vertices again.
    unreached = writer.pin(v.join(links.select(F.col("dst").alias("id")).distinct(), "id",
                                  "left_anti"))
    try:
        ranks = v.select("id", F.lit(start).alias("rank"))
        for i in range(iterations):
            sums = (join_spread(links, ranks.withColumnRenamed("id", "src"), "src", heavy)
                    .groupBy(F.col("dst").alias("id"))
                    .agg(F.sum(F.col("share") * F.col("rank")).alias("s")))
            reached = sums.select("id", (F.lit(base) + (1.0 - reset) * F.col("s")).alias("rank"))
            nxt = reached.unionByName(unreached.select("id", F.lit(base).alias("rank")))
            last = i + 1 == iterations
            ranks = writer.store(nxt) if last or (i + 1) % store_every == 0 else nxt
    finally:
        links.unpersist()
    writer.release()
    if rescale:
        total = ranks.agg(F.sum("rank")).first()[0] or 0.0
        factor = n / total if total else 1.0
        return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("pagerank"))
    return ranks.select("id", F.col("rank").alias("pagerank"))
