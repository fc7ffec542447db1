"""Community detection and partition quality on the undirected simple graph.

* ``label_propagation``: synchronous rounds; each vertex takes the commonest
  label among its neighbours and itself, ties to the smallest label
  (Raghavan, Albert and Kumara 2007, with a fixed tie-break).
* ``modularity``: Q = sum_c L_c/m - (K_c/2m)^2 (Newman 2006).
* ``louvain``: move vertices to raise modularity, contract communities into
  vertices, repeat (Blondel et al. 2008).  In each round a half of the
  vertices, chosen by a hash, move at once, so neighbours do not keep
  swapping places; the best partition seen is kept.

Every round is a handful of joins and aggregations keyed by vertex or by
(vertex, community); no vertex's neighbourhood is ever gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.iterate import StateWriter
from plexus.operators.skew import DealtRows, heavy_keys, heavy_share, join_spread
from plexus.operators.structure import simple_degrees, simple_edges, simple_neighbors
from plexus.operators.structure import vertices as vertex_set


def community_key(community: Column, vertex: Column) -> Column:
    """A grouping key where a null community means a one-vertex community of its own."""
    return F.when(community.isNull(), F.struct(F.lit(True).alias("solo"), vertex.alias("c"))
                  ).otherwise(F.struct(F.lit(False).alias("solo"), community.alias("c")))


def label_propagation(spark: SparkSession, edges: DataFrame, iterations: int = 5,
                      store_every: int = 5) -> DataFrame:
    """``(id, community)`` after ``iterations`` synchronous rounds.

    Labels are stored (lineage cut) every ``store_every`` rounds and after the last.
    """
    writer = StateWriter(spark, "label-propagation")
    v = vertex_set(edges)
    # Each vertex lists itself among its voters, so its own label counts once
    # and every round reads the previous labels through a single join.
    voters = writer.pin(simple_neighbors(simple_edges(edges))
                        .unionByName(v.select("id", F.col("id").alias("nbr"))))
    heavy = heavy_keys(voters, "nbr")
    labels = v.select("id", F.col("id").alias("label"))
    for i in range(iterations):
        votes = (join_spread(voters, labels.select(F.col("id").alias("nbr"), "label"), "nbr", heavy)
                 .select("id", "label"))
        counts = votes.groupBy("id", "label").agg(F.count("*").alias("n"))
        best = counts.groupBy("id").agg(
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("label").alias("label")))
            .alias("best"))
        nxt = best.select("id", F.col("best.label").alias("label"))
        done = i + 1 == iterations or (i + 1) % store_every == 0
        labels = writer.store(nxt) if done else nxt
    writer.release()
    return labels.select("id", F.col("label").alias("community"))


def modularity(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """``(modularity, num_communities)`` of a partition of the follow graph's vertices.

    ``communities`` is ``(id, community)``; a null or missing community puts
    the vertex in a community of its own.  Null modularity when S has no edge.
    """
    simple = StateWriter(edges.sparkSession, "simple-edges").pin(simple_edges(edges))
    v = vertex_set(edges)
    k = simple_degrees(v, simple)
    ck = (v.join(communities.select("id", "community"), "id", "left")
          .select("id", community_key(F.col("community"), F.col("id")).alias("ckey")))
    totals = (k.join(ck, "id").groupBy("ckey")
              .agg(F.sum("k").cast("double").alias("K")))
    lo = ck.select(F.col("id").alias("lo"), F.col("ckey").alias("c_lo"))
    hi = ck.select(F.col("id").alias("hi"), F.col("ckey").alias("c_hi"))
    labelled = join_spread(join_spread(simple, lo, "lo", heavy_keys(simple, "lo")),
                           hi, "hi", heavy_keys(simple, "hi"))
    agg_edges = labelled.agg(F.count("*").cast("double").alias("m"),
                             F.count_if(F.col("c_lo") == F.col("c_hi")).cast("double")
                             .alias("inside"))
    agg_totals = totals.agg(F.sum(F.col("K") * F.col("K")).alias("k2"),
                            F.count("*").cast("bigint").alias("num_communities"))
    return (agg_edges.join(agg_totals)
            .select(F.when(F.col("m") > 0, F.col("inside") / F.col("m")
                           - F.col("k2") / (4.0 * F.col("m") * F.col("m"))).alias("modularity"),
                    "num_communities"))


def _move_round(voters: DealtRows, assign: DataFrame, two_m: float, rnd: int, large: list) -> DataFrame:
    """One parallel move step: ``(id, k, c, inside, next)`` from ``assign`` ``(id, k, c)``.

    The score of moving vertex i into community C is ``2m * k_iC - k_i * K_C``
    with i itself left out of K_C; i moves to its best neighbouring
    community when that beats staying, ties going to the smallest community.
    ``inside`` is the weight of i's links within its present community ``c``.
    ``voters`` is ``(id, nbr, w, k)``; i lists itself too, which marks its own community.
    """
    tot = assign.groupBy("c").agg(F.sum("k").alias("ctot"))
    told = (join_spread(assign.select("id", "c"), tot, "c", large)
            .select(F.col("id").alias("nbr"), F.col("c").alias("cn"), "ctot"))
    heard = voters.join(told).select("id", "cn", "w", "k", "ctot", (F.col("id") == F.col("nbr")).alias("own"))
    # Dealt by vertex once, the rows stay in place for both aggregations.
    to_c = heard.repartition("id").groupBy("id", "cn").agg(
        F.sum("w").alias("k_ic"), F.max("k").alias("k"), F.max("ctot").alias("ctot"), F.max("own").alias("own"))
    rest = F.col("ctot") - F.when(F.col("own"), F.col("k")).otherwise(0.0)
    scored = to_c.withColumn("score", F.lit(two_m) * F.col("k_ic") - F.col("k") * rest)
    best = scored.groupBy("id").agg(
        F.max("k").alias("k"),
        F.max(F.when(F.col("own"), F.col("cn"))).alias("c"),
        F.max(F.when(F.col("own"), F.col("k_ic"))).alias("inside"),
        F.max(F.when(F.col("own"), F.col("score"))).alias("stay"),
        F.min(F.when(~F.col("own"), F.struct((-F.col("score")).alias("neg"), F.col("cn").alias("cn")))).alias("b"))
    # Half of the vertices may move in a round, another half in each, so neighbours
    # do not keep swapping into each other's communities.
    move = (F.pmod(F.xxhash64("id", F.lit(rnd)), F.lit(2)) == 0) & (-F.col("b.neg") > F.col("stay"))
    return best.select("id", "k", "c", "inside", F.when(move, F.col("b.cn")).otherwise(F.col("c")).alias("next"))


def _judge_round(moves: DataFrame, two_m: float, loops: float) -> tuple[float, list]:
    """Modularity of the communities ``c``, and the heavy ones among the communities ``next``.

    Every link weighs at least 1, so a community's total weight bounds the rows it has in a join.
    """
    sides = moves.select(F.inline(F.array(
        F.struct(F.lit(True).alias("now"), "c", "k", "inside"),
        F.struct(F.lit(False).alias("now"), F.col("next").alias("c"), "k", F.lit(0.0).alias("inside")))))
    row = (sides.groupBy("now", "c").agg(F.sum("k").alias("ctot"), F.sum("inside").alias("inside"))
           .agg(F.sum("inside").alias("inside"),
                F.sum(F.when(F.col("now"), F.col("ctot") * F.col("ctot"))).alias("k2"),
                F.collect_list(F.when(~F.col("now") & (F.col("ctot") > heavy_share(moves, two_m)), F.col("c")))
                .alias("large")).first())
    return (row["inside"] + 2 * loops) / two_m - row["k2"] / (two_m * two_m), row["large"]


def louvain(spark: SparkSession, edges: DataFrame, min_gain: float = 1e-5) -> DataFrame:
    """``(id, community)`` from multi-level modularity optimisation on the simple graph.

    Levels go on until contracting communities gains nothing more.  Communities are
    labelled by their smallest member id.
    """
    writer = StateWriter(spark, "louvain")
    simple = simple_edges(edges)
    links = writer.pin(simple.select(F.col("lo").alias("u"), F.col("hi").alias("v"),
                                     F.lit(1.0).alias("w")))
    membership = writer.pin(vertex_set(edges).select("id", F.col("id").alias("node")))
    while True:
        weight, loops = links.agg(F.coalesce(F.sum("w"), F.lit(0.0)),
                                  F.coalesce(F.sum(F.when(F.col("u") == F.col("v"), F.col("w"))), F.lit(0.0))).first()
        if weight == 0:
            break
        two_m = 2 * weight
        ends = links.select(F.inline(F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("nbr"), "w"),
                                             F.struct(F.col("v").alias("id"), F.col("u").alias("nbr"), "w"))))
        nbrs = ends.where("id <> nbr")
        hubs = heavy_keys(nbrs, "nbr")
        # Vertices without links stay alone and take no part.
        assign = writer.pin(ends.groupBy("id").agg(F.sum("w").alias("k")).withColumn("c", F.col("id")))
        itself = assign.select("id", F.col("id").alias("nbr"), F.lit(0.0).alias("w"))
        voters = DealtRows(join_spread(nbrs.unionByName(itself), assign.select("id", "k"), "id", hubs), "nbr", hubs)
        start_q = best_q = best = None
        rnd = idle = 0
        large = hubs
        while idle < 3:
            moves = writer.pin(_move_round(voters, assign, two_m, rnd, large))
            q, large = _judge_round(moves, two_m, loops)
            if best is None:
                start_q = best_q = q
                best = moves
            else:
                # What little the last rounds of a level would gain, the next level gains with far fewer links.
                idle = idle + 1 if q - best_q < max(min_gain, (best_q - start_q) / 100) else 0
                if q > best_q + 1e-12:
                    best_q, best = q, moves
            assign = moves.select("id", "k", F.col("next").alias("c"))
            rnd += 1
        voters.release()
        if best_q <= start_q + 1e-12:
            break
        # Contract: each community becomes a vertex; pair weights add up.
        bu = best.select(F.col("id").alias("u"), F.col("c").alias("cu"))
        bv = best.select(F.col("id").alias("v"), F.col("c").alias("cv"))
        links = writer.pin(
            join_spread(join_spread(links, bu, "u", hubs), bv, "v", hubs)
            .select(F.least("cu", "cv").alias("u"), F.greatest("cu", "cv").alias("v"), "w")
            .groupBy("u", "v").agg(F.sum("w").alias("w")))
        linked = best.select(F.col("id").alias("node"), "c")
        alone = membership.join(linked, "node", "left_anti")
        membership = writer.pin(
            join_spread(membership, linked, "node", heavy_keys(membership, "node"))
            .select("id", F.col("c").alias("node")).unionByName(alone.select("id", "node")))
    labelled = membership.select("id", F.col("node").alias("c"))
    named = labelled.groupBy("c").agg(F.min("id").alias("community"))
    result = writer.store(join_spread(labelled, named, "c", heavy_keys(labelled, "c")).select("id", "community"))
    writer.release()
    return result
