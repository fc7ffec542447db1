"""Interleaving sources by target weights with proportionate-fair scheduling.

Each source's documents are cut into blocks.  Block ``j`` of a source with share
``s`` of the mix is released at ``floor(j / s)`` and due at ``ceil((j + 1) / s)``;
taking the released block with the earliest deadline at every step keeps each
source within one block of its share at every point of the mix.  The schedule
depends on the weights alone and repeats after a fixed period, so only one period
is planned for each set of sources that still has blocks, and every document
computes its place from it.  Nothing is dropped: once a source has run out, the
others keep their proportions.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import number_within, read_documents

BLOCK_DOCUMENTS = 32
#: Shares are rounded to this many parts of the whole, or to one part per source if those are more.
PERIOD = 1000
#: Without target weights, a source's weight is its number of documents to this power.
DAMPING = 0.5


def whole_weights(weights: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    total = sum(weights.values())
    return {source: max(1, round(period * weight / total)) for source, weight in weights.items()}


def fair_period(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """The steps of one period at which each source gives a block; earliest deadline first."""
    period = sum(weights.values())
    steps: dict[str, list[int]] = {source: [] for source in weights}
    waiting = [(0, source) for source in sorted(weights)]
    released: list[tuple[int, str]] = []
    for step in range(period):
        while waiting and waiting[0][0] <= step:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(released, (-(-(len(steps[source]) + 1) * period // weights[source]), source))
        source = heapq.heappop(released)[1]
        steps[source].append(step)
        if len(steps[source]) < weights[source]:
            heapq.heappush(waiting, (len(steps[source]) * period // weights[source], source))
    return steps


def mixing_plan(blocks: Mapping[str, int], weights: Mapping[str, int]) -> list[tuple]:
    """Rows ``(source, first block, end block, first step, period, steps)``, by source and phase.

    A phase lasts until one of its sources has given its last block.
    """
    done, begin, plan = dict.fromkeys(blocks, 0), 0, []
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        steps = fair_period({s: weights[s] for s in left})
        period = sum(map(len, steps.values()))
        length = min((n - 1) // len(steps[s]) * period + steps[s][(n - 1) % len(steps[s])] + 1
                     for s, n in left.items())
        for source, own in steps.items():
            given = length // period * len(own) + sum(step < length % period for step in own)
            plan.append((source, done[source], done[source] + given, begin, period, own))
            done[source] += given
        begin += length
    return plan


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` with ``mix_block``, the place of the document's block in the mix, and ``mix_place`` in it.

    ``weights`` maps sources to shares of any sum; a source without one, or with
    zero, gets the smallest share.  A null source counts as the source ``""``.
    Ordering by the two columns gives the mix.  They replace columns of these
    names; all rows and other columns stay.  The plan is broadcast: it has at most
    one row for every two sources, with ``PERIOD`` steps or so per phase.
    """
    named = docs.withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
    sizes = {r["_source"]: r["n"] for r in named.groupBy("_source").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return docs.withColumns({"mix_block": F.lit(0).cast("long"), "mix_place": F.lit(0)})
    target = weights or {source: n ** DAMPING for source, n in sizes.items()}
    shares = whole_weights({source: max(0, target.get(source, 0)) for source in sizes}
                           if any(target.get(source, 0) > 0 for source in sizes) else dict.fromkeys(sizes, 1))
    plan = mixing_plan({source: -(-n // block_documents) for source, n in sizes.items()}, shares)
    phases = F.broadcast(docs.sparkSession.createDataFrame(
        plan, "_source string, _from long, _to long, _begin long, _period long, _steps array<int>"))
    numbered = number_within(named, ["_source"], ["doc_id"], "_number").withColumn(
        "_block", F.floor(F.col("_number") / block_documents))
    own = F.col("_block") - F.col("_from")
    share = F.size("_steps")
    step = F.get("_steps", (own % share).cast("int"))
    placed = numbered.join(phases, "_source").where("_block >= _from and _block < _to")
    return placed.withColumns({
        "mix_block": F.col("_begin") + F.floor(own / share) * F.col("_period") + step,
        "mix_place": (F.col("_number") % block_documents).cast("int"),
    }).select(*[c for c in docs.columns if c not in ("mix_block", "mix_place")], "mix_block", "mix_place")


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The same documents and columns, in the order of the mix."""
    return mix_sources(docs, weights).orderBy("mix_block", "mix_place").select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands when sources are mixed by the square root of their size."""
    return mix_sources(read_documents(spark, data_dir).select("doc_id", "source"))
