"""A versioned key-value table merged batch by batch, with a ledger of applied batches.

Spark alone has no MERGE into Parquet, so the store keeps whole versions:

    store/table/version=V/   the merged table after version V
    store/ledger/version=V/  every batch id applied up to version V

``apply`` reads the current version (the largest whose ledger folder holds
Spark's ``_SUCCESS`` marker, so a version interrupted while committing is
never trusted), drops
incoming batches the ledger already lists, aggregates the rest per key,
full-outer-joins that onto the table, and writes version V+1 -- the table
first, the ledger last.  A run that dies before the ledger is written leaves
no trace the next run trusts: it rewrites the same version.  Re-applying a
batch is a no-op, and because the merge functions are associative and
commutative the final table does not depend on the order of batches.

Each ``apply`` rewrites the table once however many batches it carries, so
callers should hand over many batches at a time.  Old versions are kept; the
store's owner decides when to remove them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators.iterate import path_exists


@dataclass(frozen=True)
class MergeSpec:
    """How a batch becomes per-key increments and how two rows of a key combine."""
    keys: Sequence[str]
    schema: str                                            # DDL of the stored table
    increments: Callable[[DataFrame], DataFrame]           # batch rows -> one row per key
    combine: Callable[[Column, Column, str], Column]      # (old, new, column) -> merged


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, spec: MergeSpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/ledger")
        except AnalysisException:
            return None

    def current_version(self) -> int:
        ledger = self._ledger()
        if ledger is None:
            return 0
        versions = sorted((r["version"] for r in ledger.select("version").distinct().collect()),
                          reverse=True)
        for v in versions:
            if path_exists(self.spark, f"{self.root}/ledger/version={v}/_SUCCESS"):
                return int(v)
        return 0

    def applied_batches(self) -> DataFrame:
        v = self.current_version()
        if v == 0:
            return self.spark.createDataFrame([], "batch_id bigint")
        return (self.spark.read.parquet(f"{self.root}/ledger/version={v}")
                .select("batch_id"))

    def table(self) -> DataFrame:
        v = self.current_version()
        if v == 0:
            return self.spark.createDataFrame([], self.spec.schema)
        return self.spark.read.parquet(f"{self.root}/table/version={v}")

    def apply(self, rows: DataFrame) -> DataFrame:
        """Merge every batch of ``rows`` (which carry ``batch_id``) not applied yet."""
        version = self.current_version()
        applied = self.applied_batches()
        # The ledger holds one row per load batch ever applied (a few per day),
        # small enough to broadcast against the incoming rows.
        pending = rows.join(F.broadcast(applied), "batch_id", "left_anti")
        new_ids = pending.select("batch_id").distinct()
        if new_ids.limit(1).count() == 0:
            return self.table()
        inc = self.spec.increments(pending)
        old = self.table()
        keys = list(self.spec.keys)
        values = [c for c in old.columns if c not in keys]
        merged = (old.alias("o").join(inc.alias("n"), keys, "full_outer")
                  .select(*keys, *[self.spec.combine(F.col(f"o.{c}"), F.col(f"n.{c}"), c).alias(c)
                                   for c in values]))
        nxt = version + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/table/version={nxt}")
        applied.unionByName(new_ids).distinct().write.mode("overwrite").parquet(
            f"{self.root}/ledger/version={nxt}")
        return self.table()


def _sum(old: Column, new: Column) -> Column:
    return F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))


def edge_merge_spec() -> MergeSpec:
    """Deduplicated follow edges: rows, first and last follow time, last batch per pair."""
    def increments(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("source").isNotNull() & F.col("target").isNotNull())
        return rows.groupBy("source", "target").agg(
            F.count("*").cast("bigint").alias("follow_rows"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.max("batch_id").alias("last_batch_id"))

    def combine(old: Column, new: Column, name: str) -> Column:
        if name == "follow_rows":
            return _sum(old, new).cast("bigint")
        if name == "first_created_at":
            return F.least(old, new)
        return F.greatest(old, new)

    return MergeSpec(["source", "target"],
                     "source bigint, target bigint, follow_rows bigint, "
                     "first_created_at timestamp, last_created_at timestamp, last_batch_id bigint",
                     increments, combine)


def degree_merge_spec(id_type: str = "bigint", src: str = "source",
                      dst: str = "target") -> MergeSpec:
    """Per-vertex in, out and total degree plus the number of batches the vertex appears in."""
    def increments(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        sides = F.array(
            F.struct(F.col(src).alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"),
                     F.col("batch_id").alias("b")),
            F.struct(F.col(dst).alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"),
                     F.col("batch_id").alias("b")))
        per_batch = (rows.select(F.inline(sides)).groupBy("id", "b")
                     .agg(F.sum("i").alias("i"), F.sum("o").alias("o")))
        return (per_batch.groupBy("id")
                .agg(F.sum("i").cast("bigint").alias("in_degree"),
                     F.sum("o").cast("bigint").alias("out_degree"),
                     F.count("*").cast("bigint").alias("batches"))
                .select("id", "in_degree", "out_degree",
                        (F.col("in_degree") + F.col("out_degree")).alias("degree"), "batches"))

    def combine(old: Column, new: Column, name: str) -> Column:
        return _sum(old, new).cast("bigint")

    return MergeSpec(["id"], f"id {id_type}, in_degree bigint, out_degree bigint, degree bigint, "
                             "batches bigint", increments, combine)
