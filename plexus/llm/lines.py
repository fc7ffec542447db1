"""Line deduplication across documents, with levelled sorted runs of line hashes.

The lines seen so far are kept as runs: tables of line hashes with the first
document that holds each, sorted by hash.  Documents arrive in batches by rising
``doc_id``.  Each batch is merge-anti-joined with the runs, and the lines that no
run knows become a run of their own.  When a level has ``FANOUT`` runs they are
compacted into one run of the next level, so a line is rewritten a logarithmic
number of times.  Runs hold no line twice, so in the end they name the owner of
every line, and all other documents drop theirs.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import SPACES, id_key, read_documents, stored, text_key

MIN_LINE_CHARS = 10
BATCHES = 4
FANOUT = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """Lines are alike when equal but for outer ASCII white space and the case of A-Z."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash (128 bits), document and place of every line of at least ``min_chars`` characters."""
    lines = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"),
                        F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"),
                       "doc_id", "text_key", "place")


class LineRuns:
    """Sorted runs of ``(h1, h2, owner)``, by level."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add the lines (one row each) that no run holds yet as a new run."""
        fresh = reduce(lambda rows, run: rows.join(run.select(*HASH), HASH, "left_anti"), self.runs(), lines)
        self._push(fresh, 0)

    def _push(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(rows.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._push(merged.repartition(*HASH), level + 1)


def line_owners(places: DataFrame, batches: int) -> DataFrame | None:
    """The smallest ``doc_id`` that holds each line, ``(h1, h2, owner)``."""
    cuts = places.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts}), None]
    runs = LineRuns()
    for low, high in zip(edges, edges[1:]):
        batch = places.where(F.col("doc_id").isNotNull())
        batch = batch if low is None else batch.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        runs.add(batch.groupBy(*HASH).agg(F.min("doc_id").alias("owner")))
    return reduce(DataFrame.unionByName, runs.runs())


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``text`` freed of lines that a document of smaller ``doc_id`` holds.

    Lines shorter than ``min_chars`` and repeats within one document stay.  Adds
    ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of these
    names; ``n_chars`` follows the text where it exists.  All rows stay: a null or
    empty text becomes one empty line, and a text that loses every line is empty.
    Rows with a null ``doc_id`` own no line and lose those that others own.
    """
    places = stored(line_places(docs, min_chars), "line-places")
    owners = stored(line_owners(places, batches), "line-owners")
    lost = (places.join(owners, HASH).where(~F.col("doc_id").eqNullSafe(F.col("owner")))
            .groupBy(id_key().alias("_doc"), F.col("text_key").alias("_text"))
            .agg(F.collect_set("place").alias("_lost")))

    def without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, lost):
            lines = (text or "").split("\n")
            gone = set() if places is None else set(places)
            kept = "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text or ""
            rows.append((kept, len(lines), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # A caller may filter by the new text; Spark would then clean every text twice, unless told not to repeat this.
    clean = F.pandas_udf(without, "text string, n_lines long, n_dropped long").asNondeterministic()
    keyed = docs.withColumns({"_doc": id_key(), "_text": text_key()})
    cleaned = keyed.join(lost, ["_doc", "_text"], "left").withColumn("_new", clean("text", "_lost"))
    new = {"text": F.col("_new.text"), "n_lines": F.col("_new.n_lines"), "n_dropped": F.col("_new.n_dropped")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("_new.text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumns(new).drop("_doc", "_text", "_lost", "_new")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document: line counts and a digest of the text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("text", 256).alias("kept_sha256"))
