"""Whitespace-separated text edge dumps.

A dump arrives either as text files (``read_edge_list``) or as a table of raw
lines ``(file_name, line_no, raw: binary)``.  Each line is handled alone:

* not valid UTF-8 -> rejected (``invalid_utf8``)
* zero bytes -> skipped (``empty``)
* first byte ``#`` -> a comment (``comment``); tested before any stripping,
  so ``" #x y"`` is *not* a comment
* otherwise split on runs of Unicode white space; exactly two tokens give one
  edge ``(src, dst)`` kept as text, anything else is rejected (``token_count``)

All checks are built-in column expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.functions.text import (first_byte_is_hash, is_empty_bytes, line_tokens, utf8_text,
                                   valid_utf8)
from plexus.sources import schemas


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump lines stored as a Parquet table, read with an explicit schema."""
    return spark.read.schema(schemas.EDGE_LINES).parquet(path)


def read_edge_list(spark: SparkSession, path: str, comment: str | None = "#") -> DataFrame:
    """Scan text files (any Hadoop path) into ``(src, dst)`` string edges.

    Lines keep their bytes; lines that start with ``comment`` are left out, and
    ``comment=None`` turns that off.
    """
    lines = (spark.read.text(path)
             .select(F.input_file_name().alias("file_name"),
                     F.col("value").cast("binary").alias("raw")))
    classified = _classify(lines, comment)
    return classified.where(F.col("reason").isNull()).select("src", "dst")


def write_edge_list(edges: DataFrame, path: str) -> str:
    """Write ``(src, dst)`` edges as text files, one edge a line with a tab between its ends."""
    edges.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string"))).write.text(path)
    return path


def _classify(lines: DataFrame, comment: str | None = "#") -> DataFrame:
    """Attach tokens, ``src``/``dst`` and the rejection ``reason`` (null when accepted)."""
    raw = F.col("raw")
    ok_utf8 = valid_utf8(raw)
    # As the output of a generator the tokens are found once for each line.  As a plain
    # column Spark would find them again for the filter and for every column made from them.
    tokens = F.struct(F.when(ok_utf8, line_tokens(utf8_text(raw))).alias("_tokens"))
    reason = F.when(~ok_utf8, F.lit("invalid_utf8"))
    if comment:
        mark = comment.encode()
        reason = (reason.when(is_empty_bytes(raw), F.lit("empty"))
                  .when(F.substring(raw, 1, len(mark)) == F.lit(mark), F.lit("comment")))
    reason = reason.when(F.size("_tokens") != 2, F.lit("token_count"))
    return (lines.select("*", F.inline(F.array(tokens)))
            .withColumn("reason", reason)
            .withColumn("tokens", F.when(F.col("reason") == "token_count",
                                         F.size("_tokens").cast("int")))
            .withColumn("src", F.when(F.col("reason").isNull(), F.get("_tokens", 0)))
            .withColumn("dst", F.when(F.col("reason").isNull(), F.get("_tokens", 1)))
            .drop("_tokens"))


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and lines whose first byte is ``#``; keep everything else untouched."""
    raw = F.col("raw")
    return lines.where(~is_empty_bytes(raw) & ~first_byte_is_hash(raw))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Two-token lines as edges with no comment filter (``# two`` becomes an edge)."""
    return (_classify(lines, comment=None)
            .where(F.col("reason").isNull())
            .select("file_name", "line_no", "src", "dst"))


def load_text_edges(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as ``(file_name, line_no, src, dst)``; comments and bad lines skipped.

    ``keep`` names further columns of ``lines`` to carry along (such as a chunk number).
    """
    return (_classify(lines)
            .where(F.col("reason").isNull())
            .select("file_name", "line_no", "src", "dst", *keep))


def rejected_edge_lines(lines: DataFrame) -> DataFrame:
    """Every line that gives no edge, with the first reason that applies."""
    return (_classify(lines)
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "raw", "reason", "tokens"))


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of one classification: ``(edges, rejected)``.

    Every input line lands in exactly one of them.
    """
    classified = _classify(lines)
    edges = (classified.where(F.col("reason").isNull())
             .select("file_name", "line_no", "src", "dst"))
    rejected = (classified.where(F.col("reason").isNotNull())
                .select("file_name", "line_no", "raw", "reason", "tokens"))
    return edges, rejected
