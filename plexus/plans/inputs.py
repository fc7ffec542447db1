"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.sources import edge_dump, tables


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_follows(spark, table_path(data_dir, "follows"))


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` bigint edges: follows rows with both ends present."""
    return tables.follow_edges(follows(spark, data_dir))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_accounts(spark, table_path(data_dir, "accounts"))


def groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_groups(spark, table_path(data_dir, "groups"))


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_access_log(spark, table_path(data_dir, "access_log"))


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_dump.read_edge_lines(spark, table_path(data_dir, "edge_lines"))


def text_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` string edges parsed from the text dump."""
    return edge_dump.load_text_edges(edge_lines(spark, data_dir)).select("src", "dst")
