"""Queries on the shape of the follow graph: endpoints, vertices, size, subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import structure
from plexus.plans import inputs

# Edges of the follow graph as DuckDB sees them; shared by the SQL below.
FOLLOW_EDGES_CTE = """e AS (
  SELECT source AS src, target AS dst FROM follows
  WHERE source IS NOT NULL AND target IS NOT NULL
)"""


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ends of every follow edge, one row per occurrence (2E rows)."""
    return structure.endpoints(inputs.follow_edges(spark, data_dir))


EDGE_ENDPOINTS_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e"""


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account id at either end of a follow edge."""
    return structure.vertices(inputs.follow_edges(spark, data_dir))


VERTEX_SET_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT src AS id FROM e UNION SELECT dst AS id FROM e"""


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follow graph made undirected: each edge in both directions, repeats kept."""
    return structure.symmetrize(inputs.follow_edges(spark, data_dir))


SYMMETRIZE_EDGES_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT src, dst FROM e UNION ALL SELECT dst AS src, src AS dst FROM e"""


def active_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("state") == "active").select(F.col("user_id").alias("id"))


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows between active accounts only."""
    return structure.induced_subgraph(inputs.follow_edges(spark, data_dir),
                                      active_accounts(inputs.accounts(spark, data_dir)))


INDUCED_SUBGRAPH_SQL = f"""WITH {FOLLOW_EDGES_CTE},
a AS (SELECT user_id FROM accounts WHERE state = 'active')
SELECT src, dst FROM e
WHERE src IN (SELECT user_id FROM a) AND dst IN (SELECT user_id FROM a)"""


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the follow graph."""
    return structure.graph_size(inputs.follow_edges(spark, data_dir))


GRAPH_SIZE_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT (SELECT COUNT(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS num_nodes,
       (SELECT COUNT(*) FROM e) AS num_edges"""


def endpoint_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers, distinct followed accounts, and their sum."""
    return structure.endpoint_cardinality(inputs.follow_edges(spark, data_dir))


ENDPOINT_CARDINALITY_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT COUNT(DISTINCT src) AS num_sources, COUNT(DISTINCT dst) AS num_targets,
       COUNT(DISTINCT src) + COUNT(DISTINCT dst) AS total
FROM e"""
