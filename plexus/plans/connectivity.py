"""Component queries on the follow graph (direction ignored)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import components, sampling
from plexus.operators.iterate import StateWriter
from plexus.operators.structure import induced_subgraph
from plexus.plans import inputs
from plexus.plans.centrality import SAMPLE_SIZE, SAMPLED_SUBGRAPH_CTE, SEED
from plexus.plans.structure import FOLLOW_EDGES_CTE


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak component of every vertex, labelled by its smallest id."""
    return components.connected_components(spark, inputs.follow_edges(spark, data_dir))


def components_sql(edges_cte: str, vertices_sql: str) -> str:
    """Smallest reachable id per vertex by a keyed recursive CTE (a test of the Spark loop)."""
    return f"""WITH RECURSIVE {edges_cte},
v AS ({vertices_sql}),
nb AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst
       UNION SELECT dst AS a, src AS b FROM e WHERE src <> dst),
lab(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT nb.b AS id, MIN(lab.comp) AS comp
  FROM lab JOIN nb ON nb.a = lab.id
  LEFT JOIN recurring.lab AS cur ON cur.id = nb.b
  GROUP BY nb.b, cur.comp
  HAVING MIN(lab.comp) < cur.comp
)
SELECT id, comp AS component FROM lab"""


CONNECTED_COMPONENTS_SQL = components_sql(
    FOLLOW_EDGES_CTE, "SELECT src AS id FROM e UNION SELECT dst FROM e")


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of weakly connected components."""
    return components.component_count(spark, inputs.follow_edges(spark, data_dir))


COMPONENT_COUNT_SQL = f"""SELECT COUNT(DISTINCT component) AS num_components
FROM ({CONNECTED_COMPONENTS_SQL}) x"""


def sampled_components(spark: SparkSession, edges: DataFrame, n: int, seed: int) -> DataFrame:
    """``(sample_size, num_components)`` of the subgraph induced by a seeded vertex sample."""
    sample_writer = StateWriter(spark, "sample")
    sample = sample_writer.pin(sampling.sample_vertices(edges, n, seed))
    kept = sample_writer.pin(induced_subgraph(edges, sample))
    comps = components.connected_components(spark, kept, vertex_ids=sample)
    return comps.agg(F.count("*").cast("bigint").alias("sample_size"),
                     F.count_distinct("component").cast("bigint").alias("num_components"))


def sampled_component_count(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                            seed: int = SEED) -> DataFrame:
    """Components of a seeded vertex sample's induced subgraph, singletons included."""
    return sampled_components(spark, inputs.follow_edges(spark, data_dir), n, seed)


def components_count_sql(sampled_cte: str) -> str:
    return f"""SELECT COUNT(*) AS sample_size, COUNT(DISTINCT component) AS num_components
FROM ({components_sql(sampled_cte, "SELECT id FROM smp")}) x"""


SAMPLED_COMPONENT_COUNT_SQL = components_count_sql(SAMPLED_SUBGRAPH_CTE)


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edge rows of every component."""
    return components.component_sizes(spark, inputs.follow_edges(spark, data_dir))


COMPONENT_SIZES_SQL = f"""WITH c AS ({CONNECTED_COMPONENTS_SQL}),
e AS (SELECT source AS src, target AS dst FROM follows
      WHERE source IS NOT NULL AND target IS NOT NULL),
nodes AS (SELECT component, COUNT(*) AS num_nodes FROM c GROUP BY component),
edges AS (SELECT c.component, COUNT(*) AS num_edges FROM e JOIN c ON c.id = e.src
          GROUP BY c.component)
SELECT nodes.component, nodes.num_nodes, COALESCE(edges.num_edges, 0) AS num_edges
FROM nodes LEFT JOIN edges USING (component)"""
