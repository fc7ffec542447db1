"""Degree queries on the follow graph: counts, rankings, distribution, adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.operators import degree
from plexus.plans import inputs
from plexus.plans.structure import FOLLOW_EDGES_CTE

# Per-vertex in, out and total degree in DuckDB, used by several queries below.
DEGREES_CTE = f"""{FOLLOW_EDGES_CTE},
d AS (
  SELECT id, CAST(SUM(i) AS BIGINT) AS in_degree, CAST(SUM(o) AS BIGINT) AS out_degree,
         CAST(SUM(i) + SUM(o) AS BIGINT) AS degree
  FROM (SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e)
  GROUP BY id
)"""


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming follow rows per account that is followed at least once."""
    return degree.in_degrees(inputs.follow_edges(spark, data_dir))


IN_DEGREES_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT dst AS id, COUNT(*) AS in_degree FROM e GROUP BY dst"""


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing follow rows per account that follows someone."""
    return degree.out_degrees(inputs.follow_edges(spark, data_dir))


OUT_DEGREES_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT src AS id, COUNT(*) AS out_degree FROM e GROUP BY src"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every vertex."""
    return degree.degrees(inputs.follow_edges(spark, data_dir))


VERTEX_DEGREES_SQL = f"WITH {DEGREES_CTE}\nSELECT id, in_degree, out_degree, degree FROM d"


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of every known account, zeros where it has no edge."""
    return degree.account_degrees(inputs.follow_edges(spark, data_dir),
                                  inputs.accounts(spark, data_dir))


ACCOUNT_DEGREES_SQL = f"""WITH {DEGREES_CTE}
SELECT a.user_id, a.state, COALESCE(d.in_degree, 0) AS in_degree,
       COALESCE(d.out_degree, 0) AS out_degree, COALESCE(d.degree, 0) AS degree
FROM accounts a LEFT JOIN d ON d.id = a.user_id"""


def average_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total degree 2E/N."""
    return degree.average_degree(inputs.follow_edges(spark, data_dir))


AVERAGE_DEGREE_SQL = f"WITH {DEGREES_CTE}\nSELECT AVG(CAST(degree AS DOUBLE)) AS average_degree FROM d"


def density_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density 2E / (N(N-1))."""
    return degree.density_undirected(inputs.follow_edges(spark, data_dir))


# N and E of the follow graph as doubles, for the density formulas.
SIZE_CTE = f"""{FOLLOW_EDGES_CTE},
s AS (
  SELECT CAST((SELECT COUNT(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS DOUBLE) AS n,
         CAST((SELECT COUNT(*) FROM e) AS DOUBLE) AS m
)"""

DENSITY_UNDIRECTED_SQL = f"""WITH {SIZE_CTE}
SELECT CASE WHEN n > 1 THEN 2.0 * m / (n * (n - 1.0)) ELSE 0.0 END AS density FROM s"""


def density_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density E / (N(N-1))."""
    return degree.density_directed(inputs.follow_edges(spark, data_dir))


DENSITY_DIRECTED_SQL = f"""WITH {SIZE_CTE}
SELECT CASE WHEN n > 1 THEN m / (n * (n - 1.0)) ELSE 0.0 END AS density FROM s"""


def isolated_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known accounts with and without any follow edge."""
    return degree.isolated_account_counts(inputs.follow_edges(spark, data_dir),
                                          inputs.accounts(spark, data_dir))


ISOLATED_ACCOUNT_COUNTS_SQL = f"""WITH {FOLLOW_EDGES_CTE},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
c AS (SELECT COUNT(*) AS num_nodes,
             COUNT(*) FILTER (WHERE user_id NOT IN (SELECT id FROM v)) AS isolated
      FROM accounts)
SELECT num_nodes, isolated, num_nodes - isolated AS connected FROM c"""


def isolated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known accounts with no follow edge in either direction."""
    return degree.isolated_accounts(inputs.follow_edges(spark, data_dir),
                                    inputs.accounts(spark, data_dir))


ISOLATED_ACCOUNTS_SQL = f"""WITH {FOLLOW_EDGES_CTE},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT user_id, handle, state FROM accounts WHERE user_id NOT IN (SELECT id FROM v)"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per total degree and their share of all vertices."""
    return degree.degree_distribution(inputs.follow_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""WITH {DEGREES_CTE}
SELECT degree, COUNT(*) AS node_count,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM d) AS frequency
FROM d GROUP BY degree"""


def degree_distribution_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 smallest degree values of the distribution."""
    return degree.degree_distribution_head(inputs.follow_edges(spark, data_dir), 15)


DEGREE_DISTRIBUTION_HEAD_SQL = f"""SELECT * FROM ({DEGREE_DISTRIBUTION_SQL}) x
ORDER BY degree LIMIT 15"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbour list of every account that follows someone."""
    return degree.adjacency_lists(inputs.follow_edges(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT src AS id, list_sort(list(dst)) AS neighbors FROM e GROUP BY src"""


def adjacency_matrix_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge counts among the ten smallest vertex ids, long form."""
    return degree.adjacency_matrix_head(inputs.follow_edges(spark, data_dir), 10)


ADJACENCY_MATRIX_HEAD_SQL = f"""WITH {FOLLOW_EDGES_CTE},
f AS (SELECT id FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) ORDER BY id LIMIT 10),
cells AS (SELECT src, dst, COUNT(*) AS edge_count FROM e
          WHERE src IN (SELECT id FROM f) AND dst IN (SELECT id FROM f) GROUP BY src, dst),
srcs AS (SELECT DISTINCT src FROM cells)
SELECT s.src, f.id AS dst, COALESCE(c.edge_count, 0) AS edge_count
FROM srcs s CROSS JOIN f LEFT JOIN cells c ON c.src = s.src AND c.dst = f.id"""


def first_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest vertex ids, numbered."""
    return degree.first_vertices(inputs.follow_edges(spark, data_dir), 10)


FIRST_VERTICES_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT id, CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position
FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) ORDER BY id LIMIT 10"""


def degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex by total degree, highest first, ties by id."""
    return degree.degree_ranking(spark, inputs.follow_edges(spark, data_dir))


DEGREE_RANKING_SQL = f"""WITH {DEGREES_CTE}
SELECT id, degree, ROW_NUMBER() OVER (ORDER BY degree DESC, id) AS position FROM d"""


def top_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-connected accounts."""
    return degree.top_degree(inputs.follow_edges(spark, data_dir), 10)


TOP_DEGREE_SQL = f"""WITH {DEGREES_CTE}
SELECT id, in_degree, out_degree, degree,
       CAST(ROW_NUMBER() OVER (ORDER BY degree DESC, id) AS INTEGER) AS position
FROM d ORDER BY degree DESC, id LIMIT 10"""
