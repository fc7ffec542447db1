"""Triangle and clustering queries on the undirected simple follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.operators import triangles
from plexus.plans import inputs
from plexus.plans.structure import FOLLOW_EDGES_CTE

# The simple graph (no loops, one row per unordered pair) and its triangles.
SIMPLE_CTE = f"""{FOLLOW_EDGES_CTE},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
s AS (SELECT DISTINCT LEAST(src, dst) AS lo, GREATEST(src, dst) AS hi FROM e WHERE src <> dst),
k AS (SELECT id, COUNT(*) AS k FROM (SELECT lo AS id FROM s UNION ALL SELECT hi FROM s)
      GROUP BY id),
tri AS (SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM s x JOIN s y ON y.lo = x.hi
        JOIN s z ON z.lo = x.lo AND z.hi = y.hi)"""


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and local clustering coefficient of every vertex."""
    return triangles.local_clustering(inputs.follow_edges(spark, data_dir))


LOCAL_CLUSTERING_SQL = f"""WITH {SIMPLE_CTE},
t AS (SELECT id, COUNT(*) AS t FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri
      UNION ALL SELECT c FROM tri) GROUP BY id)
SELECT v.id, CAST(COALESCE(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN COALESCE(k.k, 0) >= 2
            THEN 2.0 * COALESCE(t.t, 0) / (CAST(k.k AS DOUBLE) * (k.k - 1.0)) ELSE 0.0 END
         AS clustering
FROM v LEFT JOIN k ON k.id = v.id LEFT JOIN t ON t.id = v.id"""


def average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean local clustering over all vertices."""
    return triangles.average_clustering(inputs.follow_edges(spark, data_dir))


AVERAGE_CLUSTERING_SQL = f"""SELECT AVG(clustering) AS average_clustering
FROM ({LOCAL_CLUSTERING_SQL}) x"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total triangles of the simple graph."""
    return triangles.triangle_count(inputs.follow_edges(spark, data_dir))


TRIANGLE_COUNT_SQL = f"WITH {SIMPLE_CTE}\nSELECT COUNT(*) AS triangles FROM tri"
