"""Reciprocity, growth, request-log and approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import activity, approximate, reciprocity
from plexus.plans import inputs
from plexus.plans.structure import FOLLOW_EDGES_CTE

# Distinct directed relations without self-loops, marked when returned.
RELATIONS_CTE = f"""{FOLLOW_EDGES_CTE},
r AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
mr AS (SELECT r.src, r.dst, b.src IS NOT NULL AS mutual FROM r
       LEFT JOIN r b ON b.src = r.dst AND b.dst = r.src)"""


def low_reciprocity_accounts(spark: SparkSession, data_dir: str, min_out: int = 50,
                             max_ratio: float = 0.05) -> DataFrame:
    """Accounts that follow many and are rarely followed back."""
    return reciprocity.low_reciprocity(inputs.follow_edges(spark, data_dir), min_out, max_ratio)


LOW_RECIPROCITY_ACCOUNTS_SQL = f"""WITH {RELATIONS_CTE},
ps AS (SELECT src AS id, COUNT(*) AS out_neighbors, COUNT(*) FILTER (WHERE mutual) AS mutual
       FROM mr GROUP BY src)
SELECT id, out_neighbors, mutual, CAST(mutual AS DOUBLE) / out_neighbors AS ratio FROM ps
WHERE out_neighbors >= 50 AND CAST(mutual AS DOUBLE) / out_neighbors <= 0.05"""


def reciprocity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct follow relations that are returned."""
    return reciprocity.reciprocity_rate(inputs.follow_edges(spark, data_dir))


RECIPROCITY_RATE_SQL = f"""WITH {RELATIONS_CTE}
SELECT COUNT(*) AS pairs, COUNT(*) FILTER (WHERE mutual) AS reciprocated_pairs,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE mutual) AS DOUBLE) / COUNT(*)
       END AS reciprocity
FROM mr"""


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of accounts that follow each other, with when both directions held."""
    follows = inputs.follows(spark, data_dir)
    timed = (follows.where(F.col("source").isNotNull() & F.col("target").isNotNull())
             .select(F.col("source").alias("src"), F.col("target").alias("dst"), "created_at"))
    return reciprocity.mutual_pairs(timed)


MUTUAL_FOLLOW_PAIRS_SQL = """WITH f AS (
  SELECT source AS src, target AS dst, MIN(created_at) AS t FROM follows
  WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target GROUP BY source, target)
SELECT a.src AS account_a, a.dst AS account_b,
       CASE WHEN a.t IS NULL OR b.t IS NULL THEN NULL ELSE GREATEST(a.t, b.t) END
         AS first_mutual_at
FROM f a JOIN f b ON b.src = a.dst AND b.dst = a.src WHERE a.src < a.dst"""


def status_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged requests per HTTP status class."""
    return activity.status_class_rates(inputs.access_log(spark, data_dir))


STATUS_CLASS_RATES_SQL = """SELECT COUNT(*) AS requests,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE status BETWEEN 200 AND 299) AS DOUBLE)
       / COUNT(*) END AS rate_2xx,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499) AS DOUBLE)
       / COUNT(*) END AS rate_4xx,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS DOUBLE)
       / COUNT(*) END AS rate_5xx
FROM access_log WHERE status IS NOT NULL"""


def daily_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New edges and newly seen vertices per UTC day, with running totals."""
    follows = inputs.follows(spark, data_dir)
    timed = (follows.where(F.col("source").isNotNull() & F.col("target").isNotNull()
                           & F.col("created_at").isNotNull())
             .select(F.col("source").alias("src"), F.col("target").alias("dst"), "created_at"))
    return activity.daily_growth(timed)


DAILY_GRAPH_GROWTH_SQL = """WITH e AS (
  SELECT source AS src, target AS dst, CAST(timezone('UTC', created_at) AS DATE) AS day
  FROM follows WHERE source IS NOT NULL AND target IS NOT NULL AND created_at IS NOT NULL),
pd AS (SELECT day, COUNT(*) AS new_edges FROM e GROUP BY day),
fd AS (SELECT day, COUNT(*) AS new_vertices FROM (
         SELECT id, MIN(day) AS day FROM (SELECT src AS id, day FROM e UNION ALL
                                          SELECT dst, day FROM e) GROUP BY id) GROUP BY day)
SELECT pd.day, pd.new_edges, COALESCE(fd.new_vertices, 0) AS new_vertices,
       CAST(SUM(pd.new_edges) OVER (ORDER BY pd.day) AS BIGINT) AS cumulative_edges,
       CAST(SUM(COALESCE(fd.new_vertices, 0)) OVER (ORDER BY pd.day) AS BIGINT)
         AS cumulative_vertices
FROM pd LEFT JOIN fd USING (day)"""


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of vertices."""
    return approximate.vertex_count_estimate(inputs.follow_edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles 0.5, 0.9, 0.99 and 0.999 of total degree."""
    return approximate.degree_quantiles(inputs.follow_edges(spark, data_dir))


def approx_top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts receiving a large share of all follows."""
    return approximate.top_followed(inputs.follow_edges(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle count estimated from a hashed half of the oriented paths."""
    return approximate.triangle_estimate(inputs.follow_edges(spark, data_dir))


def approx_average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clustering estimated from half of the vertices and sampled wedges."""
    return approximate.clustering_estimate(inputs.follow_edges(spark, data_dir))


def weekly_degree_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every account per calendar week (UTC) of follow time."""
    follows = inputs.follows(spark, data_dir)
    timed = (follows.where(F.col("source").isNotNull() & F.col("target").isNotNull()
                           & F.col("created_at").isNotNull())
             .select(F.col("source").alias("src"), F.col("target").alias("dst"), "created_at"))
    return activity.weekly_degrees(timed)


WEEKLY_DEGREE_WINDOWS_SQL = """WITH e AS (
  SELECT source AS src, target AS dst,
         CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week
  FROM follows WHERE source IS NOT NULL AND target IS NOT NULL AND created_at IS NOT NULL)
SELECT id, week, CAST(SUM(i) AS BIGINT) AS in_degree, CAST(SUM(o) AS BIGINT) AS out_degree,
       CAST(SUM(i) + SUM(o) AS BIGINT) AS degree
FROM (SELECT src AS id, week, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, week, 1, 0 FROM e)
GROUP BY id, week"""
