"""End-to-end jobs: read, compute a report and its side tables, publish.

Each job parses or loads its edges once, stores them, and derives every
figure from the stored copy.  No error is swallowed: a failing step fails
the job, and nothing is reported from a partial run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.operators import degree
from plexus.operators.components import component_count
from plexus.operators.pagerank import pagerank
from plexus.operators.ranking import top_k
from plexus.operators.triangles import average_clustering
from plexus.plans import inputs
from plexus.plans.centrality import (SAMPLE_SIZE, SEED, pagerank_sql, sampled_edge_pagerank,
                                     sampled_subgraph_cte, sampled_vertex_pagerank)
from plexus.plans.clustering import AVERAGE_CLUSTERING_SQL
from plexus.plans.connectivity import COMPONENT_COUNT_SQL, components_count_sql, \
    sampled_components
from plexus.plans.degrees import DEGREES_CTE, VERTEX_DEGREES_SQL
from plexus.plans.loading import TEXT_EDGES_CTE
from plexus.plans.parallel import run_together
from plexus.plans.structure import FOLLOW_EDGES_CTE
from plexus.session import output_path
from plexus.sources import edge_dump, sinks, tables
from plexus.streaming import upserts

CHUNK_LINES = 1_000_000


def _top_ranks(ranks: DataFrame, k: int = 10) -> DataFrame:
    return top_k(ranks, [F.round("pagerank", 9).desc(), F.col("id").asc()], k)


def graph_indicators_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the text dump; write top degrees, top PageRanks, the degree distribution and a summary."""
    out = out_dir or output_path(spark, "graph-indicators")
    edges = sinks.write_and_reload(spark, inputs.text_edges(spark, data_dir), f"{out}/edges")
    d = sinks.write_and_reload(spark, degree.degrees(edges), f"{out}/degrees")
    _, _, _, clustering, components = run_together(
        lambda: sinks.write_table(top_k(d, [F.col("degree").desc(), F.col("id").asc()], 10),
                                  f"{out}/top_degree"),
        lambda: sinks.write_table(_top_ranks(pagerank(spark, edges)), f"{out}/top_pagerank"),
        lambda: sinks.write_table(degree.degree_distribution(edges),
                                  f"{out}/degree_distribution"),
        lambda: sinks.write_and_reload(spark, average_clustering(edges),
                                       f"{out}/average_clustering"),
        lambda: sinks.write_and_reload(spark, component_count(spark, edges),
                                       f"{out}/component_count"))
    stats = d.agg(F.count("*").cast("bigint").alias("num_nodes"),
                  F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"),
                  F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_degree"))
    n = F.col("num_nodes").cast("double")
    summary = (stats.join(clustering).join(components)
               .select("num_nodes", "num_edges",
                       F.when(F.col("num_nodes") > 1, 2.0 * F.col("num_edges") / (n * (n - 1.0)))
                       .otherwise(0.0).alias("density"),
                       "average_clustering", "num_components", "max_degree"))
    return sinks.write_and_reload(spark, summary, f"{out}/summary")


def sql_graph_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         experiment: str = "sql_graph_report",
                         dataset: str | None = None) -> DataFrame:
    """Typed edges; write the degree ranking, 10 x 10 matrix and report; publish the report."""
    out = out_dir or output_path(spark, "sql-graph-report")
    loaded = tables.load_edge_table(spark, inputs.table_path(data_dir, "follows"))
    edges = sinks.write_and_reload(spark, loaded.edges, f"{out}/edges")
    run_together(
        lambda: sinks.write_table(degree.degree_ranking(spark, edges), f"{out}/degree_ranking"),
        lambda: sinks.write_table(degree.adjacency_matrix_head(edges, 10),
                                  f"{out}/adjacency_matrix"))
    d = degree.degrees(edges)
    stats = d.agg(F.count("*").cast("bigint").alias("num_nodes"),
                  F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"),
                  F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_degree"))
    isolated = degree.isolated_account_counts(edges, inputs.accounts(spark, data_dir))
    n = F.col("num_nodes").cast("double")
    e = F.col("num_edges").cast("double")
    report = (stats.join(isolated.withColumnRenamed("num_nodes", "num_accounts"))
              .select("num_nodes", "num_edges",
                      F.when(F.col("num_nodes") > 0, 2.0 * e / n).alias("average_degree"),
                      "max_degree",
                      F.when(F.col("num_nodes") > 1, e / (n * (n - 1.0))).otherwise(0.0)
                      .alias("density_directed"),
                      "num_accounts", "isolated", "connected"))
    report = sinks.write_and_reload(spark, report, f"{out}/report")
    label = dataset or os.path.basename(data_dir.rstrip("/")) or "data"
    metrics = [c for c in report.columns]
    sinks.publish_metrics(spark, sinks.metrics_long_form(report, metrics, experiment, label),
                          f"{out}/published")
    return report


def sampled_graph_metrics_job(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                              seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Full degrees and density, then PageRank and components on a seeded vertex sample."""
    out = out_dir or output_path(spark, "sampled-graph-metrics")
    edges = sinks.write_and_reload(spark, inputs.text_edges(spark, data_dir), f"{out}/edges")
    d = sinks.write_and_reload(spark, degree.degrees(edges), f"{out}/degrees")
    _, _, ranks, comps = run_together(
        lambda: sinks.write_table(top_k(d, [F.col("degree").desc(), F.col("id").asc()], 10),
                                  f"{out}/top_degree"),
        lambda: sinks.write_table(degree.degree_distribution_head(edges, 15),
                                  f"{out}/degree_distribution_head"),
        lambda: sampled_vertex_pagerank(spark, edges, n, seed),
        lambda: sinks.write_and_reload(spark, sampled_components(spark, edges, n, seed),
                                       f"{out}/sampled_components"))
    sinks.write_table(_top_ranks(ranks), f"{out}/top_sampled_pagerank")
    stats = d.agg(F.count("*").cast("bigint").alias("num_nodes"),
                  F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"))
    nn = F.col("num_nodes").cast("double")
    summary = (stats.join(comps).join(ranks.agg(F.sum("pagerank").alias("sampled_rank_sum")))
               .select("num_nodes", "num_edges",
                       F.when(F.col("num_nodes") > 1,
                              2.0 * F.col("num_edges") / (nn * (nn - 1.0))).otherwise(0.0)
                       .alias("density"),
                       "sample_size", F.col("num_components").alias("sampled_components"),
                       F.coalesce("sampled_rank_sum", F.lit(0.0)).alias("sampled_rank_sum")))
    return sinks.write_and_reload(spark, summary, f"{out}/summary")


def line_chunks(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Tag each dump line with its chunk number in (file_name, line_no) order.

    A line's position is its file's offset plus its line number; the offsets
    come from a window over the per-file table (one row per file), so no
    window ever spans the lines themselves.  The file count grows with the
    dump, so Spark chooses between broadcasting the offsets and a shuffle
    join from their actual size.
    """
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("_lines"))
    offsets = files.select("file_name", F.coalesce(F.sum("_lines").over(
        Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (lines.join(offsets, "file_name")
            .withColumn("batch_id", F.floor((F.col("_offset") + F.col("line_no") - 1)
                                            / F.lit(chunk_lines)).cast("bigint"))
            .drop("_offset"))


def chunked_degree_job(spark: SparkSession, data_dir: str, chunk_lines: int = CHUNK_LINES,
                       seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Degrees counted chunk by chunk over the text dump and merged into one stored table."""
    out = out_dir or output_path(spark, "chunked-degrees")
    chunked = line_chunks(inputs.edge_lines(spark, data_dir), chunk_lines)
    # Parsed once; the merge and every side table read the stored edges.
    parsed = sinks.write_and_reload(
        spark, edge_dump.load_text_edges(chunked, keep=("batch_id",)).select("src", "dst", "batch_id"), f"{out}/edges")
    store = upserts.VersionedStore(spark, f"{out}/store",
                                   upserts.degree_merge_spec("string", "src", "dst"))
    merged = store.apply(parsed).select("id", "in_degree", "out_degree", "degree")
    edges = parsed.select("src", "dst")
    run_together(
        lambda: sinks.write_table(top_k(merged, [F.col("degree").desc(), F.col("id").asc()], 10),
                                  f"{out}/top_degree"),
        lambda: sinks.write_table(sampled_components(spark, edges, SAMPLE_SIZE, seed),
                                  f"{out}/sampled_components"),
        lambda: sinks.write_table(_top_ranks(sampled_edge_pagerank(spark, edges, SAMPLE_SIZE,
                                                                   SAMPLE_SIZE, seed)),
                                  f"{out}/top_edge_sample_pagerank"))
    return merged


def _text(sql: str) -> str:
    """The same DuckDB query over the parsed text dump instead of the follow table."""
    return sql.replace(FOLLOW_EDGES_CTE, TEXT_EDGES_CTE)


GRAPH_INDICATORS_JOB_SQL = f"""WITH {_text(DEGREES_CTE)},
st AS (SELECT COUNT(*) AS num_nodes, CAST(COALESCE(SUM(out_degree), 0) AS BIGINT) AS num_edges,
              CAST(COALESCE(MAX(degree), 0) AS BIGINT) AS max_degree FROM d)
SELECT num_nodes, num_edges,
  CASE WHEN num_nodes > 1 THEN 2.0 * num_edges / (CAST(num_nodes AS DOUBLE) * (num_nodes - 1.0))
       ELSE 0.0 END AS density,
  (SELECT average_clustering FROM ({_text(AVERAGE_CLUSTERING_SQL)}) x) AS average_clustering,
  (SELECT num_components FROM ({_text(COMPONENT_COUNT_SQL)}) y) AS num_components,
  max_degree
FROM st"""

SQL_GRAPH_REPORT_JOB_SQL = f"""WITH {DEGREES_CTE},
st AS (SELECT COUNT(*) AS num_nodes, CAST(COALESCE(SUM(out_degree), 0) AS BIGINT) AS num_edges,
              CAST(COALESCE(MAX(degree), 0) AS BIGINT) AS max_degree FROM d),
acc AS (SELECT COUNT(*) AS num_accounts,
               COUNT(*) FILTER (WHERE user_id NOT IN (SELECT id FROM d)) AS isolated FROM accounts)
SELECT num_nodes, num_edges,
  CASE WHEN num_nodes > 0 THEN 2.0 * num_edges / CAST(num_nodes AS DOUBLE) END AS average_degree,
  max_degree,
  CASE WHEN num_nodes > 1 THEN num_edges / (CAST(num_nodes AS DOUBLE) * (num_nodes - 1.0))
       ELSE 0.0 END AS density_directed,
  num_accounts, isolated, num_accounts - isolated AS connected
FROM st, acc"""

_TEXT_SAMPLE = sampled_subgraph_cte(TEXT_EDGES_CTE.replace("\ne AS (", "\ne0 AS ("))

SAMPLED_GRAPH_METRICS_JOB_SQL = f"""WITH {_text(DEGREES_CTE)},
st AS (SELECT COUNT(*) AS num_nodes, CAST(COALESCE(SUM(out_degree), 0) AS BIGINT) AS num_edges
       FROM d)
SELECT num_nodes, num_edges,
  CASE WHEN num_nodes > 1 THEN 2.0 * num_edges / (CAST(num_nodes AS DOUBLE) * (num_nodes - 1.0))
       ELSE 0.0 END AS density,
  (SELECT sample_size FROM ({components_count_sql(_TEXT_SAMPLE)}) a) AS sample_size,
  (SELECT num_components FROM ({components_count_sql(_TEXT_SAMPLE)}) b) AS sampled_components,
  (SELECT COALESCE(SUM(pagerank), 0.0) FROM ({pagerank_sql(_TEXT_SAMPLE, "SELECT id FROM smp", 5,
                                                          "1.0 / n", "0.15 / n", False)}) c)
    AS sampled_rank_sum
FROM st"""

CHUNKED_DEGREE_JOB_SQL = _text(VERTEX_DEGREES_SQL)
