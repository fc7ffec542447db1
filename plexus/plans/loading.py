"""Loading queries: text dumps, the typed follow table, copies, stored graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.functions.text import TOKEN_PATTERN
from plexus.operators import degree
from plexus.operators.anonymize import renumber
from plexus.plans import inputs
from plexus.plans.structure import FOLLOW_EDGES_CTE
from plexus.session import output_path
from plexus.sources import edge_dump, sinks, tables

# Lines of the text dump classified as DuckDB sees them: the UTF-8 text (null
# when invalid), the first-byte tests and the white-space tokens.
LINES_CTE = f"""lr AS (
  SELECT file_name, line_no, raw, try(decode(raw)) AS txt,
         octet_length(raw) = 0 AS is_empty, hex(raw) LIKE '23%' AS is_hash
  FROM edge_lines
),
lt AS (
  SELECT *, regexp_extract_all(txt, '{TOKEN_PATTERN}') AS toks FROM lr
)"""


# Edges of the text dump as DuckDB parses them, named like the follow edges.
TEXT_EDGES_CTE = f"""{LINES_CTE},
e AS (SELECT toks[1] AS src, toks[2] AS dst FROM lt
      WHERE txt IS NOT NULL AND NOT is_empty AND NOT is_hash AND len(toks) = 2)"""


def load_text_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the text dump into string edges; write the edges and the rejected lines.

    Returns the written edge table ``(file_name, line_no, src, dst)``.
    """
    out = out_dir or output_path(spark, "text-edges")
    edges, rejected = edge_dump.split_edge_lines(inputs.edge_lines(spark, data_dir))
    sinks.write_table(rejected, f"{out}/rejected")
    return sinks.write_and_reload(spark, edges, f"{out}/edges")


LOAD_TEXT_EDGES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_no, toks[1] AS src, toks[2] AS dst FROM lt
WHERE txt IS NOT NULL AND NOT is_empty AND NOT is_hash AND len(toks) = 2"""


def drop_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without empty and ``#`` lines, otherwise untouched."""
    return edge_dump.drop_comment_lines(inputs.edge_lines(spark, data_dir))


DROP_COMMENT_LINES_SQL = """SELECT file_name, line_no, raw FROM edge_lines
WHERE octet_length(raw) > 0 AND hex(raw) NOT LIKE '23%'"""


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-token lines as edges with no comment filter."""
    return edge_dump.parse_edge_lines(inputs.edge_lines(spark, data_dir))


PARSE_EDGE_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_no, toks[1] AS src, toks[2] AS dst FROM lt
WHERE txt IS NOT NULL AND len(toks) = 2"""


def rejected_edge_lines(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every dump line that gives no edge, with its reason; written as a quarantine table."""
    out = out_dir or output_path(spark, "quarantine")
    rejected = edge_dump.rejected_edge_lines(inputs.edge_lines(spark, data_dir))
    return sinks.write_and_reload(spark, rejected, out)


REJECTED_EDGE_LINES_SQL = f"""WITH {LINES_CTE},
r AS (
  SELECT file_name, line_no, raw,
         CASE WHEN txt IS NULL THEN 'invalid_utf8' WHEN is_empty THEN 'empty'
              WHEN is_hash THEN 'comment' WHEN len(toks) <> 2 THEN 'token_count' END AS reason,
         toks
  FROM lt
)
SELECT file_name, line_no, raw, reason,
       CASE WHEN reason = 'token_count' THEN CAST(len(toks) AS INTEGER) END AS tokens
FROM r WHERE reason IS NOT NULL"""


def load_edge_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed follow table as ``(src, dst)`` edges.

    The number of rows dropped for a null end is written to the one-row table ``dropped``.
    """
    loaded = tables.load_edge_table(spark, inputs.table_path(data_dir, "follows"))
    sinks.write_table(loaded.dropped, f"{out_dir or output_path(spark, 'edge-load')}/dropped")
    return loaded.edges


LOAD_EDGE_TABLE_SQL = """SELECT source AS src, target AS dst FROM follows
WHERE source IS NOT NULL AND target IS NOT NULL"""


def dedupe_redelivered_follows(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Follows without exact redelivered copies, written to the table ``follows``.

    The number of copies removed is written to the one-row table ``removed``.
    """
    out = out_dir or output_path(spark, "follows-deduped")
    follows = inputs.follows(spark, data_dir)
    deduped = sinks.write_and_reload(spark, tables.dedupe_exact_rows(follows), f"{out}/follows")
    removed = follows.count() - deduped.count()
    sinks.write_table(spark.createDataFrame([(removed,)], "removed_copies long"), f"{out}/removed")
    return deduped


DEDUPE_REDELIVERED_FOLLOWS_SQL = """SELECT DISTINCT source, target, created_at, ingested_at, via,
  batch_id FROM follows"""


def string_first_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest ids of the text dump in code-point order."""
    return degree.first_vertices(inputs.text_edges(spark, data_dir), 10)


STRING_FIRST_VERTICES_SQL = f"""WITH {LINES_CTE},
e AS (SELECT toks[1] AS src, toks[2] AS dst FROM lt
      WHERE txt IS NOT NULL AND NOT is_empty AND NOT is_hash AND len(toks) = 2),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT id, CAST(ROW_NUMBER() OVER (ORDER BY id COLLATE "C") AS INTEGER) AS position
FROM v ORDER BY id COLLATE "C" LIMIT 10"""


def materialize_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned edge and vertex tables once and register them as views.

    The views ``graph_edges`` and ``graph_vertices`` read the stored files, so
    later SQL over them never re-reads or re-cleans the raw follows.  Returns
    the vertex table ``(id, out_edges, in_edges)``.
    """
    out = out_dir or output_path(spark, "graph")
    edges = sinks.write_and_reload(spark, inputs.follow_edges(spark, data_dir), f"{out}/edges")
    d = degree.degrees(edges).select("id", F.col("out_degree").alias("out_edges"),
                                     F.col("in_degree").alias("in_edges"))
    vertices = sinks.write_and_reload(spark, d, f"{out}/vertices")
    edges.createOrReplaceTempView("graph_edges")
    vertices.createOrReplaceTempView("graph_vertices")
    return vertices


MATERIALIZE_GRAPH_SQL = """WITH e AS (SELECT source AS src, target AS dst FROM follows
  WHERE source IS NOT NULL AND target IS NOT NULL)
SELECT id, CAST(SUM(o) AS BIGINT) AS out_edges, CAST(SUM(i) AS BIGINT) AS in_edges
FROM (SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e)
GROUP BY id"""



def anonymized_edge_dump(spark: SparkSession, data_dir: str, secret: str = "graph", out_dir: str | None = None) -> DataFrame:
    """The follow graph as a text dump for publication, with numbers in place of account ids.

    The dump holds nothing but one pair of numbers for each follow.  Returns its edges as
    a reader of the dump gets them.  Choose a secret of your own for real data.
    """
    out = out_dir or output_path(spark, "anonymized-dump")
    dump = edge_dump.write_edge_list(renumber(spark, inputs.follow_edges(spark, data_dir), secret), f"{out}/edges")
    return edge_dump.read_edge_list(spark, dump).select(F.col("src").cast("long"), F.col("dst").cast("long"))


ANONYMIZED_EDGE_DUMP_SQL = f"""WITH {FOLLOW_EDGES_CTE},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
numbers AS (SELECT id, ROW_NUMBER() OVER (ORDER BY sha256('graph:' || CAST(id AS VARCHAR))) - 1 AS number FROM v)
SELECT a.number AS src, b.number AS dst FROM e JOIN numbers a ON a.id = e.src JOIN numbers b ON b.id = e.dst"""
