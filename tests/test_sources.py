"""Readers and sinks: exact round trips through text, CSV and Parquet files."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from plexus.sources import edge_dump, sinks, tables


def test_text_edge_list_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump.txt")
    # Made-up dump: comments, padding, a tab-separated line, a self-loop and one bad line.
    with open(path, "wb") as f:
        f.write(b"# header\n1\t2\n  2   3  \n007 7\n5 5\n4\n# two\n")
    got = sorted(tuple(r) for r in edge_dump.read_edge_list(spark, path).collect())
    assert got == [("007", "7"), ("1", "2"), ("2", "3"), ("5", "5")]
    loose = sorted(tuple(r) for r in edge_dump.read_edge_list(spark, path, comment=None).collect())
    assert ("#", "two") in loose and ("#", "header") in loose and len(loose) == 6


def test_tokens_of_a_line_are_found_once(spark, capsys):
    lines = spark.range(3).select(F.lit("dump").alias("file_name"), F.col("id").alias("line_no"),
                                  F.concat("id", F.lit("\t7")).cast("binary").alias("raw"))
    edges = edge_dump.load_text_edges(lines)
    assert sorted((r.src, r.dst) for r in edges.collect()) == [("0", "7"), ("1", "7"), ("2", "7")]
    edges.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_csv_edges_keep_text_or_cast(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edges.csv")
    with open(path, "w") as f:
        f.write("source;target;weight\n007;7;1\n3;;2\n10;9;1\n")
    text = sorted(tuple(r) for r in tables.read_edge_csv(spark, path, sep=";").collect())
    assert text == [("007", "7"), ("10", "9")]
    typed = tables.read_edge_csv(spark, path, sep=";", id_type=T.LongType())
    assert sorted(tuple(r) for r in typed.collect()) == [(7, 7), (10, 9)]


def test_parquet_edges_prune_to_two_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edges.parquet")
    spark.createDataFrame([(1, 2, "x"), (None, 3, "y"), (2, 1, "z")],
                          "a bigint, b bigint, note string").write.parquet(path)
    df = tables.read_edge_parquet(spark, path, "a", "b")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2), (2, 1)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "note" not in plan


def test_write_table_partitions(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x bigint, k string")
    path = sinks.write_table(df, os.path.join(scratch_dir, "t"), partition_by=["k"])
    assert sorted(os.listdir(path))[-2:] == ["k=a", "k=b"]
    assert spark.read.parquet(path).where(F.col("k") == "b").first()["x"] == 2


def test_published_labels_stay_text(spark, scratch_dir):
    from plexus.sources.sinks import metrics_long_form, publish_metrics
    summary = spark.createDataFrame([(1.0,)], "density double")
    for label in ("007", "2026-01-01"):
        got = publish_metrics(spark, metrics_long_form(summary, ["density"], label, label), scratch_dir + "/m")
    assert sorted((r.experiment, r.dataset) for r in got.collect()) == [("007", "007"), ("2026-01-01", "2026-01-01")]


def test_comment_character(spark, scratch_dir):
    from plexus.sources.edge_dump import read_edge_list
    spark.createDataFrame([("% x",), ("# y",), ("a b",)], "value string").write.text(scratch_dir + "/t")
    for comment, sources in (("%", ["#", "a"]), ("#", ["%", "a"]), (None, ["#", "%", "a"])):
        assert sorted(r.src for r in read_edge_list(spark, scratch_dir + "/t", comment).collect()) == sources


def test_loading_reports_what_it_left_out(spark, odd_dir, scratch_dir):
    from plexus.plans import inputs, loading
    follows = inputs.follows(spark, odd_dir)
    edges = loading.load_edge_table(spark, odd_dir, scratch_dir)
    assert spark.read.parquet(scratch_dir + "/dropped").first()[0] == follows.count() - edges.count() > 0
    kept = loading.dedupe_redelivered_follows(spark, odd_dir, scratch_dir)
    assert spark.read.parquet(scratch_dir + "/removed").first()[0] == follows.count() - kept.count() > 0
