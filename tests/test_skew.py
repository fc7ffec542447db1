"""Joins with one dominant key: same rows as a plain join, spread over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plexus.operators import  skew


@pytest.fixture()
def split_small_keys(monkeypatch):
    """Treats keys as heavy at the few rows a test has."""
    monkeypatch.setattr(skew, "LIGHT_ROWS", 5)


def hub_graph(spark):
    """Vertex 0 is linked with 1..60; 61, 62 and 63 form a chain."""
    star = spark.range(1, 61).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    return star.unionByName(spark.range(61, 63).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))).coalesce(1)


def test_dominant_key_is_dealt_over_tasks(spark, split_small_keys):
    rows = spark.range(1000).select(F.when(F.col("id") < 800, 7).when(F.col("id") < 990, F.col("id")).alias("k"), "id")
    keyed = rows.where("k is not null").select("k").distinct().withColumn("v", F.col("k") * 2)
    heavy = skew.heavy_keys(rows, "k")
    assert heavy == [7]
    for how in ("inner", "left"):
        joined = skew.join_spread(rows, keyed.hint("merge"), "k", heavy, how)
        plain = rows.join(keyed, "k", how)
        assert joined.columns == plain.columns
        assert sorted(joined.collect(), key=str) == sorted(plain.collect(), key=str)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = (skew.join_spread(rows, keyed.hint("merge"), "k", heavy).where("k = 7")
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 800


def test_no_heavy_key_in_even_or_empty_rows(spark, split_small_keys):
    assert skew.heavy_keys(spark.range(100), "id") == []
    assert skew.heavy_keys(spark.range(0), "id") == []


def test_rows_of_a_light_key_do_not_grow_with_the_table(spark, monkeypatch):
    """One key in a tenth of the rows is less than two fair shares of few tasks, and still too much for one."""
    monkeypatch.setattr(skew, "LIGHT_ROWS", 5)
    monkeypatch.setattr(skew, "MOST_ROWS", 50)
    rows = spark.range(1000).select(F.when(F.col("id") < 100, -1).otherwise(F.col("id")).alias("k"))
    assert skew.heavy_keys(rows, "k") == [-1]


def test_dealt_rows_stay_in_place(spark, split_small_keys):
    rows = spark.range(1000).select(F.when(F.col("id") < 800, 7).otherwise(F.col("id")).alias("k"), "id")
    keyed = rows.select("k").distinct().withColumn("v", F.col("k") * 2)
    dealt = skew.DealtRows(rows, "k", skew.heavy_keys(rows, "k"))
    stored = spark.createDataFrame(keyed.collect(), keyed.schema)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = dealt.join(stored)
        plan = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        tasks = [r["count"] for r in joined.where("k = 7").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(joined.collect()) == sorted(rows.join(keyed, "k").collect())
    # The table is read where it lies; it has no shuffle before the join.
    assert "ShuffledHashJoin" in plan and "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert len(tasks) > 1 and max(tasks) < 800
    dealt.release()
