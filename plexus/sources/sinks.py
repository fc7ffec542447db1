"""Writing results.

``write_table`` is the one place results leave Spark.  ``publish_metrics``
stores a run's global figures in long form under ``experiment`` and
``dataset`` partitions; writing the same pair again replaces only that run
(dynamic partition overwrite), so runs of different sizes sit side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> str:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over the written files."""
    write_table(df, path)
    return spark.read.parquet(path)


def metrics_long_form(summary: DataFrame, metrics: Sequence[str], experiment: str,
                      dataset: str) -> DataFrame:
    """Unpivot a one-row summary into ``(experiment, dataset, metric, value)`` rows."""
    long = summary.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics])).alias("kv"))
    return long.select(F.lit(experiment).alias("experiment"), F.lit(dataset).alias("dataset"),
                       F.col("kv.metric").alias("metric"), F.col("kv.value").alias("value"))


def publish_metrics(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write long-form metric rows under ``root/experiment=.../dataset=...``.

    Only the partitions present in ``rows`` are replaced.
    """
    (rows.select("metric", "value", "experiment", "dataset")
     .coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("experiment", "dataset").parquet(root))
    # With a schema, labels such as "007" or "2026-01-01" stay the text they are.
    return (spark.read.schema("metric string, value double, experiment string, dataset string")
            .parquet(root).select("experiment", "dataset", "metric", "value"))
