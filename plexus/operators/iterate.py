"""Cutting the lineage of iterative algorithms.

Each round's state is written as Parquet under the session's checkpoint
folder and read back.  That keeps plans short, resets Spark's size estimates
to the real file sizes (so joins against the state are planned from facts),
and lets a job lost mid-loop resume from stored state rather than recompute
every earlier round.  A round's folder is removed once the next round is
stored; only folders this object created are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.session import scratch_path


class StateWriter:
    """Stores successive states of one loop.

    ``store`` replaces the current state (its old folder is removed after the
    new one is written); ``pin`` stores a table that stays until ``release``.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self._pinned: list[str] = []
        self._current: str | None = None

    def _write(self, df: DataFrame) -> str:
        path = scratch_path(self.spark, self.label)
        df.write.parquet(path)
        return path

    def pin(self, df: DataFrame) -> DataFrame:
        path = self._write(df)
        self._pinned.append(path)
        return self.spark.read.parquet(path)

    def store(self, df: DataFrame) -> DataFrame:
        path = self._write(df)
        if self._current is not None:
            remove_path(self.spark, self._current)
        self._current = path
        return self.spark.read.parquet(path)

    def release(self) -> None:
        """Remove pinned tables; the current state stays readable."""
        for path in self._pinned:
            remove_path(self.spark, path)
        self._pinned = []


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
