"""Quality rules: exact text measures, and a calibrated classifier on hashed n-grams.

The measures (words, symbols, repeated lines and passages) reject texts that are
short or repeat themselves.  What is left is judged by a logistic regression on
hashed word and character n-grams, fitted on labelled rows.  A second, one-column
regression on rows that the first has not seen turns its margins into
probabilities, so that a fixed threshold keeps its meaning when the model changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import read_documents, stored
from plexus.llm.features import feature_column, hash_sample, labelled_sample, ngram_features
from plexus.llm.words import covered, inside, mix, sequence_hashes, split_words, text_blocks

WIDTH = 512
NGRAMS = {"word_sizes": (1, 2), "char_sizes": (2, 3)}
#: Labelled texts of each class that the classifier learns from, about.
SAMPLE_PER_CLASS = 1500
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.5
REPEAT_WINDOW = 8

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Weights for the n-gram features, then slope and offset of the calibration."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def measure(texts: list[bytes]) -> pd.DataFrame:
    """The measures of each text; lines count as repeated when equal to an earlier one."""
    words = split_words(texts)
    first_bytes = (words.data & 0xC0) != 0x80
    windows = inside(words, REPEAT_WINDOW)
    keys = mix(sequence_hashes(words.hash, REPEAT_WINDOW)[windows]
               + words.text[windows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(keys) else same
    marked = covered(windows[order[repeated]] if len(keys) else windows, REPEAT_WINDOW, len(words.hash))
    marked_before = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
    dup_lines = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    return pd.DataFrame({"n_words": words.counts,
                         "word_chars": words.bytes_in(first_bytes & ~words.space),
                         "n_symbols": words.bytes_in(IS_SYMBOL[words.data]),
                         "n_dup_lines": dup_lines,
                         "n_repeat_words": np.diff(marked_before[words.first])})


def fit_quality(labelled: DataFrame, label: str = "quality",
                per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Fit on two thirds of a bounded sample of rows ``(text, label)``, calibrate on the rest.

    Without rows of both classes there is nothing to learn and the result is None.
    """
    rows = labelled_sample(labelled, label, per_class)
    sample = stored(rows.select(
        F.col(label).cast("double").alias("label"), F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3)).alias("part"),
        feature_column(F.col("text"), WIDTH, **NGRAMS).alias("f")), "quality-sample")
    sample = sample.withColumn("features", array_to_vector("f"))
    learn, rest = sample.where("part > 0"), sample.where("part = 0")
    if any(part.select("label").distinct().count() < 2 for part in (learn, rest)):
        return None
    model = LogisticRegression(regParam=1e-3, maxIter=40, standardization=False).fit(
        learn.select("label", "features"))
    weights, offset = model.coefficients.toArray(), float(model.intercept)

    @F.pandas_udf("array<double>")
    def margin(features: pd.Series) -> pd.Series:
        return pd.Series([[float(f @ weights + offset)] for f in features])

    calibrated = LogisticRegression(regParam=1e-4, maxIter=40, standardization=False).fit(
        rest.select("label", array_to_vector(margin("f")).alias("features")))
    return QualityModel(weights, offset, float(calibrated.coefficients[0]), float(calibrated.intercept))


def score_quality(docs: DataFrame, model: QualityModel | None,
                  min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Measures, ``base_failed``, ``probability`` and ``kept`` of every whole text.

    One row per row of ``docs``; other columns are not carried.  A null or empty
    text has no words and fails.  Without a model, the measures alone decide and
    the probability is null.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in text_blocks(batch["text"]):
                out = measure(texts)
                out.insert(0, "doc_id", batch["doc_id"].iloc[at:at + len(texts)].astype("Int64").array)
                out["probability"] = np.nan
                if model is not None:
                    out["probability"] = model.probability(ngram_features(texts, WIDTH, **NGRAMS))
                out["base_failed"] = ((out["n_words"] < MIN_WORDS) | (
                    100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]))
                judged = out["probability"] >= min_probability if model is not None else True
                out["kept"] = ~out["base_failed"] & judged
                yield out

    schema = ("doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
              + ", probability double, base_failed boolean, kept boolean")
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInPandas(scored, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents with a classifier fitted on the moderators' quality labels.

    The labels to learn from are chosen first, some more than are needed because copies
    count once; their ids are few enough to broadcast, so no text is shuffled to find them.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where("quality in (0, 1)")
    chosen = hash_sample(labels, "quality", "doc_id", 2 * SAMPLE_PER_CLASS).select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    return score_quality(docs, fit_quality(labelled))
