"""Hashed n-gram features of whole texts, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.llm.words import mix, sequence_hashes, split_words

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _counts(values: np.ndarray, text: np.ndarray, texts: int, width: int) -> np.ndarray:
    """How often each text has each hashed value; one row of ``width`` counts per text."""
    slot = (values % np.uint64(width)).astype(np.int64) + text * width
    return np.bincount(slot, minlength=texts * width).reshape(texts, width)


def ngram_features(texts: Sequence[bytes], width: int, word_sizes: Sequence[int] = (),
                   char_sizes: Sequence[int] = ()) -> np.ndarray:
    """One row per text: damped counts of hashed word and character n-grams.

    Each n-gram size has ``width`` columns of its own, scaled to length 1, so
    long and short texts compare.  Characters are taken as bytes, A-Z lower-cased.
    """
    words, parts = split_words(texts), []
    data = _LOWER[words.data].astype(np.uint64) + np.uint64(1)
    byte_text = np.repeat(np.arange(len(texts)), np.diff(words.text_start))
    for size in char_sizes:
        n = max(0, len(data) - size + 1)
        code = np.zeros(n, np.uint64)
        for i in range(size):
            code = code * np.uint64(257) + data[i:i + n]
        parts.append(_counts(mix(code), byte_text[:n], len(texts), width))
    for size in word_sizes:
        codes = sequence_hashes(words.hash, size)
        parts.append(_counts(codes, words.text[:len(codes)], len(texts), width))
    damped = [np.log1p(p).astype(np.float32) for p in parts]
    return np.hstack([p / np.maximum(np.linalg.norm(p, axis=1, keepdims=True), 1e-9) for p in damped])


def feature_column(text: Column, width: int, word_sizes: Sequence[int] = (),
                   char_sizes: Sequence[int] = ()) -> Column:
    """The same features as an array column, for fitting."""
    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        rows = [ngram_features([(t or "").encode()], width, word_sizes, char_sizes)[0] for t in texts]
        return pd.Series(rows, index=texts.index, dtype=object)
    return features(text)


def hash_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """The rows of about ``per_class`` distinct values of ``key`` for each class.

    A row is chosen by a hash of its key alone, so no task ranks or gathers a class.
    """
    hashed = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()).withColumn("_hash", F.xxhash64(key))
    shares = hashed.groupBy(label).agg((per_class / F.approx_count_distinct("_hash", 0.02)).alias("_share"))
    # The hash is hashed again: equal keys stay together, and the choice is independent of other uses of it.
    place = F.pmod(F.xxhash64("_hash", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    return hashed.join(F.broadcast(shares), label).where(place < F.col("_share")).drop("_share")


def labelled_sample(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(label, text)``: about ``per_class`` distinct texts of each class, or all if there are fewer.

    Copies of a chosen text are merged before they leave their task.
    """
    return (hash_sample(rows, label, "text", per_class).groupBy(label, "_hash")
            .agg(F.first("text").alias("text")).drop("_hash"))
