"""Language identification in two steps: the family first, then the language in it.

Unrelated languages differ in almost every n-gram, related ones in few.  A
logistic regression first finds the language family.  Within a family, one linear
support vector machine for each pair of languages casts a vote.  All models read
damped counts of hashed character n-grams of the whole text, nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import read_documents, stored
from plexus.llm.features import feature_column, labelled_sample, ngram_features
from plexus.llm.words import text_blocks

WIDTH = 512
NGRAMS = {"char_sizes": (2, 3)}
#: Labelled texts of each language that the models learn from, about.
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}


@dataclass(frozen=True)
class LanguageModel:
    """Family weights (one row per family) and, by family, weights for each pair of languages."""

    families: list[list[str]]
    weights: np.ndarray
    offsets: np.ndarray
    pairs: Mapping[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, features: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        n = len(features)
        logits = features @ self.weights.T + self.offsets
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        family = chance.argmax(axis=1)
        language, score = np.empty(n, object), chance[np.arange(n), family]
        for k, names in enumerate(self.families):
            rows = np.flatnonzero(family == k)
            votes = np.zeros((len(rows), len(names)))
            for a, b in combinations(range(len(names)), 2):
                weights, offset = self.pairs[names[a], names[b]]
                for_b = 1 / (1 + np.exp(-np.clip(2 * (features[rows] @ weights + offset), -50, 50)))
                # A whole vote for the side of the margin; its size only breaks ties.
                votes[:, a] += (for_b < 0.5) + 1e-3 * (1 - for_b)
                votes[:, b] += (for_b >= 0.5) + 1e-3 * for_b
            language[rows] = np.array(names, object)[votes.argmax(axis=1)]
            if len(names) > 1:
                score[rows] *= votes.max(axis=1) / (1.001 * (len(names) - 1))
        return list(language), np.clip(score, 0, 1)


def group_by_family(languages: list[str]) -> list[list[str]]:
    of = {code: family for family, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for language in sorted(languages):
        groups.setdefault(of.get(language.lower()[:2], language), []).append(language)
    return [groups[k] for k in sorted(groups)]


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a bounded sample of rows ``(text, lang)``; None when no row has both."""
    rows = labelled_sample(labelled.where(F.col("text").rlike(r"\p{L}")), "lang", per_language)
    sample = stored(rows.select("lang", feature_column(F.col("text"), WIDTH, **NGRAMS).alias("f")),
                    "language-sample").withColumn("features", array_to_vector("f"))
    languages = [r["lang"] for r in sample.select("lang").distinct().collect()]
    if not languages:
        return None
    families = group_by_family(languages)
    size = WIDTH * len(NGRAMS["char_sizes"])
    weights, offsets = np.zeros((len(families), size)), np.zeros(len(families))
    if len(families) > 1:
        number = F.create_map(*[F.lit(x) for k, names in enumerate(families) for n in names
                                for x in (n, float(k))])
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(
            sample.select(number[F.col("lang")].alias("label"), "features"))
        weights, offsets = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    pairs = {}
    for names in families:
        for a, b in combinations(names, 2):
            pair = sample.where(F.col("lang").isin(a, b))
            machine = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(
                pair.select((F.col("lang") == b).cast("double").alias("label"), "features"))
            pairs[a, b] = machine.coefficients.toArray(), float(machine.intercept)
    return LanguageModel(families, weights, offsets, pairs)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    A null text, one without a letter, and any text when there is no model get
    ``und`` and score 0.  All rows and other columns stay as they are.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = [], []
        for _, block in text_blocks(texts):
            found, chance = model.predict(ngram_features(block, WIDTH, **NGRAMS))
            languages += found
            scores += list(chance)
        return pd.DataFrame({"lang_pred": languages, "score": scores}, columns=["lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    marked = docs.withColumn("_letters", has_letter).withColumn("_found", predict("text"))
    return marked.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("_found.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_letters"), F.col("_found.score")).otherwise(0.0)}).drop("_letters", "_found")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, kept from the models to measure them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out()).select("text", "lang"))
    return (predict_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    The models learn from the rows of ``docs`` that have a ``lang``.  Documents
    found ``und`` have no text that a language model could learn from; they go.
    Where no row can be learned from, all texts with a letter stay.
    """
    model = fit_languages(docs.where(~held_out()).select("text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select("text", F.struct(*docs.columns).alias("_row"))
    return predict_languages(whole, model).where(F.col("lang_pred") != UNDETERMINED).select("_row.*")
