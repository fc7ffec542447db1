"""Language identification: accuracy on documents that the models have not seen."""

import pytest
from pyspark.sql import functions as F

from plexus.llm.language import (document_languages, fit_languages, group_by_family, keep_identified,
                                 predict_languages)
from plexus.llm.documents import read_documents
from tests.llm.rows import ODD_TEXTS, documents


def test_families():
    assert group_by_family(["en", "fr", "de", "xx", "es"]) == [["de", "en"], ["es", "fr"], ["xx"]]


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).join(read_documents(spark, sf001).select("doc_id", "lang", "text"), "doc_id")
    unseen = got.where("held_out and length(text) > 60")
    right, n = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_undetermined_texts(spark):
    docs = documents(spark, ODD_TEXTS, extra={"score": "mine"})
    got = {r.doc_id: r for r in predict_languages(docs, fit_languages(docs)).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        if not any(c.isalpha() for c in text or ""):
            assert (got[i].lang_pred, got[i].score) == ("und", 0.0)
        else:
            assert got[i].lang_pred in ("en", "fr")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(any(c.isalpha() for c in t or "") for t in ODD_TEXTS)


@pytest.mark.parametrize("rows", [[], [(1, "text", None)], [(1, None, "en")]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert fit_languages(docs) is None
    assert [r.lang_pred for r in predict_languages(docs, None).collect()] == ["und"] * len(rows)


def test_unlabelled_texts_stay(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [
        i for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")]
