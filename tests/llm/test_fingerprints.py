"""Fingerprints: estimates stay near the true Jaccard similarity of the shingles."""

import random

from pyspark.sql import functions as F

from plexus.llm.fingerprints import compare_with_next, likeness, with_fingerprint
from tests.llm.rows import ODD_TEXTS, documents, prose, sha256


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_estimates(spark):
    rows = []
    for i in range(120):
        words = prose(i, random.Random(i).choice([12, 60, 400])).split()
        cut = len(words) * (i % 6) // 5
        rows.append((" ".join(words), " ".join(words[:cut] + prose(i + 1000, len(words) - cut).split())))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    errors = [r.near - jaccard(r.a, r.b) for r in
              df.select("a", "b", likeness(F.col("fa"), F.col("fb")).alias("near")).collect()]
    assert max(map(abs, errors)) < 0.25 and abs(sum(errors)) / len(errors) < 0.02


def test_comparison_with_next(spark):
    texts = ODD_TEXTS + [prose(i, 80) for i in range(20)] + [prose(3, 80)]
    got = {r.doc_id: r for r in compare_with_next(documents(spark, texts, extra={"position": 1})).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        cut = len(own) // 3
        edited = own[:len(own) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(own), sha256(edited))
        assert abs(got[i].near_edited - jaccard(own, edited)) < 0.25
        assert abs(got[i].near_next - jaccard(own, following)) < 0.25
    assert got[len(texts) - 1].fingerprint == got[len(ODD_TEXTS) + 3].fingerprint


def test_empty_repeated_and_null_ids(spark):
    assert compare_with_next(documents(spark, [])).count() == 0
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b"), (None, None)]
    assert compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).count() == 4
