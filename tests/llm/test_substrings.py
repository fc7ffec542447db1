"""Passage removal against counting every window of every text."""

from collections import Counter

import pytest

from plexus.llm import substrings
from plexus.llm.substrings import remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, prose


def expected(texts, window=35):
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def texts_with_passages():
    passage, long_passage = prose(1, 50), prose(2, 150)
    texts = ODD_TEXTS + [prose(i, 60) + " " + passage + " " + prose(i + 50, 20) for i in range(10, 40)]
    texts += [long_passage, prose(90, 10) + "\n" + long_passage, prose(91, 34), prose(91, 34), prose(92, 35), prose(92, 35)]
    texts += [prose(93, 40) + " x " + prose(93, 40), "same " * 36, "other " * 35, "a b c " * 30, prose(94, 300)]
    return texts + [prose(94, 300).replace("river", "RIVER")]


@pytest.mark.parametrize("part", [10_000, 3])
def test_equals_counting_all_windows(spark, monkeypatch, part):
    monkeypatch.setattr(substrings, "PART_STRINGS", part)
    texts = texts_with_passages()
    got = remove_repeated_passages(documents(spark, texts, extra={"n_words": "x", "first": 1})).collect()
    assert len(got) == len(texts)
    wanted = expected(texts)
    for r in got:
        assert (r.text, r.n_words, r.n_removed) == wanted[r.doc_id], r.doc_id


def test_empty_repeated_and_null_ids(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    text = prose(5, 80)
    rows = [(1, text), (1, text), (None, None), (None, prose(6, 80))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, 0, 0]
