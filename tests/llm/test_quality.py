"""Quality measures against plain counting; the classifier by accuracy on held-out rows."""

from collections import Counter

from plexus.llm.quality import fit_quality, score_quality
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_measures(text):
    text = text or ""
    words = text.encode().split()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    marked = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            marked.update(range(i, i + 8))
    lines = [x for x in text.encode().split(b"\n") if x.strip()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(marked))


def test_measures(spark):
    texts = ODD_TEXTS + [prose(i, 8 * i) for i in range(40)]
    texts += [prose(5, 30) + prose(6, 9) + prose(5, 30), "a b c d e f g h\na b c d e f g h\n# * $ | <x>", "a " * 8]
    got = score_quality(documents(spark, texts, extra={"kept": 3}), None).collect()
    assert len(got) == len(texts)
    for r in got:
        measures = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (measures[0] < 20 or 100 * measures[4] > 30 * measures[0])
        assert r.kept == (not r.base_failed)


def test_classifier_on_held_out_rows(spark):
    def text(i):
        return prose(i, 60) if i % 3 else " ".join(w + "$%&"[i % 3] * 2 for w in prose(i, 60).split())
    labelled = spark.createDataFrame([(text(i), int(i % 3 > 0)) for i in range(300)], "text string, quality int")
    held_out = documents(spark, [text(i) for i in range(300, 400)], first_id=300)
    got = score_quality(held_out, fit_quality(labelled)).collect()
    right = sum((r.probability >= 0.5) == (r.doc_id % 3 > 0) for r in got)
    assert right >= 95


def test_without_labels(spark):
    assert fit_quality(spark.createDataFrame([], "text string, quality int")) is None
    assert fit_quality(spark.createDataFrame([("a", 1), (None, 0), ("b", None)], "text string, quality int")) is None
    assert score_quality(documents(spark, []), None).count() == 0
