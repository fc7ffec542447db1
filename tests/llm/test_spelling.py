"""Spelling groups equal those found by comparing every pair of words."""

import random
import re
import zlib
from collections import Counter

from plexus.llm.spelling import count_words, group_spellings

DOCUMENTS = "doc_id long, text string, n int"


def near(a, b):
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(counts):
    out, form = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        out[word] = (n, len(others))
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        n, n_near = out[word]
        out[word] = (form[word], root, n, n_near, counts.get(form[word]))
    return out


def groups(words, **options):
    return {r[0]: tuple(r[1:]) for r in group_spellings(words, **options).select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 8))): rng.choice([3, 4, 6, 8, 13, 30, 90]) for _ in range(500)}
    counts |= {"x" * 300: 5, "x" * 299: 40, "aaaaaa": 3, "aaaaa": 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    exact = plain_groups(counts)
    assert groups(words) == exact
    assert groups(words, pass_blocks=40) == exact, "several passes must find the same"


def test_word_counts(spark):
    texts = ["Straße strasse STRASSE, naïve-Naïve ÀÉÎÕÜ", None, "", "a b\n12 Hello" * 300, "Hello hello \U0001F600hellos", "x" * 70_000]
    rows = [(i, t, 1) for i, t in enumerate(texts * 12)] + [(None, "Hello", 1)] * 3
    expected = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if doc_id is not None and h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += len(run) >= 5
    found = count_words(spark.createDataFrame(rows, DOCUMENTS))
    assert dict(map(tuple, found.collect())) == {w: n for w, n in expected.items() if n >= 3}


def test_no_words(spark):
    empty = spark.createDataFrame([(1, None, 1), (2, "12 ab", 1)], DOCUMENTS)
    assert group_spellings(count_words(empty)).isEmpty()
