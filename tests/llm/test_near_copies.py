"""The Jaccard join against comparing all pairs."""

import random

from plexus.llm.near_copies import keep_one_of_each, link_near_copies
from tests.llm.rows import COLUMNS, ODD_TEXTS, documents, prose


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size=4, percent=85):
    sets = [shingles(t, size) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return " ".join(words)


def near_copies():
    """Families of copies with few to many edits, chains of edits, and a passage that many texts share."""
    texts, passage = list(ODD_TEXTS), prose(500, 60)
    for family in range(12):
        base = prose(family, 40 + 25 * family)
        texts += [edited(base, i, i % (2 + family)) for i in range(14)]
    chain = prose(77, 150)
    for i in range(20):
        texts.append(chain)
        chain = edited(chain, i, 2)
    texts += [passage + " " + prose(900 + i, 3 + i % 12) for i in range(50)]
    texts += ["one two", "One  TWO", "one two three", "one"]
    random.Random(4).shuffle(texts)
    return texts


def test_equals_all_pairs(spark):
    texts = near_copies()
    got = link_near_copies(documents(spark, texts, extra={"n": 1, "component_id": 2})).collect()
    assert len(got) == len(texts)
    wanted = expected(texts)
    for r in got:
        assert (r.n_shingles, r.component_id) == wanted[r.doc_id], texts[r.doc_id]
    assert len({r.component_id for r in got}) < len(texts) - 100


def test_other_shingles_and_similarity(spark):
    texts = near_copies()
    got = link_near_copies(documents(spark, texts), shingle_words=5, percent=80).collect()
    wanted = expected(texts, 5, 80)
    assert len(got) == len(texts) and all((r.n_shingles, r.component_id) == wanted[r.doc_id] for r in got)


def test_pipeline_drops_copies_with_a_fifth_of_new_text(spark):
    import corpus_pipeline
    texts = [prose(1, 200), prose(1, 200) + " " + prose(2, 40), prose(3, 200)]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_of_each_stays(spark):
    texts = [prose(1, 50), prose(2, 50), prose(1, 50).replace("river", "RIVER"), None, ""]
    kept = keep_one_of_each(documents(spark, texts))
    assert kept.columns == COLUMNS and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]


def test_empty_repeated_and_null_ids(spark):
    assert link_near_copies(documents(spark, [])).count() == 0
    rows = [(2, "a b c d e"), (2, "a b c d e"), (2, "f g h i"), (None, "a b c d e"), (1, "A b c d e"), (None, None)]
    got = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in got) == ["(1, 1)", "(2, 1)", "(2, 1)", "(2, 1)",
                                                                    "(None, None)", "(None, None)"]


def test_sketch_never_overstates_the_difference():
    import numpy as np

    from plexus.llm.near_copies import bit_sketch, least_difference
    rng = np.random.default_rng(1)
    for size, other in ((5, 5), (600, 500), (3000, 200)):
        x, y = (rng.integers(0, 1 << 60, n, dtype=np.uint64) for n in (size, other))
        x = np.unique(np.concatenate((x, y[:other // 2])))
        true = len(np.setxor1d(x, y))
        assert 0 < least_difference(bit_sketch(x), bit_sketch(np.unique(y))) <= true
