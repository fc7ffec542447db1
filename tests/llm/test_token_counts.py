"""Token counts from the shared trie equal those of a separate search for each word."""

import math
from collections import Counter

import pytest

from plexus.llm import token_counts
from plexus.llm.token_counts import (WORD_START, UnigramCounts, common_words, count_tokens, count_words,
                                     estimate_scores, rank_scores)
from tests.llm.rows import ODD_TEXTS, documents, prose

PIECES = (WORD_START, "a", "e", "r", "t", "n", "st", "on", WORD_START + "st", "one", "er", "ri", "v",
          WORD_START + "ri", "ver", "m", "ou", "tain", "l", "i", "g", "h", "s", "o")


def best_pieces(model: UnigramCounts, word: str) -> list[str | None]:
    """Viterbi search over one word, from its end; None stands for one byte of an uncovered character."""
    written = WORD_START + word
    best = {len(written): (0.0, [])}
    for start in range(len(written) - 1, -1, -1):
        size = len(written[start].encode())
        options = [(best[start + 1][0] + model.unknown * size, [None] * size + best[start + 1][1])]
        for end in range(start + 1, len(written) + 1):
            if written[start:end] in model.scores:
                options.append((best[end][0] + model.scores[written[start:end]], [written[start:end]] + best[end][1]))
        best[start] = max(options, key=lambda o: round(o[0], 9))
    return best[0][1]


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_counts_equal_search_by_word(spark):
    texts = ODD_TEXTS + [prose(i, 60) for i in range(20)] + ["stone stones stoner storm river rivers é"]
    model = UnigramCounts(rank_scores(PIECES))
    expected = dict(enumerate(map(words_of, texts)))
    found = count_tokens(documents(spark, texts, extra={"n_tokens": 5}), model.scores).collect()
    assert len(found) == len(texts)
    for r in found:
        words = [w for w in expected[r.doc_id] if len(w) < 1000]
        if len(words) == len(expected[r.doc_id]):
            assert (r.n_words, r.n_tokens) == (len(words), sum(len(best_pieces(model, w)) for w in words))


def test_scores_come_from_all_words(spark):
    texts = [None, "", " \t"] + [prose(i, 80) for i in range(30)] + ["stone stoner rivers é"] * 2
    occurrences = Counter(w for t in texts for w in words_of(t))
    expected = rank_scores(PIECES)
    for _ in range(2):
        model, used = UnigramCounts(expected), Counter()
        for word, n in occurrences.items():
            for piece in filter(None, best_pieces(model, word)):
                used[piece] += n
        total = sum(used.values()) + len(PIECES)
        expected = {p: math.log((used[p] + 1) / total) for p in PIECES}
    found = estimate_scores(count_words(documents(spark, texts).repartition(5)), PIECES, rounds=2)
    assert found == pytest.approx(expected) and sum(map(math.exp, found.values())) == pytest.approx(1)


def test_empty_table(spark):
    docs = documents(spark, [])
    scores = estimate_scores(count_words(docs), PIECES)
    assert scores == rank_scores(PIECES) and count_tokens(docs, scores).count() == 0


def test_common_words_change_no_count(spark):
    docs, scores = documents(spark, ODD_TEXTS + [prose(i, 80) for i in range(10)]), rank_scores(PIECES)
    common = common_words(count_words(docs), scores, most=9)
    assert len(common) == 9 and "word" in common
    assert sorted(count_tokens(docs, scores, common).collect()) == sorted(count_tokens(docs, scores).collect())


def test_split_words_at_ascii_white_space_only():
    assert token_counts.split_words(" a\x1fb\x0bc\u00a0d \n\u00e9 ") == ["a\x1fb", "c\u00a0d", "\u00e9"]
    assert token_counts.split_words(None) == token_counts.split_words(" \n") == []
