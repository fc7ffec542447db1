"""Mixing: every document once, and each source within one block of its share."""

import pytest

from plexus.llm.mixing import fair_period, in_mixed_order, mix_sources, mixing_plan
from tests.llm.rows import COLUMNS, ODD_TEXTS, documents, prose


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 3, "b": 1}, {"a": 7, "b": 5, "c": 5, "d": 1, "e": 2},
                                     {f"s{i}": i * i + 1 for i in range(12)}])
def test_period_stays_within_one_block(weights):
    steps, period = fair_period(weights), sum(weights.values())
    assert sorted(step for own in steps.values() for step in own) == list(range(period))
    for source, own in steps.items():
        for now in range(period + 1):
            assert abs(sum(step < now for step in own) - now * weights[source] / period) < 1


def test_plan_places_every_block_once():
    blocks, weights = {"a": 103, "b": 7, "c": 55, "d": 1}, {"a": 5, "b": 3, "c": 1, "d": 1}
    places = []
    for source, low, high, begin, period, steps in mixing_plan(blocks, weights):
        places += [begin + (b - low) // len(steps) * period + steps[(b - low) % len(steps)] for b in range(low, high)]
    assert sorted(places) == list(range(sum(blocks.values())))


def test_all_documents_stay(spark):
    docs = documents(spark, ODD_TEXTS + [prose(i, 5) for i in range(300)], extra={"mix_place": "x"})
    got = mix_sources(docs, {"s1": 3, "s2": 1}, block_documents=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(312))
    assert len({(r.mix_block, r.mix_place) for r in got}) == 312
    early = [r.source for r in got if r.mix_block < 15]
    assert abs(early.count("s1") / 4 - 15 * 3 / 4) <= 1 and abs(early.count("s2") / 4 - 15 / 4) <= 1
    ordered = in_mixed_order(docs)
    assert ordered.columns == [*COLUMNS, "mix_place"] and ordered.count() == 312


def test_empty_and_repeated(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    docs = documents(spark, ["a"] * 9)
    assert mix_sources(docs.unionAll(docs)).count() == 18
