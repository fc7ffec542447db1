"""Links between embeddings: never one too many, and at least nine in ten of those that all cosines show."""

import numpy as np
import pytest

from plexus.llm import vector_links
from plexus.llm.vector_links import link_near_vectors, spanning_labels

SCHEMA = "vec_id long, embedding array<float>, kept string"


def all_links(rows):
    """Links by comparing every pair, and the smallest id that links lead to."""
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = ids.copy()
    for _ in ids:
        label = np.minimum(label, np.where(linked, label, ids.max()).min(axis=1))
    return dict(zip(ids.tolist(), zip(linked.sum(axis=1).tolist(), label.tolist())))


def some_vectors(n, near, seed):
    """Random directions, and families of vectors around some of them, from close to just at the limit."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 16))
    families = [base[i] + rng.uniform(0.02, 0.3) * rng.normal(size=(near, 16)) for i in range(12)]
    return [(i, v.tolist()) for i, v in enumerate(np.concatenate((base, *families, np.repeat(base[:1], 30, axis=0))))]


@pytest.mark.parametrize("block", [2048, 16])
def test_finds_the_links_that_all_pairs_show(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rows = some_vectors(600, 25, 7)
    exact = all_links(rows)
    found = {r["vec_id"]: r for r in link_near_vectors(spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA).repartition(4)).collect()}
    assert found.keys() == exact.keys()
    assert all(found[i]["n_links"] <= n for i, (n, _) in exact.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * sum(n for n, _ in exact.values())
    assert np.mean([found[i]["component_id"] == c for i, (_, c) in exact.items()]) >= 0.98
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 6.0]), (2, [2.0, 4.0, 6.0]), (3, [-1.0, -2.0, -3.0]), (4, None), (5, []), (6, [0.0, 0.0, -0.0]),
            (7, [float("nan"), 1.0, 1.0]), (8, [None, 1.0, 1.0]), (9, [1.0, 2.0, 3.0, 0.0]), (None, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    found = sorted(map(tuple, link_near_vectors(df).collect()), key=str)
    assert found == sorted([(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (9, 3, 1, False), (None, 0, None, True),
                            *[(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8)]], key=str)
    assert link_near_vectors(df.limit(0)).isEmpty()
    assert [r["n_links"] for r in link_near_vectors(df.where("vec_id > 3 and vec_id < 9")).collect()] == [0] * 5


def test_labels_join_chains():
    linked = np.array([[1, 0, 0], [0, 1, 1], [1, 1, 0], [0, 0, 1]], bool)
    rows, columns = spanning_labels(linked)
    assert set(rows) == set(columns) == {0}
