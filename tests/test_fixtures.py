"""Small graphs with known answers, built inside the tests."""

import math

import pytest
from pyspark.sql import functions as F

from plexus.operators import (communities, components, degree, structure,
                              )
from plexus.operators.learning import spectral_clusters
from plexus.sources import edge_dump

TINY = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 5), (6, 1)]
BARBELL = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def edges_of(spark, pairs, id_type="bigint"):
    return spark.createDataFrame(pairs, f"src {id_type}, dst {id_type}")


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_tiny_adjacency_matrix(spark):
    cells = {(r["src"], r["dst"]): r["edge_count"]
             for r in degree.adjacency_matrix_head(edges_of(spark, TINY)).collect()}
    assert cells[(1, 2)] == 2
    assert all(s != 4 for s, _ in cells)
    assert len(cells) == 5 * 6


def test_long_path_is_one_component(spark):
    e = edges_of(spark, [(i, i + 1) for i in range(999)])
    comp = components.connected_components(spark, e)
    assert comp.select("component").distinct().collect()[0][0] == 0
    assert comp.count() == 1000


def test_louvain_splits_barbell(spark):
    e = edges_of(spark, BARBELL)
    found = by_id(communities.louvain(spark, e), "community")
    assert found[1] == found[2] == found[3]
    assert found[4] == found[5] == found[6]
    assert found[1] != found[4]


def test_louvain_beats_singletons(spark, sf0001):
    from plexus.plans import inputs
    e = inputs.follow_edges(spark, sf0001)
    found = communities.louvain(spark, e)
    q = communities.modularity(e, found).first()["modularity"]
    singletons = communities.modularity(
        e, structure.vertices(e).select("id", F.col("id").alias("community"))).first()["modularity"]
    assert q > singletons and q > 0.1


def test_louvain_needs_few_rounds(spark, sf001, monkeypatch):
    from plexus.plans import inputs
    rounds, move = [], communities._move_round
    monkeypatch.setattr(communities, "_move_round", lambda links, assign, *rest: rounds.append(1) or move(links, assign, *rest))
    e = inputs.follow_edges(spark, sf001)
    found = communities.louvain(spark, e)
    # Rounds over all links are what takes time in a large graph; the partition must not pay for fewer of them.
    assert communities.modularity(e, found).first()["modularity"] > 0.41
    assert len(rounds) <= 60


def test_string_ids_sort_as_text(spark):
    e = edges_of(spark, [("10", "9"), ("9", "2")], "string")
    assert [r["id"] for r in degree.first_vertices(e).collect()] == ["10", "2", "9"]


def test_dirty_lines(spark):
    # Made-up dump lines covering each parsing rule.
    raw = [b"# a b c", b"# two", b"1\t2", b"1\t2", b"  2   3  ", b"\t3\t1\t\r", b"", b"4",
           b"4 5 6", b"007 7", b" #x y", b"5 5", b"\xff 9", "6 7　".encode()]
    lines = spark.createDataFrame([("dump", i + 1, r) for i, r in enumerate(raw)],
                                  "file_name string, line_no bigint, raw binary")
    got = [(r["src"], r["dst"]) for r in edge_dump.load_text_edges(lines).orderBy("line_no")
           .collect()]
    assert got == [("1", "2"), ("1", "2"), ("2", "3"), ("3", "1"), ("007", "7"), ("#x", "y"),
                   ("5", "5"), ("6", "7")]
    loose = [(r["src"], r["dst"]) for r in edge_dump.parse_edge_lines(lines).collect()]
    assert ("#", "two") in loose
    reasons = {r["line_no"]: (r["reason"], r["tokens"])
               for r in edge_dump.rejected_edge_lines(lines).collect()}
    assert reasons == {1: ("comment", None), 2: ("comment", None), 7: ("empty", None),
                       8: ("token_count", 1), 9: ("token_count", 3), 13: ("invalid_utf8", None)}


def test_spectral_separates_two_cliques(spark):
    left = [(a, b) for a in range(5) for b in range(a + 1, 5)]
    right = [(a + 10, b + 10) for a, b in left]
    e = edges_of(spark, left + right + [(4, 10)])
    found = by_id(spectral_clusters(e, k=2), "community")
    assert len({found[i] for i in range(5)}) == 1
    assert len({found[i] for i in range(10, 15)}) == 1
    assert found[0] != found[10]
