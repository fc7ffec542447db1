"""Reciprocity, growth, status-rate and summary queries against SQL; estimates against exact values."""

import math

import pytest

from plexus.plans import clustering, degrees, relations, structure
from tests.oracle import assert_matches_sql, duck_rows


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_vertex_count_estimate_within_two_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = duck_rows(d, structure.GRAPH_SIZE_SQL)[0][0]
    est = relations.approx_vertex_count(spark, d).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_degree_quantiles_within_rank_tolerance(spark, sf001):
    degs = sorted(r[3] for r in duck_rows(sf001, degrees.VERTEX_DEGREES_SQL))
    n = len(degs)
    for q, d in relations.approx_degree_quantiles(spark, sf001).collect():
        lo = sum(1 for x in degs if x < d)
        hi = sum(1 for x in degs if x <= d)
        assert d in degs
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, d)


def test_top_followed_bounds(spark, sf001):
    ins = dict(duck_rows(sf001, degrees.IN_DEGREES_SQL))
    e = sum(ins.values())
    got = dict(relations.approx_top_followed(spark, sf001).collect())
    for i, c in ins.items():
        if c > 0.01 * e:
            assert i in got
    for i, c in got.items():
        assert ins[i] >= 0.005 * e
        assert abs(c - ins[i]) <= 0.001 * e


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_triangle_estimate_within_ten_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = duck_rows(d, clustering.TRIANGLE_COUNT_SQL)[0][0]
    est = relations.approx_triangle_count(spark, d).first()[0]
    assert abs(est - exact) <= 0.1 * exact


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_clustering_estimate_within_tolerance(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = duck_rows(d, clustering.AVERAGE_CLUSTERING_SQL)[0][0]
    est = relations.approx_average_clustering(spark, d).first()[0]
    tol = 0.005 if exact < 0.1 else 0.05 * exact
    assert math.isclose(est, exact, abs_tol=tol), (est, exact)


def test_weekly_degree_windows_match_sql(spark, sf001):
    assert_matches_sql(relations.weekly_degree_windows(spark, sf001), sf001,
                       relations.WEEKLY_DEGREE_WINDOWS_SQL)


def test_community_bridge_accounts_match_sql(spark, sf001, odd_dir):
    from plexus.plans import communities
    for d in (sf001, odd_dir):
        assert_matches_sql(communities.community_bridge_accounts(spark, d), d,
                           communities.COMMUNITY_BRIDGE_ACCOUNTS_SQL)
