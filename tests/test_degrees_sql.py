"""Degree and structure queries agree with plain SQL over the same tables."""

import pytest

from plexus.plans import degrees, structure
from tests.oracle import assert_matches_sql

CASES = [
    (structure.edge_endpoints, structure.EDGE_ENDPOINTS_SQL),
    (structure.vertex_set, structure.VERTEX_SET_SQL),
    (structure.symmetrize_edges, structure.SYMMETRIZE_EDGES_SQL),
    (structure.induced_subgraph, structure.INDUCED_SUBGRAPH_SQL),
    (structure.graph_size, structure.GRAPH_SIZE_SQL),
    (structure.endpoint_cardinality, structure.ENDPOINT_CARDINALITY_SQL),
    (degrees.in_degrees, degrees.IN_DEGREES_SQL),
    (degrees.out_degrees, degrees.OUT_DEGREES_SQL),
    (degrees.vertex_degrees, degrees.VERTEX_DEGREES_SQL),
    (degrees.account_degrees, degrees.ACCOUNT_DEGREES_SQL),
    (degrees.average_degree, degrees.AVERAGE_DEGREE_SQL),
    (degrees.density_undirected, degrees.DENSITY_UNDIRECTED_SQL),
    (degrees.density_directed, degrees.DENSITY_DIRECTED_SQL),
    (degrees.isolated_account_counts, degrees.ISOLATED_ACCOUNT_COUNTS_SQL),
    (degrees.isolated_accounts, degrees.ISOLATED_ACCOUNTS_SQL),
    (degrees.degree_distribution, degrees.DEGREE_DISTRIBUTION_SQL),
    (degrees.degree_distribution_head, degrees.DEGREE_DISTRIBUTION_HEAD_SQL),
    (degrees.adjacency_lists, degrees.ADJACENCY_LISTS_SQL),
    (degrees.adjacency_matrix_head, degrees.ADJACENCY_MATRIX_HEAD_SQL),
    (degrees.first_vertices, degrees.FIRST_VERTICES_SQL),
    (degrees.degree_ranking, degrees.DEGREE_RANKING_SQL),
    (degrees.top_degree, degrees.TOP_DEGREE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)
