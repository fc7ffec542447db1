"""Community, role and group queries agree with SQL over the same tables."""

import pytest

from plexus.plans import communities
from tests.oracle import assert_matches_sql

CASES = [
    (communities.group_modularity, communities.GROUP_MODULARITY_SQL),
    (communities.label_propagation, communities.LABEL_PROPAGATION_SQL),
    (communities.label_propagation_modularity, communities.LABEL_PROPAGATION_MODULARITY_SQL),
    (communities.within_group_zscore, communities.WITHIN_GROUP_ZSCORE_SQL),
    (communities.participation_coefficient, communities.PARTICIPATION_COEFFICIENT_SQL),
    (communities.node_roles, communities.NODE_ROLES_SQL),
    (communities.influencer_roles, communities.INFLUENCER_ROLES_SQL),
    (communities.group_summary, communities.GROUP_SUMMARY_SQL),
    (communities.group_edge_matrix, communities.GROUP_EDGE_MATRIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_influencer_role_study_matches_sql(spark, sf001, scratch_dir):
    df = communities.influencer_role_study(spark, sf001, out_dir=scratch_dir)
    assert df.count() == 6
    assert_matches_sql(df, sf001, communities.INFLUENCER_ROLE_STUDY_SQL)
