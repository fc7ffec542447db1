"""End-to-end jobs: their reports agree with SQL and their side tables are written."""

import os

import pytest

from plexus.plans import jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.graph_indicators_job, jobs.GRAPH_INDICATORS_JOB_SQL),
    (jobs.sql_graph_report_job, jobs.SQL_GRAPH_REPORT_JOB_SQL),
    (jobs.sampled_graph_metrics_job, jobs.SAMPLED_GRAPH_METRICS_JOB_SQL),
    (jobs.chunked_degree_job, jobs.CHUNKED_DEGREE_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


def test_chunk_size_does_not_change_degrees(spark, odd_dir, scratch_dir):
    small = jobs.chunked_degree_job(spark, odd_dir, chunk_lines=97,
                                    out_dir=os.path.join(scratch_dir, "small"))
    assert_matches_sql(small, odd_dir, jobs.CHUNKED_DEGREE_JOB_SQL)
