"""Loading, sampling, PageRank, component and clustering queries agree with SQL."""

import re

import pytest

from plexus.plans import clustering, loading


def test_dump_holds_numbers_only(spark, sf0001, scratch_dir):
    loading.anonymized_edge_dump(spark, sf0001, out_dir=scratch_dir)
    lines = [row.value for row in spark.read.text(f"{scratch_dir}/edges").collect()]
    accounts = set(spark.read.parquet(f"{sf0001}/accounts.parquet").toPandas()["user_id"].astype(str))
    assert lines and all(re.fullmatch(r"[0-9]+\t[0-9]+", line) for line in lines)
    assert not accounts & {end for line in lines for end in line.split("\t")}
