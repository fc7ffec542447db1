"""K-means with a pivot table equals plain Python arithmetic on the same rows."""

import hashlib
import math
import random

from plexus.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_kmeans(rows, clusters, rounds):
    """``{vec_id: (cluster, distance, cluster inertia, inertia, digest)}`` with Python's own integers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [whole[i] for i in whole if found[i][1] == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per = [sum(d for d, k in found.values() if k == c) for c in range(len(centroids))]
    return {i: (k, d, per[k], sum(per), digests[k]) for i, (d, k) in found.items()}


def test_equals_plain_kmeans(spark):
    rng = random.Random(5)
    # Quarters are exact in 32 bits, so that both sides start from the same numbers.
    rows = [(i, [rng.randrange(-8, 8) / 4 + i % 3 for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]
    bad = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + bad], SCHEMA).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in cluster_vectors(df, clusters=5, rounds=4, components=4).collect()}
    assert found == plain_kmeans(rows, 5, 4)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 0.0], "a"), (2, [3.0, 4.0], "b")], SCHEMA)
    rows = cluster_vectors(two, components=2).collect()
    assert sorted((r["vec_id"], r["distance"], r["inertia"]) for r in rows) == [(1, 0, 0), (2, 0, 0)]
    assert len({r["cluster"] for r in rows}) == 2
    assert cluster_vectors(two.limit(0), components=2).isEmpty()


def test_equal_rows_and_huge_components(spark):
    same = spark.createDataFrame([(1, [1e30, 0.0], "a")] * 3, SCHEMA)
    assert {(r["cluster"], r["distance"]) for r in cluster_vectors(same, components=2).collect()} == {(0, 0)}
