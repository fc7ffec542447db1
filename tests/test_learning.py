"""Spam scores: held-out accuracy on moderator labels; spectral partition quality."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from plexus.operators import communities, learning
from plexus.plans import communities as community_queries
from plexus.plans import inputs


def test_spam_model_ranks_held_out_labels(spark, sf01):
    feats = learning.account_features(inputs.follows(spark, sf01), inputs.accounts(spark, sf01))
    labelled = (feats.where(F.col("spam_label").isNotNull())
                .withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(10))))
    model = learning.spam_model(labelled.where(F.col("fold") < 7))
    held_out = model.transform(labelled.where(F.col("fold") >= 7)).withColumn(
        "label", F.col("spam_label").cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    assert auc > 0.6, auc


def test_spam_scores_cover_unreviewed_accounts(spark, sf001):
    scores = community_queries.spam_account_scores(spark, sf001)
    unreviewed = inputs.accounts(spark, sf001).where(F.col("spam_label").isNull())
    assert scores.count() == unreviewed.count()
    assert scores.where((F.col("spam_score") < 0) | (F.col("spam_score") > 1)).count() == 0


def test_spectral_partition_has_positive_modularity(spark, sf001):
    e = inputs.follow_edges(spark, sf001)
    found = community_queries.spectral_communities(spark, sf001)
    assert found.count() == e.select(F.explode(F.array("src", "dst"))).distinct().count()
    assert communities.modularity(e, found).first()["modularity"] > 0.05


def test_detected_influencer_roles_use_detected_communities(spark, sf0001):
    top = community_queries.detected_influencer_roles(spark, sf0001)
    rows = top.collect()
    assert [r["position"] for r in rows if r["position"]] and len(rows) == 10
    assert {r["kind"] for r in rows} <= {"leader", "bridge", "member"}
    expected = {r["id"] for r in community_queries.influencer_roles(spark, sf0001).collect()}
    assert {r["id"] for r in rows} == expected


def test_spectral_clusters_of_vertices_with_names(spark):
    """Two cliques with one link between them, and a vertex that only follows itself."""
    cliques = [(f"{a}{i}", f"{a}{j}") for a in "xy" for i in range(12) for j in range(i)]
    edges = spark.createDataFrame([*cliques, ("x0", "y0"), ("z", "z")], "src string, dst string")
    found = dict(map(tuple, learning.spectral_clusters(edges, 2).collect()))
    x, y = ({found[f"{a}{i}"] for i in range(12)} for a in "xy")
    assert found["z"] == -1 and {*x, *y} == {0, 1} and len(x) == len(y) == 1


def test_spectral_clusters_without_links(spark):
    assert learning.spectral_clusters(spark.createDataFrame([(1, 1)], "src long, dst long")).collect() == [(1, -1)]
