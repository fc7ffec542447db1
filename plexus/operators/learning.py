"""Models over graph features: spam scoring and spectral communities.

Both use Spark MLlib, so features are built with DataFrame joins and the
models train and score in parallel.

* ``account_features``: per-account graph and activity features -- degrees,
  follow-back share, repeated follows, automated clients, account age.
* ``spam_scores``: logistic regression trained on moderator labels, with
  classes weighted to their inverse frequency, scoring every unreviewed
  account.
* ``spectral_clusters``: power iteration clustering (Lin and Cohen 2010) of
  the undirected simple graph.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators.iterate import StateWriter
from plexus.operators.reciprocity import marked_relations
from plexus.operators.skew import DealtRows, heavy_keys
from plexus.operators.structure import simple_edges, simple_neighbors
from plexus.operators.structure import vertices as vertex_set

FEATURES = ("log_in", "log_out", "out_per_in", "follow_back", "repeat_share", "automated_share",
            "age_days", "inactive")
# Clients that post follows without a person at a screen.
AUTOMATED_CLIENTS = ("api", "import")
#: Rounds of the power iteration between two writes of the state.
STORE_EVERY = 5


def account_features(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(user_id, spam_label, <FEATURES>)`` for every account row."""
    edges = follows.where(F.col("source").isNotNull() & F.col("target").isNotNull())
    via = F.lower(F.trim(F.col("via")))
    out = edges.groupBy(F.col("source").alias("user_id")).agg(
        F.count("*").alias("out_rows"),
        F.count_if(via.isin(*AUTOMATED_CLIENTS)).alias("auto_rows"))
    inn = edges.groupBy(F.col("target").alias("user_id")).agg(F.count("*").alias("in_rows"))
    rel = (marked_relations(edges.select(F.col("source").alias("src"),
                                         F.col("target").alias("dst")))
           .groupBy(F.col("src").alias("user_id"))
           .agg(F.count("*").alias("out_pairs"), F.count_if("mutual").alias("mutual")))
    as_of = follows.agg(F.max("ingested_at").alias("as_of"))
    base = accounts.select("user_id", "spam_label", "joined_at", "state")
    joined = (base.join(out, "user_id", "left").join(inn, "user_id", "left")
              .join(rel, "user_id", "left").join(F.broadcast(as_of)))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    return joined.select(
        "user_id", "spam_label",
        F.log1p(z("in_rows")).alias("log_in"),
        F.log1p(z("out_rows")).alias("log_out"),
        (z("out_rows") / (z("in_rows") + 1.0)).alias("out_per_in"),
        F.when(z("out_pairs") > 0, z("mutual") / z("out_pairs")).otherwise(0.0).alias("follow_back"),
        F.when(z("out_rows") > 0, 1.0 - z("out_pairs") / z("out_rows")).otherwise(0.0)
        .alias("repeat_share"),
        F.when(z("out_rows") > 0, z("auto_rows") / z("out_rows")).otherwise(0.0)
        .alias("automated_share"),
        F.coalesce(F.datediff(F.col("as_of"), F.col("joined_at")), F.lit(0)).cast("double")
        .alias("age_days"),
        (F.col("state") != "active").cast("double").alias("inactive"))


def spam_model(labelled: DataFrame):
    """Fit the scaling and logistic-regression pipeline on rows with a ``spam_label``."""
    counts = {r["spam_label"]: r["count"] for r in labelled.groupBy("spam_label").count().collect()}
    total = sum(counts.values())
    weight = {k: total / (2.0 * v) for k, v in counts.items() if v}
    train = labelled.withColumn("label", F.col("spam_label").cast("double")).withColumn(
        "w", F.when(F.col("spam_label"), F.lit(weight.get(True, 1.0)))
        .otherwise(F.lit(weight.get(False, 1.0))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                           regParam=0.01, maxIter=100)])
    return pipeline.fit(train)


def spam_scores(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(user_id, spam_score, flagged)`` for every account without a moderator verdict.

    The features are stored once; counting, scaling, fitting and scoring all read them.
    """
    feats = StateWriter(follows.sparkSession, "account-features").pin(account_features(follows, accounts))
    labelled = feats.where(F.col("spam_label").isNotNull())
    unreviewed = feats.where(F.col("spam_label").isNull())
    if labelled.limit(1).count() == 0:
        # Nothing to learn from: every unreviewed account gets no score.
        return unreviewed.select("user_id", F.lit(None).cast("double").alias("spam_score"),
                                 F.lit(None).cast("boolean").alias("flagged"))
    scored = spam_model(labelled).transform(unreviewed)
    p = vector_to_array("probability")[1]
    return scored.select("user_id", p.alias("spam_score"), (p >= 0.5).alias("flagged"))


def spectral_clusters(edges: DataFrame, k: int = 10, max_iter: int = 30) -> DataFrame:
    """``(id, community)`` from power iteration clustering of the simple graph.

    Every vertex starts from a random value and takes the mean of its neighbours' values
    ``max_iter`` times; k-means then groups the values.  Vertices without a simple edge
    have no similarity to cluster on and get community -1.
    """
    spark = edges.sparkSession
    writer = StateWriter(spark, "spectral")
    simple = writer.pin(simple_edges(edges))
    nbrs = simple_neighbors(simple)
    links = DealtRows(nbrs, "nbr", heavy_keys(nbrs, "nbr"))
    values = nbrs.select("id").distinct().select("id", (F.xxhash64("id") / F.lit(2.0 ** 63)).alias("value"))
    for i in range(max_iter):
        values = links.join(values.withColumnRenamed("id", "nbr")).groupBy("id").agg(F.avg("value").alias("value"))
        if i + 1 == max_iter or (i + 1) % STORE_EVERY == 0:
            values = writer.store(values)
    links.release()
    # The values draw together with every round, so they are spread out again before they are grouped.
    mean, spread = values.agg(F.avg("value"), F.stddev_pop("value")).first()
    everyone = vertex_set(edges)
    if mean is None:
        clusters = values.select("id", F.lit(-1).alias("cluster"))
    else:
        points = array_to_vector(F.array((F.col("value") - mean) / (spread or 1.0)))
        points = writer.pin(values.select("id", points.alias("features")))
        clusters = KMeans(k=k, seed=0, predictionCol="cluster").fit(points).transform(points)
    result = StateWriter(spark, "spectral-clusters").store(everyone.join(clusters.select("id", "cluster"), "id", "left").select(
        "id", F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("community")))
    writer.release()
    return result
