"""Community, role and group queries on the follow graph.

Declared communities are the accounts' home groups; a vertex without an
accounts row or without a home group is a community of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import communities, roles
from plexus.operators.degree import degrees
from plexus.operators.pagerank import pagerank as pagerank_op
from plexus.operators.refinement import refine
from plexus.operators.skew import heavy_keys, join_spread
from plexus.plans import inputs
from plexus.plans.centrality import PAGERANK_SQL
from plexus.plans.parallel import run_together
from plexus.plans.clustering import SIMPLE_CTE
from plexus.plans.structure import FOLLOW_EDGES_CTE
from plexus.session import output_path
from plexus.sources import sinks


def home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, community)``: every account's declared home group (null when none)."""
    return inputs.accounts(spark, data_dir).select(F.col("user_id").alias("id"),
                                                   F.col("home_group").alias("community"))


# Home-group communities in DuckDB: a string key, 's<id>' for one-vertex communities.
HOME_CTE = f"""{SIMPLE_CTE},
nb AS (SELECT lo AS id, hi AS nbr FROM s UNION ALL SELECT hi, lo FROM s),
hc AS (SELECT v.id, a.home_group AS community FROM v LEFT JOIN accounts a ON a.user_id = v.id),
ck AS (SELECT id, community, CASE WHEN community IS NULL THEN 's' || CAST(id AS VARCHAR)
                                  ELSE 'g' || CAST(community AS VARCHAR) END AS ckey FROM hc),
kk AS (SELECT v.id, COALESCE(k.k, 0) AS k FROM v LEFT JOIN k USING (id))"""


def _modularity_sql(prefix: str) -> str:
    return f"""WITH {prefix},
tot AS (SELECT ckey, CAST(SUM(k) AS DOUBLE) AS kt FROM kk JOIN ck USING (id) GROUP BY ckey),
lab AS (SELECT a.ckey AS cl, b.ckey AS ch FROM s JOIN ck a ON a.id = s.lo JOIN ck b ON b.id = s.hi),
mm AS (SELECT CAST(COUNT(*) AS DOUBLE) AS m,
              CAST(COUNT(*) FILTER (WHERE cl = ch) AS DOUBLE) AS inside FROM lab)
SELECT CASE WHEN m > 0 THEN inside / m - (SELECT SUM(kt * kt) FROM tot) / (4.0 * m * m) END
         AS modularity,
       (SELECT COUNT(*) FROM tot) AS num_communities
FROM mm"""


def group_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the declared home-group partition."""
    return communities.modularity(inputs.follow_edges(spark, data_dir),
                                  home_groups(spark, data_dir))


GROUP_MODULARITY_SQL = _modularity_sql(HOME_CTE)


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities from five synchronous label-propagation rounds."""
    return communities.label_propagation(spark, inputs.follow_edges(spark, data_dir), 5)


def _label_propagation_ctes(rounds: int) -> str:
    parts = [SIMPLE_CTE, "nb AS (SELECT lo AS id, hi AS nbr FROM s UNION ALL SELECT hi, lo FROM s)",
             "l0 AS MATERIALIZED (SELECT id, id AS label FROM v)"]
    for i in range(1, rounds + 1):
        parts.append(f"""l{i} AS MATERIALIZED (
  SELECT id, label FROM (
    SELECT id, label, ROW_NUMBER() OVER (PARTITION BY id ORDER BY n DESC, label) AS rn
    FROM (SELECT id, label, COUNT(*) AS n FROM (
            SELECT nb.id, p.label FROM nb JOIN l{i - 1} p ON p.id = nb.nbr
            UNION ALL SELECT id, label FROM l{i - 1}) GROUP BY id, label))
  WHERE rn = 1)""")
    return ",\n".join(parts)


LABEL_PROPAGATION_SQL = f"WITH {_label_propagation_ctes(5)}\nSELECT id, label AS community FROM l5"


def label_propagation_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the label-propagation partition."""
    edges = inputs.follow_edges(spark, data_dir)
    return communities.modularity(edges, communities.label_propagation(spark, edges, 5))


LABEL_PROPAGATION_MODULARITY_SQL = _modularity_sql(
    _label_propagation_ctes(5) + """,
ck AS (SELECT id, label AS community, 'g' || CAST(label AS VARCHAR) AS ckey FROM l5),
kk AS (SELECT v.id, COALESCE(k.k, 0) AS k FROM v LEFT JOIN k USING (id))""")


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities by multi-level modularity optimisation."""
    return communities.louvain(spark, inputs.follow_edges(spark, data_dir))


def within_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-home-group degree z-score of every vertex."""
    return roles.within_zscore(inputs.follow_edges(spark, data_dir), home_groups(spark, data_dir))


ZSCORE_CTE = f"""{HOME_CTE},
inside AS (SELECT nb.id, COUNT(*) AS wd FROM nb JOIN ck a ON a.id = nb.id
           JOIN ck b ON b.id = nb.nbr WHERE a.ckey = b.ckey GROUP BY nb.id),
pv AS (SELECT ck.id, ck.community, ck.ckey, COALESCE(inside.wd, 0) AS wd
       FROM ck LEFT JOIN inside USING (id)),
st AS (SELECT ckey, AVG(CAST(wd AS DOUBLE)) AS mu, STDDEV_POP(CAST(wd AS DOUBLE)) AS sd
       FROM pv GROUP BY ckey),
zs AS (SELECT id, community, CAST(wd AS BIGINT) AS within_degree,
              CASE WHEN sd > 0 THEN (wd - mu) / sd ELSE 0.0 END AS z FROM pv JOIN st USING (ckey)),
pc AS (SELECT nb.id, b.ckey, COUNT(*) AS kc FROM nb JOIN ck b ON b.id = nb.nbr GROUP BY nb.id, b.ckey),
ps AS (SELECT id, SUM(kc * kc) AS sq, SUM(kc) AS kt FROM pc GROUP BY id),
pp AS (SELECT v.id, CAST(COALESCE(ps.kt, 0) AS BIGINT) AS degree,
              CASE WHEN ps.kt > 0 THEN 1.0 - CAST(sq AS DOUBLE) / (CAST(kt AS DOUBLE) * kt)
                   ELSE 0.0 END AS p
       FROM v LEFT JOIN ps USING (id)),
nr AS (SELECT zs.id, zs.community, ROUND(zs.z, 6) AS z, ROUND(pp.p, 6) AS p
       FROM zs JOIN pp USING (id)),
roles AS (SELECT id, community, z, p,
  CASE WHEN z >= 2.5 AND p <= 0.30 THEN 'R5' WHEN z >= 2.5 AND p <= 0.75 THEN 'R6'
       WHEN z >= 2.5 THEN 'R7' WHEN p <= 0.05 THEN 'R1' WHEN p <= 0.62 THEN 'R2'
       WHEN p <= 0.80 THEN 'R3' ELSE 'R4' END AS role FROM nr)"""

WITHIN_GROUP_ZSCORE_SQL = f"WITH {ZSCORE_CTE}\nSELECT id, community, within_degree, z FROM zs"


def participation_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation coefficient of every vertex over home groups."""
    return roles.participation(inputs.follow_edges(spark, data_dir), home_groups(spark, data_dir))


PARTICIPATION_COEFFICIENT_SQL = f"WITH {ZSCORE_CTE}\nSELECT id, degree, p FROM pp"


def node_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role R1..R7 of every vertex under the home groups."""
    return roles.node_roles(inputs.follow_edges(spark, data_dir), home_groups(spark, data_dir))


NODE_ROLES_SQL = f"WITH {ZSCORE_CTE}\nSELECT id, community, z, p, role FROM roles"


def influence_scores(spark: SparkSession, edges: DataFrame, by: str) -> DataFrame:
    """``(id, score)``: whole-graph PageRank or total degree."""
    if by == "pagerank":
        return pagerank_op(spark, edges).select("id", F.col("pagerank").alias("score"))
    if by == "degree":
        return degrees(edges).select("id", F.col("degree").cast("double").alias("score"))
    raise ValueError(f"unknown ranking {by!r}; use 'pagerank' or 'degree'")


def influencer_roles(spark: SparkSession, data_dir: str, k: int = 10,
                     by: str = "pagerank") -> DataFrame:
    """The k most influential accounts marked leader, bridge or member."""
    edges = inputs.follow_edges(spark, data_dir)
    scores, r = run_together(
        lambda: influence_scores(spark, edges, by),
        lambda: sinks.write_and_reload(spark, roles.node_roles(edges, home_groups(spark, data_dir)),
                                       output_path(spark, "roles")))
    return roles.influencer_roles(scores, r, k)


INFLUENCER_ROLES_SQL = f"""WITH {ZSCORE_CTE},
pr AS ({PAGERANK_SQL}),
top AS (SELECT id, pagerank AS score,
               ROW_NUMBER() OVER (ORDER BY ROUND(pagerank, 9) DESC, id) AS position
        FROM pr ORDER BY ROUND(pagerank, 9) DESC, id LIMIT 10)
SELECT top.id, top.score, roles.z, roles.p, roles.role,
       CASE WHEN roles.role = 'R5' THEN 'leader'
            WHEN roles.role IN ('R3', 'R4', 'R6', 'R7') THEN 'bridge' ELSE 'member' END AS kind,
       CAST(top.position AS INTEGER) AS position
FROM top LEFT JOIN roles USING (id)"""


INFLUENCER_ROLE_STUDY_SQL = f"""WITH {ZSCORE_CTE},
pr AS ({PAGERANK_SQL}),
kk_all AS (SELECT id, COUNT(*) AS degree FROM (SELECT src AS id FROM e UNION ALL
           SELECT dst FROM e) GROUP BY id),
sc AS (SELECT 'pagerank' AS ranking, id, pagerank AS score FROM pr
       UNION ALL SELECT 'degree', id, CAST(degree AS DOUBLE) FROM kk_all),
top AS (SELECT ranking, id FROM (
          SELECT ranking, id, ROW_NUMBER() OVER (PARTITION BY ranking
                                                 ORDER BY ROUND(score, 9) DESC, id) AS position
          FROM sc) WHERE position <= 100),
kinds AS (SELECT t.ranking, CASE WHEN r.role = 'R5' THEN 'leader'
                                 WHEN r.role IN ('R3', 'R4', 'R6', 'R7') THEN 'bridge'
                                 ELSE 'member' END AS kind
          FROM top t LEFT JOIN roles r USING (id)),
ranked AS (SELECT ranking, COUNT(*) AS n FROM top GROUP BY ranking),
grid AS (SELECT * FROM (VALUES ('pagerank'), ('degree')) a(ranking),
                       (VALUES ('leader'), ('bridge'), ('member')) b(kind))
SELECT g.ranking, g.kind, CAST(COUNT(k.kind) AS BIGINT) AS accounts,
       CASE WHEN MAX(r.n) > 0 THEN CAST(COUNT(k.kind) AS DOUBLE) / MAX(r.n) END AS share
FROM grid g LEFT JOIN kinds k ON k.ranking = g.ranking AND k.kind = g.kind
LEFT JOIN ranked r ON r.ranking = g.ranking
GROUP BY g.ranking, g.kind"""


def detected_influencer_roles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k PageRank accounts' roles when communities come from Louvain."""
    edges = inputs.follow_edges(spark, data_dir)
    detected = communities.louvain(spark, edges)
    r = roles.node_roles(edges, detected)
    return roles.influencer_roles(influence_scores(spark, edges, "pagerank"), r, k)


def _role_study(spark: SparkSession, edges: DataFrame, groups: DataFrame, k: int, out: str) -> DataFrame:
    """Write the per-vertex roles, both top-k tables and the kind counts under ``out``; return the counts."""
    role_table = sinks.write_and_reload(spark, roles.node_roles(edges, groups), f"{out}/roles")
    counts = []
    for by in ("pagerank", "degree"):
        top = sinks.write_and_reload(
            spark, roles.influencer_roles(influence_scores(spark, edges, by), role_table, k),
            f"{out}/top_{by}")
        ranked = top.agg(F.count("*").alias("ranked"))
        counts.append(roles.kind_counts(top, by, F.lit(ranked.first()["ranked"])))
    result = counts[0].unionByName(counts[1])
    return sinks.write_and_reload(spark, result, f"{out}/kind_counts")


def influencer_role_study(spark: SparkSession, data_dir: str, k: int = 100,
                          out_dir: str | None = None) -> DataFrame:
    """How many of the top-k accounts by PageRank and by degree lead or bridge the home groups."""
    return _role_study(spark, inputs.follow_edges(spark, data_dir), home_groups(spark, data_dir), k,
                       out_dir or output_path(spark, "influencer-study"))


def influencer_role_study_detected(spark: SparkSession, data_dir: str, k: int = 100,
                                   out_dir: str | None = None) -> DataFrame:
    """The same counts for communities detected from the follows alone."""
    edges = inputs.follow_edges(spark, data_dir)
    return _role_study(spark, edges, refine(spark, edges, communities.louvain(spark, edges)), k,
                       out_dir or output_path(spark, "influencer-study-detected"))


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, internal, outgoing and incoming follows, and degree mass per home group."""
    edges = inputs.follow_edges(spark, data_dir)
    accounts = inputs.accounts(spark, data_dir)
    homes = accounts.select(F.col("user_id").alias("id"), F.col("home_group").alias("g"))
    labelled = (edges
                .join(homes.select(F.col("id").alias("src"), F.col("g").alias("gs")), "src", "left")
                .join(homes.select(F.col("id").alias("dst"), F.col("g").alias("gd")), "dst", "left"))
    same = F.col("gs").isNotNull() & (F.col("gs") == F.col("gd"))
    differ = ~F.coalesce(F.col("gs") == F.col("gd"), F.lit(False))
    flows = labelled.select(F.inline(F.array(
        F.struct(F.when(same, F.col("gs")).alias("g"), F.lit(1).alias("i"), F.lit(0).alias("o"),
                 F.lit(0).alias("n")),
        F.struct(F.when(differ, F.col("gs")).alias("g"), F.lit(0).alias("i"),
                 F.lit(1).alias("o"), F.lit(0).alias("n")),
        F.struct(F.when(differ, F.col("gd")).alias("g"), F.lit(0).alias("i"),
                 F.lit(0).alias("o"), F.lit(1).alias("n")))))
    per_group = (flows.where(F.col("g").isNotNull()).groupBy("g")
                 .agg(F.sum("i").alias("internal_edges"), F.sum("o").alias("outgoing_edges"),
                      F.sum("n").alias("incoming_edges")))
    member_deg = (homes.where(F.col("g").isNotNull())
                  .join(degrees(edges).select("id", "degree"), "id", "left")
                  .groupBy("g").agg(F.count("*").alias("members"),
                                    F.sum(F.coalesce("degree", F.lit(0))).alias("degree_sum")))
    groups = inputs.groups(spark, data_dir).select(F.col("group_id").alias("g"), "title")
    return (groups.join(member_deg, "g", "left").join(per_group, "g", "left")
            .select(F.col("g").alias("group_id"), "title",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("members", "internal_edges", "outgoing_edges", "incoming_edges",
                                "degree_sum")]))


GROUP_SUMMARY_SQL = f"""WITH {FOLLOW_EDGES_CTE},
d AS (SELECT id, SUM(c) AS degree FROM (SELECT src AS id, 1 AS c FROM e
      UNION ALL SELECT dst, 1 FROM e) GROUP BY id),
le AS (SELECT a.home_group AS gs, b.home_group AS gd FROM e
       LEFT JOIN accounts a ON a.user_id = e.src LEFT JOIN accounts b ON b.user_id = e.dst),
fl AS (SELECT gs AS g, 1 AS i, 0 AS o, 0 AS n FROM le WHERE gs IS NOT NULL AND gs = gd
       UNION ALL SELECT gs, 0, 1, 0 FROM le WHERE gs IS NOT NULL AND gs IS DISTINCT FROM gd
       UNION ALL SELECT gd, 0, 0, 1 FROM le WHERE gd IS NOT NULL AND gs IS DISTINCT FROM gd),
pg AS (SELECT g, SUM(i) AS i, SUM(o) AS o, SUM(n) AS n FROM fl GROUP BY g),
md AS (SELECT a.home_group AS g, COUNT(*) AS members, SUM(COALESCE(d.degree, 0)) AS ds
       FROM accounts a LEFT JOIN d ON d.id = a.user_id WHERE a.home_group IS NOT NULL
       GROUP BY a.home_group)
SELECT gr.group_id, gr.title, CAST(COALESCE(md.members, 0) AS BIGINT) AS members,
       CAST(COALESCE(pg.i, 0) AS BIGINT) AS internal_edges,
       CAST(COALESCE(pg.o, 0) AS BIGINT) AS outgoing_edges,
       CAST(COALESCE(pg.n, 0) AS BIGINT) AS incoming_edges,
       CAST(COALESCE(md.ds, 0) AS BIGINT) AS degree_sum
FROM groups gr LEFT JOIN md ON md.g = gr.group_id LEFT JOIN pg ON pg.g = gr.group_id"""


def group_edge_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow rows and distinct account pairs between every pair of home groups."""
    edges = inputs.follow_edges(spark, data_dir)
    homes = (inputs.accounts(spark, data_dir).where(F.col("home_group").isNotNull())
             .select(F.col("user_id").alias("id"), F.col("home_group").alias("g")))
    labelled = edges
    for end in ("src", "dst"):
        of_end = homes.select(F.col("id").alias(end), F.col("g").alias(f"{end}_group"))
        labelled = join_spread(labelled, of_end, end, heavy_keys(edges, end))
    return (labelled.groupBy("src_group", "dst_group")
            .agg(F.count("*").alias("edges"),
                 F.count_distinct("src", "dst").alias("accounts_pairs")))


GROUP_EDGE_MATRIX_SQL = f"""WITH {FOLLOW_EDGES_CTE}
SELECT a.home_group AS src_group, b.home_group AS dst_group, COUNT(*) AS edges,
       COUNT(DISTINCT (e.src, e.dst)) AS accounts_pairs
FROM e JOIN accounts a ON a.user_id = e.src JOIN accounts b ON b.user_id = e.dst
WHERE a.home_group IS NOT NULL AND b.home_group IS NOT NULL
GROUP BY a.home_group, b.home_group"""


def spectral_communities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Communities by power iteration (spectral) clustering of the simple follow graph."""
    from plexus.operators.learning import spectral_clusters
    return spectral_clusters(inputs.follow_edges(spark, data_dir), k)


def spam_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam or bot scores of unreviewed accounts from graph features and moderator labels."""
    from plexus.operators.learning import spam_scores
    return spam_scores(inputs.follows(spark, data_dir), inputs.accounts(spark, data_dir))


def community_bridge_accounts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three members of every home group with the most links to other communities."""
    return roles.bridge_accounts(inputs.follow_edges(spark, data_dir),
                                 home_groups(spark, data_dir), k)


COMMUNITY_BRIDGE_ACCOUNTS_SQL = f"""WITH {HOME_CTE},
pc AS (SELECT nb.id, b.ckey AS nck, COUNT(*) AS kc FROM nb JOIN ck b ON b.id = nb.nbr
       GROUP BY nb.id, b.ckey),
sm AS (SELECT ck.id, ck.community, CAST(SUM(CASE WHEN pc.nck <> ck.ckey THEN kc ELSE 0 END)
              AS BIGINT) AS external_links, CAST(SUM(kc) AS BIGINT) AS degree
       FROM pc JOIN ck USING (id) GROUP BY ck.id, ck.community),
rk AS (SELECT community AS group_id, id, external_links, degree,
              ROW_NUMBER() OVER (PARTITION BY community ORDER BY external_links DESC, id)
                AS position
       FROM sm WHERE community IS NOT NULL AND external_links > 0)
SELECT group_id, id, external_links, degree, CAST(position AS INTEGER) AS position
FROM rk WHERE position <= 3"""
