"""Player tiers: k-means on standardized career features, named by performance.

A run builds the career features, keeps active players (positive feature
sum), z-scores ten features with the population deviation, seeds k-means++
(k=5, seed 42), iterates Lloyd's algorithm (at most 20 iterations,
tolerance 1e-4), and names clusters Elite, Star, Reliable Player, Squad
Player and Low Impact by a score over five unscaled career means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.operators import cluster_scores
from pitchscope.operators.kmeans import KMeansResult, assign, feature_columns, kmeans_fit
from pitchscope.operators.pca import fit_pca, project
from pitchscope.operators.quantiles import exact_quantiles
from pitchscope.operators.relational import filter_active
from pitchscope.operators.scaling import Standardizer, fit_standardizer
from pitchscope.operators.neighbour_graph import neighbour_graph
from pitchscope.plans.features import career_feature_table
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.sinks import publish, publish_with
from pitchscope.sources.vectors import read_vectors, write_vectors

# The ten clustering features, in vector order.
CLUSTER_FEATURES = ("nb_on_pitch_total", "minutes_played_total", "goals_total", "assists_total",
                    "penalty_goals_total", "clean_sheets_total", "goals_conceded_total",
                    "yellow_cards_total", "national_matches_total", "national_goals_total")
# Tier names from the best score to the worst.
TIER_NAMES = ("Elite", "Star", "Reliable Player", "Squad Player", "Low Impact")
# Unscaled career means that make up a cluster's score: (output name, total column).
RANKING_MEANS = (("mean_goals", "goals_total"), ("mean_assists", "assists_total"),
                 ("mean_appearances", "nb_on_pitch_total"), ("mean_minutes", "minutes_played_total"),
                 ("mean_national_matches", "national_matches_total"))
# Unscaled totals carried into the tier table.
TIER_TOTALS = ("goals_total", "assists_total", "nb_on_pitch_total", "minutes_played_total",
               "national_matches_total", "national_goals_total")
X = feature_columns(len(CLUSTER_FEATURES))


def active_career_features(career: DataFrame) -> DataFrame:
    return filter_active(career, CLUSTER_FEATURES)


def standardized_points(career: DataFrame) -> tuple[DataFrame, Standardizer]:
    """Active players with unscaled totals and z-scored features ``x0..x9``."""
    active = active_career_features(career).select(
        "player_id", "player_slug", *sorted(set(CLUSTER_FEATURES) | set(TIER_TOTALS)))
    st = fit_standardizer(active, CLUSTER_FEATURES)
    return active.withColumns(dict(zip(X, st.expressions()))), st


@dataclass
class TierRun:
    points: DataFrame        # player_id, player_slug, unscaled totals, x0..x9
    model: KMeansResult
    k: int

    def assigned(self) -> DataFrame:
        return assign(self.points, "player_id", X, self.model.centroids).drop("_d2")


def load_points(spark: SparkSession, root: str) -> DataFrame:
    """Standardized active players, checkpointed so iterations reuse them."""
    ensure_checkpoint_dir(spark)
    points, _ = standardized_points(career_feature_table(spark, root))
    return points.checkpoint(eager=True)


def fit_tiers(spark: SparkSession, root: str, k: int = 5, max_iter: int = 20,
              tol: float = 1e-4, seed: int = 42) -> TierRun:
    if k > len(TIER_NAMES):
        raise ValueError(f"only {len(TIER_NAMES)} tier names exist; k={k} is too large")
    points = load_points(spark, root)
    # The iterations only need the id and the ten coordinates; keep those in memory.
    narrow = points.select("player_id", *X).cache()
    model = kmeans_fit(narrow, "player_id", X, k=k, max_iter=max_iter, tol=tol, seed=seed)
    narrow.unpersist()
    return TierRun(points, model, k)


def _vector(cols) -> F.Column:
    return F.array(*[F.col(c) for c in cols])


# ---------------------------------------------------------------- jobs

def standardized_career_features(spark: SparkSession, root: str) -> DataFrame:
    """Active players' ten career features, z-scored with the population deviation."""
    points, _ = standardized_points(career_feature_table(spark, root))
    return points.select("player_id", _vector(X).alias("features"))


def similar_players(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every active player, the ``k`` players with the most similar standardized career features."""
    points = standardized_career_features(spark, root).withColumnRenamed("player_id", "id")
    return neighbour_graph(points, k).withColumnRenamed("id", "player_id")


def cluster_input_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the clustering matrix as id-first headerless TSV and read it back."""
    feats = standardized_career_features(spark, root)
    path = publish_with(spark, "cluster_input", root,
                        lambda folder: write_vectors(feats, "player_id", "features", folder))
    return read_vectors(spark, path, id_first=True).withColumnRenamed("id", "player_id")


def kmeans_seeds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The k-means++ seeds: cluster id in drawing order, player and features."""
    from pitchscope.operators.kmeans import kmeans_pp_seeds
    points = load_points(spark, root)
    ids, seeds = kmeans_pp_seeds(points, "player_id", X, k, seed)
    return spark.createDataFrame(
        [(j, int(i), [float(v) for v in s]) for j, (i, s) in enumerate(zip(ids, seeds))],
        "cluster_id int, player_id long, features array<double>")


def _trace_frame(spark: SparkSession, model: KMeansResult) -> DataFrame:
    rows = [(it, j, [float(v) for v in c], model.shifts[it])
            for it, cents in enumerate(model.history) for j, c in enumerate(cents)]
    return spark.createDataFrame(
        rows, "iteration int, cluster_id int, centroid array<double>, max_shift double")


def kmeans_trace(spark: SparkSession, root: str) -> DataFrame:
    """Centroids of every iteration from the seeds to convergence, with the largest shift."""
    return _trace_frame(spark, fit_tiers(spark, root).model)


def ranking_frame(assigned: DataFrame) -> DataFrame:
    """Per non-empty cluster: size, five unscaled means, min-max score and tier name."""
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in RANKING_MEANS])
    everything = Window.partitionBy()
    scaled = []
    for name, _ in RANKING_MEANS:
        lo, hi = F.min(name).over(everything), F.max(name).over(everything)
        scaled.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.col(name) - lo) / (hi - lo)))
    score = scaled[0]
    for s in scaled[1:]:
        score = score + s
    ranked = stats.withColumn("score", score).withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("cluster_id"))))
    names = F.array(*[F.lit(n) for n in TIER_NAMES])
    return ranked.select(
        "cluster_id", "players", *[name for name, _ in RANKING_MEANS], "score",
        F.element_at(names, F.col("_pos")).alias("player_label"))


def tier_table(run: TierRun) -> DataFrame:
    assigned = run.assigned().cache()
    ranking = ranking_frame(assigned)
    labels = F.broadcast(ranking.select("cluster_id", "player_label"))
    return assigned.join(labels, "cluster_id", "left").select(
        "player_id", "player_slug", "cluster_id", "player_label", *TIER_TOTALS)


def _centroid_frame(spark: SparkSession, run: TierRun) -> DataFrame:
    return spark.createDataFrame(
        [(j, [float(v) for v in c]) for j, c in enumerate(run.model.centroids)],
        "cluster_id int, centroid array<double>")


def player_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Active players with their cluster and tier name; writes the tiers and centroids."""
    run = fit_tiers(spark, root)
    tiers = publish(spark, tier_table(run), "player_tiers", root)
    publish(spark, _centroid_frame(spark, run), "player_tier_centroids", root)
    return tiers


def tier_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's size, unscaled means, score and tier name."""
    return ranking_frame(fit_tiers(spark, root).assigned())


def tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Players and share of each tier, with the number of Lloyd iterations run."""
    run = fit_tiers(spark, root)
    tiers = tier_table(run)
    counts = tiers.groupBy("player_label").agg(F.count(F.lit(1)).alias("players")).cache()
    total = counts.agg(F.sum("players")).first()[0] or 0
    return counts.select("player_label", "players",
                         (F.lit(100.0) * F.col("players") / F.lit(float(total))).alias("percent"),
                         F.lit(run.model.iterations).cast("int").alias("iterations"))


def centroid_profile(spark: SparkSession, root: str) -> DataFrame:
    """Tier by feature table of the final standardized centroid values."""
    run = fit_tiers(spark, root)
    ranking = ranking_frame(run.assigned()).select("cluster_id", "player_label")
    cents = _centroid_frame(spark, run)
    names = F.array(*[F.lit(n) for n in CLUSTER_FEATURES])
    long = cents.select("cluster_id", F.posexplode("centroid").alias("_i", "value"))
    return (long.join(F.broadcast(ranking), "cluster_id", "inner")
            .select("player_label", (F.col("_i") + 1).cast("int").alias("feature_index"),
                    F.element_at(names, F.col("_i") + 1).alias("feature"), "value"))


def cluster_quality(spark: SparkSession, root: str, sample_size: int = 10_000,
                    seed: int = 42) -> DataFrame:
    """Silhouette (seeded sample), Davies-Bouldin and Calinski-Harabasz of the tiers."""
    run = fit_tiers(spark, root)
    assigned = run.assigned().cache()
    means = cluster_scores.cluster_means(assigned, X)
    disp = cluster_scores.dispersion(assigned, X, means)
    sil = cluster_scores.silhouette(
        spark, assigned.select("player_id", "cluster_id", _vector(X).alias("features"))
        .withColumnRenamed("player_id", "id"), run.k, sample_size, seed)
    return spark.createDataFrame(
        [(sil, cluster_scores.davies_bouldin(means, disp),
          cluster_scores.calinski_harabasz(means, disp))],
        "silhouette double, davies_bouldin double, calinski_harabasz double")


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Two leading principal components of the standardized features."""
    points = load_points(spark, root)
    model = fit_pca(points, X)
    out = project(points, X, model, 2)
    return out.select("player_id", "pc1", "pc2",
                      F.lit(float(model.explained[0])).alias("explained_1"),
                      F.lit(float(model.explained[1])).alias("explained_2"))


def _by_feature_index(values) -> F.Column:
    """The number of each feature, looked up by the row's 1-based feature index."""
    entries = [x for i, v in enumerate(values) for x in (F.lit(i + 1), F.lit(v).cast("double"))]
    return F.element_at(F.create_map(*entries), F.col("feature_index"))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the ten raw features."""
    ensure_checkpoint_dir(spark)
    # Checkpointed once: the quantile passes and the summary all read the same ten columns.
    active = (active_career_features(career_feature_table(spark, root))
              .select(*CLUSTER_FEATURES).checkpoint(eager=True))
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("feature_index"), F.lit(c).alias("feature"),
                               F.col(c).cast("double").alias("value"))
                      for i, c in enumerate(CLUSTER_FEATURES)])
    long = active.select(F.explode(pairs).alias("p")).select("p.*")
    # Quartiles by distributed rank selection; the ten rows then look them up by index.
    quartiles = exact_quantiles(active, list(CLUSTER_FEATURES), (0.25, 0.5, 0.75))
    lookup = [_by_feature_index([quartiles[c][j] for c in CLUSTER_FEATURES]) for j in range(3)]
    return (long.groupBy("feature_index", "feature")
            .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                 F.max("value").alias("max"))
            .select(F.col("feature_index").cast("int"), "feature", "count", "mean", "std", "min",
                    lookup[0].alias("p25"), lookup[1].alias("p50"), lookup[2].alias("p75"),
                    "max"))
