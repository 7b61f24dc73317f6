"""Forecasts of coming transfers: with the stored neighbour model, and with a class-weighted one."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.operators.knn import knn_join, vote
from pitchscope.plans.features import FEATURE_COLUMNS, target_and_cutoff, trailing_features
from pitchscope.plans.transfer_model import MODEL_TABLE, load_model, prepare, scale_vectors, split_table, store_model
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.sinks import publish, publish_with, published
from pitchscope.sources.tables import read_table

#: Scores are kept to so many decimals, beyond which sums depend on the order of their parts.
SCORE_DECIMALS = 9


def next_window_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Score every player's newest features with the stored neighbour model; writes the forecast.

    The model is fitted and stored only if there is none yet.  Its own means and deviations
    scale the features, which reach one season further than those it was fitted on.
    """
    if published(spark, MODEL_TABLE, root) is None:
        store_model(spark, root, prepare(spark, root))
    model, scaler, k = load_model(spark, root)
    season = target_and_cutoff(read_table(spark, root, "transfer_history"))[0]
    newest = trailing_features(*(read_table(spark, root, t) for t in (
        "player_performances", "player_injuries", "player_national_performances")), season)
    players = newest.select(F.col("player_id").alias("id"), F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))
    found = knn_join(spark, scale_vectors(players, scaler), model.select("id", "label", "features"), k).checkpoint()
    shares = found.groupBy("id").agg(F.avg("neighbour_label").alias("transfer_score"))
    forecast = (players.select("id").join(shares, "id", "left").join(vote(found, tie="smallest"), "id", "left")
                .select(F.col("id").alias("player_id"), F.lit(season + 1).alias("season"), "transfer_score", "predicted"))
    return publish(spark, forecast, "next_window_forecast", root)


def _signed_log(values):
    """Long-tailed totals on a logarithmic scale."""
    return F.transform(values, lambda x: F.signum(x) * F.log1p(F.abs(x)))


def fit_balanced(train: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on ``label`` and ``features`` in which both labels weigh the same in total."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for label, count in counts.items():
        weight = F.when(F.col("label") == label, sum(counts.values()) / (len(counts) * count)).otherwise(weight)
    rows = train.select(F.col("label").cast("double").alias("label"), array_to_vector(_signed_log("features")).alias("features"), weight.alias("weight"))
    return LogisticRegression(weightCol="weight", regParam=0.01, maxIter=100, tol=1e-9).fit(rows)


def balanced_scores(split: DataFrame) -> tuple[LogisticRegressionModel, DataFrame]:
    """Fit on the train rows of ``split`` (id, label, split, features) and score all others."""
    # Sums in the fit have their parts in the same order, however the input is stored.
    train = split.where("split = 'train'").repartition("id").sortWithinPartitions("id")
    model = fit_balanced(train.select("label", "features"))
    asked = split.where("split != 'train'").select("id", "split", "label", array_to_vector(_signed_log("features")).alias("features"))
    score = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    scored = model.transform(asked).select("id", "split", F.col("label").cast("int").alias("label"), score.alias("score"))
    return model, scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def balanced_transfer_model(spark: SparkSession, root: str) -> DataFrame:
    """Transfer scores of all validation and test players by a class-weighted model; writes model and predictions."""
    ensure_checkpoint_dir(spark)
    model, scored = balanced_scores(split_table(spark, root))
    publish_with(spark, "balanced_transfer_classifier", root, model.save)
    return publish(spark, scored, "balanced_transfer_predictions", root)
