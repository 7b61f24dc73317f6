"""Market values predicted from what was known before a season began.

Season Y runs from 1 July of Y - 1 to 30 June of Y.  Every player-season with a valuation
and an earlier one is an example; boosted trees learn how far the value moves from the last
known one, by age, position, form, injuries and moves.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.functions.seasons import LATEST_SEASON
from pitchscope.plans.features import season_stats, with_label_season
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.sinks import publish, publish_with
from pitchscope.sources.tables import read_table

#: Statistics of the season before, as features.
FORM = ("nb_on_pitch", "goals", "assists", "minutes_played", "clean_sheets")
NUMBERS = ("last_log", "last_change", "seasons_since", "age", "height", "days_missed", "moves", *FORM)
SEED = 42
#: Predictions are kept to whole cents.
DECIMALS = 2
#: Examples that one task of the fit holds, about.
TASK_EXAMPLES = 200_000


def season_of_day(day):
    """The season that a date lies in: from July on, the one named by the next year."""
    return F.year(day) + (F.month(day) >= 7).cast("int")


def season_values(valuations: DataFrame) -> DataFrame:
    """Per player and season, the latest non-null valuation (ties to the larger) and the two before its season."""
    day = F.date_from_unix_date(F.floor(F.col("date_unix") / 86400).cast("int"))
    newest = F.max(F.struct("date_unix", "value")).alias("newest")
    by_season = Window.partitionBy("player_id").orderBy("season")
    return (valuations.where("player_id IS NOT NULL AND date_unix IS NOT NULL AND value IS NOT NULL")
            .groupBy("player_id", season_of_day(day).alias("season")).agg(newest)
            .select("player_id", "season", F.col("newest.value").alias("value"),
                    F.lag("newest.value").over(by_season).alias("last_value"), F.lag("newest.value", 2).over(by_season).alias("value_before"),
                    F.lag("season").over(by_season).alias("last_season")))


def forecast_examples(valuations: DataFrame, performances: DataFrame, injuries: DataFrame, transfers: DataFrame,
                      profiles: DataFrame) -> DataFrame:
    """All player-seasons with a value and an earlier one, and what was known before each season."""
    following = (F.col("season_year") + 1).alias("season")
    form = season_stats(performances).select("player_id", following, *FORM)
    missed = (with_label_season(injuries).groupBy("player_id", following).agg(F.sum("days_missed").alias("days_missed")))
    moves = (transfers.where("transfer_date IS NOT NULL").select("player_id", "transfer_date", "from_team_id", "to_team_id").distinct()
             .groupBy("player_id", (season_of_day("transfer_date") + 1).alias("season")).agg(F.count("*").alias("moves")))
    people = profiles.select("player_id", "date_of_birth", F.when(F.col("height") > 0, F.col("height")).alias("height"),
                             "position")
    age = F.datediff(F.make_date(F.col("season") - 1, F.lit(7), F.lit(1)), "date_of_birth") / 365.25
    rows = (season_values(valuations).where("last_value IS NOT NULL")
            .join(form, ["player_id", "season"], "left").join(missed, ["player_id", "season"], "left")
            .join(moves, ["player_id", "season"], "left").join(people, "player_id", "left")
            .withColumn("last_log", F.log1p("last_value")).withColumn("seasons_since", F.col("season") - F.col("last_season"))
            .withColumn("last_change", F.col("last_log") - F.log1p("value_before")).withColumn("age", age)
            .withColumn("change", F.log1p("value") - F.col("last_log"))
            .withColumn("position", F.when(F.trim("position") != "", F.col("position")).otherwise("Unknown")))
    return (rows.fillna(25.0, ["age"]).fillna(180.0, ["height"]).fillna(0)
            .select("player_id", "season", "value", "last_value", "change", "position", *[F.col(c).cast("double").alias(c) for c in NUMBERS]))


def market_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predict each player's value in the latest season; writes the fitted model and the predictions."""
    ensure_checkpoint_dir(spark)
    examples = forecast_examples(*(read_table(spark, root, t) for t in (
        "player_market_value", "player_performances", "player_injuries", "transfer_history", "player_profiles"))).checkpoint()
    # The fit then meets the examples in the same order, however the tables are stored.
    known = examples.where(F.col("season") < LATEST_SEASON)
    tasks = known.count() // TASK_EXAMPLES
    many = tasks > spark.sparkContext.defaultParallelism
    known = (known.repartition(tasks, "player_id") if many else known.repartition("player_id")).sortWithinPartitions("player_id", "season")
    model = Pipeline(stages=[
        StringIndexer(inputCol="position", outputCol="place", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="place", outputCol="places"),
        VectorAssembler(inputCols=[*NUMBERS, "places"], outputCol="features"),
        GBTRegressor(labelCol="change", maxIter=20, maxDepth=4, seed=SEED)]).fit(known)
    publish_with(spark, "market_value_model", root, model.save)
    predicted = F.greatest(F.round(F.expm1(F.col("last_log") + F.col("prediction")), DECIMALS), F.lit(0.0))
    asked = model.transform(examples.where(F.col("season") == LATEST_SEASON))
    return publish(spark, asked.select("player_id", F.col("value").alias("actual"), F.col("last_value").alias("previous_value"),
                                       predicted.alias("predicted")), "market_value_forecast", root)
