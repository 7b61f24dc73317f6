"""From raw header CSV to the tables that the tier and the transfer model read.

Both models need only a light cleaning: a few columns, their types, and a season per row.
Repeated rows stay, and nothing is imputed or clipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pitchscope.functions.text import normalize_whitespace
from pitchscope.operators.aggregates import distinct_counts
from pitchscope.operators.relational import spread
from pitchscope.plans.features import (FIRST_MODEL_SEASON, INJURY_METRICS, METRICS, with_label_season,
                                       with_transfer_season)
from pitchscope.session import run_concurrently
from pitchscope.sources.csv import read_csv_as, write_csv
from pitchscope.sources.sinks import publish, publish_with
from pitchscope.sources.tables import declared_schema, read_table

TIERS, TRANSFERS = "tiers", "transfers"
MODEL_SOURCES = ("player_profiles", "transfer_history", "player_performances", "player_national_performances",
                 "player_injuries")


def model_tables(raw: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """The prepared tables by (model, table); the transfer model starts with its first season."""
    players = raw["player_profiles"].select("player_id", normalize_whitespace("player_slug").alias("player_slug"))
    moves = with_transfer_season(raw["transfer_history"])
    seasons = with_label_season(raw["player_performances"]).select("player_id", "season_year", *METRICS)
    caps = raw["player_national_performances"].select("player_id", "matches", "goals")
    injuries = with_label_season(raw["player_injuries"]).select("player_id", "season_year", *INJURY_METRICS)
    return {
        (TIERS, "player_profiles"): players,
        (TIERS, "transfer_history"): moves.select("player_id", "transfer_date", "season_id", "from_team_id", "to_team_id"),
        (TIERS, "player_performances"): seasons,
        (TIERS, "player_national_performances"): caps,
        (TRANSFERS, "player_profiles"): players,
        (TRANSFERS, "transfer_history"): moves.where(F.col("season_id") >= FIRST_MODEL_SEASON)
                                              .select("player_id", "transfer_date", "season_id"),
        (TRANSFERS, "player_performances"): seasons.where(F.col("season_year") >= FIRST_MODEL_SEASON),
        (TRANSFERS, "player_national_performances"): caps,
        (TRANSFERS, "player_injuries"): injuries.where(F.col("season_year") >= FIRST_MODEL_SEASON),
    }


def column_summary(df: DataFrame, model: str, table: str) -> DataFrame:
    """Per column: type, rows, nulls, distinct values and, for numbers, their sum."""
    distinct = distinct_counts(df)
    numeric = [isinstance(f.dataType, NumericType) for f in df.schema]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.count_if(F.col(f.name).isNull()).alias("nulls"),
                 F.lit(distinct[i]).cast("bigint").alias("distinct_values"),
                 (F.sum(F.col(f.name).cast("double")) if number else F.lit(None).cast("double")).alias("total")).alias(f"c{i}")
        for i, (f, number) in enumerate(zip(df.schema, numeric, strict=True))])
    columns = F.explode(F.array(*[f"c{i}" for i in range(len(numeric))]))
    return totals.select("rows", columns.alias("c")).select(
        F.lit(model).alias("model"), F.lit(table).alias("table_name"), "c.column_name", "c.data_type", "rows",
        "c.nulls", "c.distinct_values", "c.total")


def prepare_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """Turn the raw tables into header CSV, prepare both models' tables from that, and sum them up."""
    def from_csv(name: str) -> tuple[str, DataFrame]:
        folder = publish_with(spark, f"raw_csv/{name}", root, lambda f: write_csv(spread(read_table(spark, root, name)), f))
        return name, read_csv_as(spark, folder, declared_schema(name))

    prepared = model_tables(dict(run_concurrently(from_csv, MODEL_SOURCES)))
    summaries = run_concurrently(
        lambda key: column_summary(publish(spark, prepared[key], f"model_tables/{key[0]}/{key[1]}", root), *key), list(prepared))
    return reduce(DataFrame.unionByName, summaries)
