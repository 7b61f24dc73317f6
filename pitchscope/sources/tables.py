"""The raw football tables: declared schemas and readers.

Each table is one Parquet file ``<root>/<name>.parquet``.  Readers apply the
declared schema, so a job always sees the documented names and types, and a
missing input fails with an error that names the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

# Declared columns and types of the eight raw tables, as the scraper delivers them.
TABLE_SCHEMAS: dict[str, str] = {
    "team_details": (
        "club_id BIGINT, club_slug STRING, club_name STRING, logo_url STRING, "
        "country_name STRING, competition_id STRING, competition_name STRING, "
        "club_division STRING, source_url STRING"),
    "player_profiles": (
        "player_id BIGINT, player_slug STRING, player_name STRING, "
        "player_image_url STRING, name_in_home_country STRING, date_of_birth DATE, "
        "place_of_birth STRING, country_of_birth STRING, height DOUBLE, "
        "citizenship STRING, is_eu BOOLEAN, position STRING, main_position STRING, "
        "foot STRING, current_club_id BIGINT, current_club_name STRING, joined DATE, "
        "contract_expires DATE, contract_option STRING, player_agent_id BIGINT, "
        "player_agent_name STRING, outfitter STRING, second_club_name STRING, "
        "date_of_death DATE, fourth_club_url STRING, social_media_url STRING"),
    "transfer_history": (
        "player_id BIGINT, season_name STRING, transfer_date DATE, from_team_id BIGINT, "
        "from_team_name STRING, to_team_id BIGINT, to_team_name STRING, "
        "transfer_type STRING, value_at_transfer DOUBLE, transfer_fee STRING, "
        "scraped_at TIMESTAMP_NTZ"),
    "player_performances": (
        "player_id BIGINT, season_name STRING, competition_id STRING, "
        "competition_name STRING, team_id BIGINT, team_name STRING, nb_in_group BIGINT, "
        "nb_on_pitch BIGINT, goals BIGINT, assists BIGINT, own_goals BIGINT, "
        "subed_in BIGINT, subed_out BIGINT, yellow_cards BIGINT, "
        "second_yellow_cards BIGINT, direct_red_cards BIGINT, penalty_goals BIGINT, "
        "minutes_played BIGINT, goals_conceded BIGINT, clean_sheets BIGINT"),
    "player_injuries": (
        "player_id BIGINT, season_name STRING, injury_reason STRING, from_date DATE, "
        "end_date DATE, days_missed DOUBLE, games_missed DOUBLE"),
    "player_national_performances": (
        "player_id BIGINT, team_id BIGINT, shirt_number BIGINT, matches BIGINT, "
        "goals BIGINT, career_state STRING, first_game_date DATE"),
    "player_teammates_played_with": (
        "player_id BIGINT, teammate_player_id BIGINT, teammate_player_name STRING, "
        "ppg_played_with DOUBLE, joint_goal_participation DOUBLE, "
        "minutes_played_with BIGINT"),
    "player_market_value": "player_id BIGINT, date_unix BIGINT, value DOUBLE",
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


class MissingInputError(RuntimeError):
    """A job needs an input table that is absent."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def file_columns(spark: SparkSession, root: str, name: str) -> list[str] | None:
    """Column names stored in the table's file, or None when the file is absent.

    Only the Parquet footer is read.
    """
    try:
        return spark.read.parquet(table_path(root, name)).columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Raises :class:`MissingInputError` naming the table when its file is absent.
    Columns absent from the file read as null.
    """
    path = table_path(root, name)
    schema = declared_schema(name) if name in TABLE_SCHEMAS else None
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input table '{name}' is missing ({path})") from exc
        raise


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with the columns stored in its file (no declared schema).

    Used where a job accepts alternative column names, which the declared
    schema would hide.
    """
    path = table_path(root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input table '{name}' is missing ({path})") from exc
        raise


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Read several tables; the first missing one raises naming it."""
    return {name: read_table(spark, root, name) for name in names}
