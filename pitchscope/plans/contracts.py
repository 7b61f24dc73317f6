"""Contract views: players about to be out of contract, and how loans end."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.functions.text import normalize_whitespace
from pitchscope.operators.upsert import valuation_state
from pitchscope.plans.features import with_transfer_season
from pitchscope.plans.flows import club_leagues
from pitchscope.sources.tables import read_table

LOAN, LOAN_END = "Loan", "End of loan"
LOAN_KEY = ["player_id", "transfer_date", "from_team_id", "to_team_id"]


def _clean_name(name: str) -> Column:
    return F.nullif(normalize_whitespace(name), F.lit(""))


def expiring_contracts(profiles: DataFrame, valuations: DataFrame, today: datetime.date | None,
                       months: int = 12) -> DataFrame:
    """Players whose contract ends within ``months`` months of ``today``, both days included.

    Each row also has the number of such players of the same club and their summed latest
    market value.  Players are summed per club before the join, so the many players of the
    pseudo-club "Without Club" stay spread.  Without a ``today`` nobody is due.
    """
    day = F.lit(today).cast("date")
    values = valuation_state(valuations).select("player_id", F.col("latest.value").alias("market_value"))
    due = (profiles.filter(F.col("contract_expires").between(day, F.add_months(day, months)))
           .select("player_id", "player_name", F.col("current_club_id").alias("club_id"),
                   _clean_name("current_club_name").alias("club_name"),
                   _clean_name("player_agent_name").alias("agent_name"), "contract_expires")
           .join(values, "player_id", "left"))
    clubs = due.groupBy(F.col("club_id").alias("_club")).agg(
        F.count(F.lit(1)).alias("club_players"),
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("club_value"))
    return due.join(clubs, F.col("club_id").eqNullSafe(F.col("_club"))).drop("_club")


def contract_expiry_watch(spark: SparkSession, root: str) -> DataFrame:
    """The free-agent pipeline per club: contracts that end within a year of the latest scrape."""
    latest = read_table(spark, root, "transfer_history").agg(F.max("scraped_at").cast("date")).first()[0]
    return expiring_contracts(read_table(spark, root, "player_profiles"),
                              read_table(spark, root, "player_market_value"), latest)


def loan_returns(moves: DataFrame, teams: DataFrame) -> DataFrame:
    """Per league of the lending club and season: loans, and those after which the player went back.

    Repeated rows of a loan count once.  A loan has returned if the player later ended a loan
    from the borrowing to the lending club; only the last such date per player and club pair
    is joined, so no loan is multiplied.
    """
    loans = with_transfer_season(moves.filter(F.col("transfer_type") == LOAN)).select(*LOAN_KEY, "season_id").distinct()
    ends = (moves.filter(F.col("transfer_type") == LOAN_END)
            .groupBy("player_id", F.col("from_team_id").alias("to_team_id"), F.col("to_team_id").alias("from_team_id"))
            .agg(F.max("transfer_date").alias("last_end")))
    per_club = (loans.join(ends, ["player_id", "from_team_id", "to_team_id"], "left")
                .groupBy(F.col("from_team_id").alias("club_id"), "season_id")
                .agg(F.count(F.lit(1)).alias("loans"),
                     F.count_if(F.col("last_end") > F.col("transfer_date")).alias("returned")))
    return (per_club.join(club_leagues(teams), "club_id").groupBy("league", "season_id")
            .agg(F.sum("loans").alias("loans"), F.sum("returned").alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("loans")))


def loan_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often loaned players go back to the lending club, per league and season."""
    columns = [*LOAN_KEY, "transfer_type"]
    moves = (read_table(spark, root, "transfer_history").select(columns)
             .unionByName(read_table(spark, root, "loan_moves").select(columns)))
    return loan_returns(moves, read_table(spark, root, "team_details"))
