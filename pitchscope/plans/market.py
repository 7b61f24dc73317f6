"""Market views: value trajectories, squad values, club spending, agent shares, injuries.

All of them are built from per-key aggregates (maxima of ordered structs and
sums), so every shuffle carries partial aggregates and a very busy key such
as "Without Club" or a heavily valued player never lands in one task as raw
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.functions.seasons import LATEST_SEASON
from pitchscope.functions.text import fee_in_euros, normalize_whitespace
from pitchscope.operators.quantiles import exact_quantiles
from pitchscope.operators.upsert import MOVE_KEY, MOVE_ORDER
from pitchscope.plans.features import with_label_season, with_transfer_season
from pitchscope.plans.flows import club_leagues
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.tables import read_table

# Look-back horizons of the value trajectory, in years.
HORIZONS = (1, 3, 5)
# Seasons counted for injury proneness, ending with the latest season.
INJURY_SEASONS = 3
INJURY_QUANTILE = 0.95


# ---------------------------------------------------------------- value trajectory

def _valuation(date_col: str = "date_unix", value_col: str = "value"):
    # Ordered by date, then value: a same-day re-valuation resolves to the larger value.
    return F.struct(F.col(date_col).alias("d"), F.col(value_col).alias("v"))


def value_trajectories(valuations: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per player: the latest valuation and the change against 1, 3 and 5 years earlier.

    The earlier value for a horizon of h years is the last valuation on or
    before the latest valuation date minus h calendar years; it is null when
    the player has no valuation that old.  The percentage change is null when
    the earlier value is not positive.
    """
    v = (valuations.filter(F.col("player_id").isNotNull() & F.col("date_unix").isNotNull()
                           & F.col("value").isNotNull())
         .select("player_id", "date_unix", "value"))
    latest = (v.groupBy("player_id").agg(F.max(_valuation()).alias("_last"))
              .select("player_id", F.col("_last.d").alias("latest_unix"),
                      F.col("_last.v").alias("latest_value")))
    latest_day = F.date_from_unix_date(F.floor(F.col("latest_unix") / 86400).cast("int"))
    # Valuations fall on midnight UTC, so a day bound is its day number times 86400.
    cuts = [(F.unix_date(F.add_months(latest_day, -12 * h)).cast("bigint") * 86400)
            .alias(f"_cut{h}") for h in horizons]
    bounds = latest.select("*", *cuts)
    # The latest valuation is constant per player, so it rides along the second aggregate.
    earlier = (v.join(bounds, "player_id")
               .groupBy("player_id")
               .agg(F.max("latest_unix").alias("latest_unix"),
                    F.max("latest_value").alias("latest_value"),
                    *[F.max(F.when(F.col("date_unix") <= F.col(f"_cut{h}"), _valuation()))
                      .alias(f"_at{h}") for h in horizons]))
    out = [F.col("player_id"), latest_day.alias("latest_date"),
           F.col("latest_value")]
    for h in horizons:
        then = F.col(f"_at{h}.v")
        change = F.col("latest_value") - then
        out += [then.alias(f"value_{h}y"), change.alias(f"change_{h}y"),
                F.when(then > 0, change / then).alias(f"pct_change_{h}y")]
    return earlier.select(*out)


def player_value_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Rising and falling players: latest market value against 1, 3 and 5 years before."""
    return value_trajectories(read_table(spark, root, "player_market_value"))


# ---------------------------------------------------------------- agent market share

def latest_player_values(valuations: DataFrame) -> DataFrame:
    """(player_id, value) of each player's latest valuation; same-day ties to the larger value."""
    v = valuations.filter(F.col("player_id").isNotNull() & F.col("date_unix").isNotNull()
                          & F.col("value").isNotNull())
    return (v.groupBy("player_id").agg(F.max(_valuation()).alias("_last"))
            .select("player_id", F.col("_last.v").alias("value")))


def agent_shares(profiles: DataFrame, valuations: DataFrame, teams: DataFrame) -> DataFrame:
    """Per league and agent: players and summed latest market value, with league shares.

    A player counts in the league of the current club; a club listed in two
    leagues counts in both.  Players without a valuation add 0 to the value.
    Agent names are whitespace-normalized; empty names are dropped.  Players
    are summed per (agent, club) before the league join, so a big agency or a
    busy club reaches the join as one row per pair.
    """
    p = (profiles.filter(F.col("player_agent_name").isNotNull()
                         & F.col("current_club_id").isNotNull())
         .select("player_id", normalize_whitespace("player_agent_name").alias("player_agent_name"),
                 "current_club_id")
         .filter(F.col("player_agent_name") != ""))
    per_club = (p.join(latest_player_values(valuations), "player_id", "left")
                .groupBy("player_agent_name", "current_club_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_v")))
    leagues = club_leagues(teams).filter(F.col("league") != "")
    per_league = (per_club.join(leagues, per_club.current_club_id == leagues.club_id)
                  .groupBy("league", "player_agent_name")
                  .agg(F.sum("_n").alias("players"),
                       F.coalesce(F.sum("_v"), F.lit(0.0)).alias("market_value")))
    totals = per_league.groupBy("league").agg(F.sum("players").alias("league_players"),
                                              F.sum("market_value").alias("league_market_value"))
    return (per_league.join(totals, "league")
            .select("league", "player_agent_name", "players", "league_players",
                    (F.col("players") / F.col("league_players")).alias("player_share"),
                    "market_value", "league_market_value",
                    F.when(F.col("league_market_value") > 0,
                           F.col("market_value") / F.col("league_market_value"))
                    .alias("value_share")))


def agent_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's share of a league's represented players and of their market value."""
    return agent_shares(read_table(spark, root, "player_profiles"),
                        read_table(spark, root, "player_market_value"),
                        read_table(spark, root, "team_details"))


# ---------------------------------------------------------------- squad value

def club_names(teams: DataFrame) -> DataFrame:
    """(club_id, club_name): the smallest whitespace-normalized name among a club's listings."""
    return (teams.filter(F.col("club_id").isNotNull())
            .select("club_id", normalize_whitespace("club_name").alias("club_name"))
            .filter(F.col("club_name") != "")
            .groupBy("club_id").agg(F.min("club_name").alias("club_name")))


def squad_values(profiles: DataFrame, valuations: DataFrame, teams: DataFrame) -> DataFrame:
    """Per current club: registered players, valued players, summed and mean latest value.

    Players are counted per club id before the name join, so the pseudo-club
    "Without Club" reaches it as one row.  A club id with no listing keeps a
    null name; players without a valuation add 0 to the sum.
    """
    p = profiles.filter(F.col("current_club_id").isNotNull()).select("player_id", "current_club_id")
    per_club = (p.join(latest_player_values(valuations), "player_id", "left")
                .groupBy(F.col("current_club_id").alias("club_id"))
                .agg(F.count(F.lit(1)).alias("players"), F.count("value").alias("valued_players"),
                     F.coalesce(F.sum("value"), F.lit(0.0)).alias("squad_value"),
                     F.avg("value").alias("mean_value")))
    return (per_club.join(club_names(teams), "club_id", "left")
            .select("club_id", "club_name", "players", "valued_players", "squad_value",
                    "mean_value"))


def club_squad_value(spark: SparkSession, root: str) -> DataFrame:
    """Each club's current squad with its summed latest market value."""
    return squad_values(read_table(spark, root, "player_profiles"),
                        read_table(spark, root, "player_market_value"),
                        read_table(spark, root, "team_details"))


# ---------------------------------------------------------------- club net spend

def current_fees(transfers: DataFrame) -> DataFrame:
    """Dated moves, one row per move (latest revision), with season and fee in euros."""
    dated = with_transfer_season(transfers)
    latest = F.struct(*[F.col(c) for c in MOVE_ORDER])
    return (dated.groupBy(*MOVE_KEY, "season_id").agg(F.max(latest).alias("_rev"))
            .select(*MOVE_KEY, "season_id", fee_in_euros("_rev.transfer_fee").alias("fee_eur")))


def net_spend(transfers: DataFrame) -> DataFrame:
    """Per club and season: fees paid for arrivals, received for departures, and the net.

    Only moves with a positive fee in euros count.  A move is charged to its
    destination club (paid) and credited to its origin club (received).
    """
    moves = current_fees(transfers).filter(F.col("fee_eur") > 0)
    sides = F.array(
        F.struct(F.col("to_team_id").alias("club_id"), F.col("fee_eur").alias("paid"),
                 F.lit(0.0).alias("received")),
        F.struct(F.col("from_team_id").alias("club_id"), F.lit(0.0).alias("paid"),
                 F.col("fee_eur").alias("received")))
    legs = (moves.select("season_id", F.explode(sides).alias("s"))
            .select(F.col("s.club_id").alias("club_id"), "season_id", "s.paid", "s.received")
            .filter(F.col("club_id").isNotNull()))
    return (legs.groupBy("club_id", "season_id")
            .agg(F.sum("paid").alias("fees_paid"), F.sum("received").alias("fees_received"),
                 F.count(F.when(F.col("paid") > 0, 1)).alias("paid_moves"),
                 F.count(F.when(F.col("received") > 0, 1)).alias("sold_moves"))
            .withColumn("net_spend", F.col("fees_paid") - F.col("fees_received"))
            .select("club_id", F.col("season_id").alias("season_year"), "fees_paid",
                    "fees_received", "net_spend", "paid_moves", "sold_moves"))


def club_net_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per club and season, transfer fees paid and received in euros, and their difference."""
    return net_spend(read_table(spark, root, "transfer_history"))


# ---------------------------------------------------------------- injury proneness

def injury_load(injuries: DataFrame, seasons: int = INJURY_SEASONS,
                latest: int = LATEST_SEASON) -> DataFrame:
    """Per player injured in the last seasons: injuries, days and games missed.

    Ongoing injuries have no days or games yet and add 0 to the sums.
    """
    recent = with_label_season(injuries).filter(F.col("season_year") >= latest - seasons + 1)
    return (recent.filter(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("injuries"),
                 F.coalesce(F.sum("days_missed"), F.lit(0.0)).alias("days_missed"),
                 F.coalesce(F.sum("games_missed"), F.lit(0.0)).alias("games_missed")))


def prone_players(injuries: DataFrame, quantile: float = INJURY_QUANTILE) -> DataFrame:
    """Players whose days missed exceed the given quantile of all injured players.

    The threshold is the exact quantile with linear interpolation, found by
    distributed rank selection.
    """
    # Checkpointed once, so the quantile passes and the filter read the same per-player rows.
    load = injury_load(injuries).checkpoint(eager=True)
    found = exact_quantiles(load, ["days_missed"], (quantile,))["days_missed"][0]
    if found is None:
        return load.filter(F.lit(False)).withColumn("days_threshold", F.lit(None).cast("double"))
    threshold = float(found)
    return (load.filter(F.col("days_missed") > threshold)
            .withColumn("days_threshold", F.lit(threshold)))


def injury_prone_players(spark: SparkSession, root: str) -> DataFrame:
    """Players whose injury days over the last three seasons exceed the 95th percentile."""
    ensure_checkpoint_dir(spark)
    return prone_players(read_table(spark, root, "player_injuries"))
