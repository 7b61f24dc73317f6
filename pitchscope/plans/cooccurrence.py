"""Co-occurrence analyses: agents and clubs, dual citizenships, teammate countries.

Each public function is a job ``(spark, root) -> DataFrame`` over the raw
tables in ``root``; the helpers beneath them take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.functions.text import normalize_whitespace, strip_unicode
from pitchscope.operators.cooccurrence import (
    endpoint_counts, fill_grid, first_appearance_axis, list_pairs, mirrored,
    pair_counts_ranked, sorted_axis, split_lists, unordered_counts)
from pitchscope.operators.relational import resolve_column, top_k
from pitchscope.sources.tables import read_raw_table, read_table

TOP_K = 30
DEFAULT_LEAGUE = "Italy Premier Division"
# Candidate names of the teammate id column, first present wins.
TEAMMATE_ID_CANDIDATES = ("teammate_id", "teammate_player_id", "player_id_2", "teammateId")


# ---------------------------------------------------------------- agents and clubs

def agent_club_rows(profiles: DataFrame, teams: DataFrame) -> DataFrame:
    """Agent-club pair counts of profiles joined to their current club.

    Profiles are first counted per (agent, club id), so the join sees one row
    per distinct pair and a busy pseudo-club is collapsed before any shuffle.
    A club listed twice joins twice.  Names are whitespace-normalized; rows
    with an empty agent, club or league are dropped.
    """
    p = (profiles.filter(F.col("player_agent_name").isNotNull() & F.col("current_club_id").isNotNull())
         .select(normalize_whitespace("player_agent_name").alias("player_agent_name"),
                 F.col("current_club_id"))
         .filter(F.col("player_agent_name") != "")
         .groupBy("player_agent_name", "current_club_id")
         .agg(F.count(F.lit(1)).alias("_n")))
    t = (teams.filter(F.col("club_id").isNotNull() & F.col("club_name").isNotNull()
                      & F.col("competition_name").isNotNull())
         .select(F.col("club_id"),
                 normalize_whitespace("club_name").alias("club_name"),
                 normalize_whitespace("competition_name").alias("competition_name"))
         .filter((F.col("club_name") != "") & (F.col("competition_name") != "")))
    return p.join(t, p.current_club_id == t.club_id, "inner").select(
        "player_agent_name", "club_id", "club_name", "competition_name", "_n")


def count_agent_club(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("player_agent_name", "club_name")
            .agg(F.sum("_n").cast("bigint").alias("players")))


def top_agent_club(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    return pair_counts_ranked(counts, "player_agent_name", "club_name", "players", k)


def agent_club_top_pairs(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k agent-club pairs with the most players (the flagship report)."""
    rows = agent_club_rows(read_table(spark, root, "player_profiles"),
                           read_table(spark, root, "team_details"))
    top = top_agent_club(count_agent_club(rows), k)
    return top.select("rank", "player_agent_name", "club_name", "players")


def agent_club_matrix(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Agent by club grid on the axes of the top k pairs, holding all counts on them."""
    rows = agent_club_rows(read_table(spark, root, "player_profiles"),
                           read_table(spark, root, "team_details"))
    counts = count_agent_club(rows).cache()
    top = top_agent_club(counts, k).cache()
    agents = first_appearance_axis(top, "player_agent_name", "agent_rank")
    clubs = first_appearance_axis(top, "club_name", "club_rank")
    out = fill_grid(agents, clubs, counts, ("player_agent_name", "club_name"), "players")
    return out.select("player_agent_name", "club_name", "agent_rank", "club_rank", "players")


def league_agent_matrix(spark: SparkSession, root: str, league: str = DEFAULT_LEAGUE,
                        k: int = TOP_K) -> DataFrame:
    """Agent by club grid of one league, built only from its top k pairs."""
    rows = agent_club_rows(read_table(spark, root, "player_profiles"),
                           read_table(spark, root, "team_details"))
    in_league = rows.filter(F.col("competition_name") == F.lit(league))
    top = top_agent_club(count_agent_club(in_league), k).cache()
    agents = sorted_axis(top, "player_agent_name", "player_agent_name")
    clubs = sorted_axis(top, "club_name", "club_name")
    out = fill_grid(agents, clubs, top.select("player_agent_name", "club_name", "players"),
                    ("player_agent_name", "club_name"), "players")
    return out.select("player_agent_name", "club_name", "players")


def agent_club_wide_matrix(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The agent by club grid of the top k axes in wide form: one column per club.

    Rows are agents in axis order; club columns follow the club axis order.
    The club axis holds at most k names, so the pivot values are bounded.
    """
    long = agent_club_matrix(spark, root, k).cache()
    clubs = [r["club_name"] for r in
             long.select("club_name", "club_rank").distinct().orderBy("club_rank").collect()]
    wide = (long.groupBy("agent_rank", "player_agent_name")
            .pivot("club_name", clubs).agg(F.first("players")))
    return wide.orderBy("agent_rank").drop("agent_rank")


# ---------------------------------------------------------------- dual citizenship

def eligible_citizenship_lists(profiles: DataFrame, national: DataFrame) -> DataFrame:
    """Citizenship lists of players with at least one national-team match."""
    eligible = national.filter(F.col("matches") > 0).select("player_id")
    lists = split_lists(profiles, "player_id", "citizenship", "citizenships")
    return lists.join(eligible, "player_id", "left_semi")


def dual_citizenship_counts(profiles: DataFrame, national: DataFrame) -> DataFrame:
    pairs = list_pairs(eligible_citizenship_lists(profiles, national), "player_id", "citizenships")
    return pairs.groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("players"))


def _dual_inputs(spark, root):
    return (read_table(spark, root, "player_profiles"),
            read_table(spark, root, "player_national_performances"))


def dual_citizenship_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How many national-team players hold each pair of citizenships."""
    return dual_citizenship_counts(*_dual_inputs(spark, root)).select(
        "country_a", "country_b", F.col("players").cast("bigint"))


def _pair_matrix(counts: DataFrame, axis_source: DataFrame) -> DataFrame:
    axis = (axis_source.select(F.explode(F.array("country_a", "country_b")).alias("c"))
            .distinct())
    rows = axis.select(F.col("c").alias("row_country"))
    cols = axis.select(F.col("c").alias("col_country"))
    cells = mirrored(counts.filter(F.col("country_a") != F.col("country_b")),
                     "country_a", "country_b", "players", "row_country", "col_country")
    return fill_grid(rows, cols, cells, ("row_country", "col_country"), "players").select(
        "row_country", "col_country", "players")


def dual_citizenship_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric country by country matrix of dual citizenships; diagonal 0."""
    counts = dual_citizenship_counts(*_dual_inputs(spark, root)).cache()
    return _pair_matrix(counts, counts)


def dual_citizenship_top_matrix(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The dual citizenship matrix on the countries of the k most common pairs."""
    counts = dual_citizenship_counts(*_dual_inputs(spark, root))
    top = pair_counts_ranked(counts, "country_a", "country_b", "players", k).cache()
    return _pair_matrix(top.select("country_a", "country_b", "players"), top)


# ---------------------------------------------------------------- teammate countries

def birth_countries(profiles: DataFrame) -> DataFrame:
    return (profiles.filter(F.col("country_of_birth").isNotNull())
            .select("player_id", strip_unicode(F.col("country_of_birth")).alias("country"))
            .filter(F.col("country") != ""))


def teammate_edges(teammates: DataFrame) -> DataFrame:
    mate = resolve_column(teammates, TEAMMATE_ID_CANDIDATES, "player_teammates_played_with")
    return (teammates.select("player_id", F.col(mate).alias("mate_id"))
            .filter(F.col("player_id").isNotNull() & F.col("mate_id").isNotNull()))


def teammate_country_counts(profiles: DataFrame, teammates: DataFrame) -> DataFrame:
    """Edge counts by unordered pair of birth countries.

    Edges are counted as stored.  The first end's country is looked up and the
    edges are pre-counted per (country, teammate) before the second lookup,
    which shrinks the second join to distinct (country, teammate) rows.
    """
    countries = birth_countries(profiles)
    edges = teammate_edges(teammates)
    first = (edges.join(countries, "player_id", "inner")
             .groupBy(F.col("country").alias("country_x"), "mate_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    second = first.join(countries.withColumnRenamed("player_id", "mate_id")
                        .withColumnRenamed("country", "country_y"), "mate_id", "inner")
    return unordered_counts(second, "country_x", "country_y", weight="_n")


def _teammate_inputs(spark, root):
    # The edge table is read with its stored columns so that any of the
    # accepted teammate id names can be found.
    return (read_table(spark, root, "player_profiles"),
            read_raw_table(spark, root, "player_teammates_played_with"))


def teammate_country_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Teammate edges by unordered pair of birth countries, ranked by count."""
    counts = teammate_country_counts(*_teammate_inputs(spark, root))
    w = Window.orderBy(F.desc("edges"), F.asc("pair"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "pair", "country_a", "country_b", "edges", "rank")


def _edge_matrix(counts: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    cells = mirrored(counts, "country_a", "country_b", "edges", "row_country", "col_country")
    return fill_grid(rows, cols, cells, ("row_country", "col_country"), "edges")


def teammate_country_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Full symmetric birth-country matrix of teammate edges; diagonal counted once."""
    counts = teammate_country_counts(*_teammate_inputs(spark, root)).cache()
    axis = counts.select(F.explode(F.array("country_a", "country_b")).alias("c")).distinct()
    out = _edge_matrix(counts, axis.select(F.col("c").alias("row_country")),
                       axis.select(F.col("c").alias("col_country")))
    return out.select("row_country", "col_country", "edges")


def top_countries(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    ends = endpoint_counts(counts, "country_a", "country_b", "edges", "country")
    return top_k(ends, [F.desc("endpoints"), F.asc("country")], k)


def top_teammate_countries(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k birth countries most often at either end of teammate edges."""
    counts = teammate_country_counts(*_teammate_inputs(spark, root))
    return top_countries(counts, k).select("country", "endpoints", "rank")


def _ranked_matrix(counts: DataFrame, top: DataFrame) -> DataFrame:
    rows = top.select(F.col("country").alias("row_country"), F.col("rank").alias("row_rank"))
    cols = top.select(F.col("country").alias("col_country"), F.col("rank").alias("col_rank"))
    return _edge_matrix(counts, rows, cols).select(
        "row_country", "col_country", "row_rank", "col_rank", "edges")


def teammate_country_top_matrix(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Teammate matrix on the k most frequent countries, with their ranks."""
    counts = teammate_country_counts(*_teammate_inputs(spark, root)).cache()
    return _ranked_matrix(counts, top_countries(counts, k).cache())


def teammate_cross_country_matrix(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Matrix of cross-border teammate pairs on the k countries most involved in them."""
    counts = (teammate_country_counts(*_teammate_inputs(spark, root))
              .filter(F.col("country_a") != F.col("country_b")).cache())
    return _ranked_matrix(counts, top_countries(counts, k).cache())


def citizenship_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each player's citizenship text as a distinct sorted list, with its length."""
    lists = split_lists(read_table(spark, root, "player_profiles"), "player_id",
                        "citizenship", "citizenships")
    return lists.select("player_id", "citizenships",
                        F.size("citizenships").cast("int").alias("count"))
