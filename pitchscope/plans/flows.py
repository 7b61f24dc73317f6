"""League-to-league transfer flows over trailing season spans.

Transfers are first counted per (origin club, destination club, season[,
segment]), which collapses busy clubs such as "Without Club" before any
join; the small club-to-league map is then joined to both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.functions.text import normalize_whitespace
from pitchscope.operators.relational import top_k_per_group
from pitchscope.plans.features import with_transfer_season
from pitchscope.sources.tables import read_table

SPANS = (5, 10, 15)
SEGMENT_SPAN = 10
TOP_K = 30
# Age bands at transfer: (label, lowest age, highest age); None means open.
AGE_GROUPS = (("under 21", None, 20), ("21-24", 21, 24), ("25-28", 25, 28),
              ("29-32", 29, 32), ("33+", 33, None))


def club_leagues(teams: DataFrame) -> DataFrame:
    """(club_id, league) for every listing with a league; a club in two leagues has two rows."""
    return (teams.filter(F.col("club_id").isNotNull() & F.col("competition_name").isNotNull())
            .select("club_id", normalize_whitespace("competition_name").alias("league"))
            .distinct())


def latest_season(transfers: DataFrame) -> int:
    row = with_transfer_season(transfers).agg(F.max("season_id")).first()
    if row[0] is None:
        raise ValueError("no dated transfer up to the latest season (table 'transfer_history')")
    return int(row[0])


def _recent(transfers: DataFrame, latest: int, span: int) -> DataFrame:
    first = latest - span + 1
    # Restated as a date bound so the filter reaches the Parquet scan.
    lo = F.make_date(F.lit(first - 1), F.lit(2), F.lit(1))
    t = transfers.filter(F.col("transfer_date") >= lo)
    return with_transfer_season(t).filter(F.col("season_id") >= first)


def _with_leagues(counts: DataFrame, leagues: DataFrame) -> DataFrame:
    src = leagues.select(F.col("club_id").alias("from_team_id"), F.col("league").alias("from_league"))
    dst = leagues.select(F.col("club_id").alias("to_team_id"), F.col("league").alias("to_league"))
    return counts.join(src, "from_team_id", "inner").join(dst, "to_team_id", "inner")


def flows(transfers: DataFrame, teams: DataFrame, spans=SPANS) -> DataFrame:
    latest = latest_season(transfers)
    t = _recent(transfers, latest, max(spans))
    counts = t.groupBy("from_team_id", "to_team_id", "season_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = _with_leagues(counts, club_leagues(teams))
    sums = joined.groupBy("from_league", "to_league").agg(
        *[F.sum(F.when(F.col("season_id") >= latest - s + 1, F.col("_n"))).alias(f"s{s}")
          for s in spans])
    cells = F.array(*[F.struct(F.lit(s).alias("span_seasons"), F.col(f"s{s}").alias("transfers"))
                      for s in spans])
    return (sums.select("from_league", "to_league", F.explode(cells).alias("c"))
            .select(F.col("c.span_seasons").cast("int").alias("span_seasons"), "from_league",
                    "to_league", F.col("c.transfers").cast("bigint").alias("transfers"))
            .filter(F.col("transfers") > 0))


def league_flows(spark: SparkSession, root: str) -> DataFrame:
    """Directed league-to-league transfer counts over the last 5, 10 and 15 seasons."""
    return flows(read_table(spark, root, "transfer_history"), read_table(spark, root, "team_details"))


def _path_order():
    return [F.desc("transfers"), F.asc("from_league"), F.asc("to_league")]


def league_flows_top(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k busiest paths of each trailing span."""
    f = league_flows(spark, root)
    return top_k_per_group(f, ["span_seasons"], _path_order(), k).select(
        "span_seasons", "rank", "from_league", "to_league", "transfers")


def _segment_flows(transfers: DataFrame, teams: DataFrame, segmented: DataFrame,
                   segment: str, k: int) -> DataFrame:
    counts = segmented.groupBy(segment, "from_team_id", "to_team_id").agg(
        F.count(F.lit(1)).alias("_n"))
    joined = _with_leagues(counts, club_leagues(teams))
    paths = joined.groupBy(segment, "from_league", "to_league").agg(
        F.sum("_n").cast("bigint").alias("transfers"))
    return top_k_per_group(paths, [segment], _path_order(), k).select(
        segment, "rank", "from_league", "to_league", "transfers")


def position_flows(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Top k league paths per main position over the last 10 seasons."""
    transfers = read_table(spark, root, "transfer_history")
    recent = _recent(transfers, latest_season(transfers), SEGMENT_SPAN)
    pos = (read_table(spark, root, "player_profiles").filter(F.col("main_position").isNotNull())
           .select("player_id", "main_position"))
    seg = recent.join(pos, "player_id", "inner")
    return _segment_flows(transfers, read_table(spark, root, "team_details"), seg,
                          "main_position", k)


def completed_years(later, earlier):
    """Whole years completed between two dates."""
    before_birthday = ((F.month(later) < F.month(earlier))
                       | ((F.month(later) == F.month(earlier))
                          & (F.dayofmonth(later) < F.dayofmonth(earlier))))
    return F.year(later) - F.year(earlier) - F.when(before_birthday, 1).otherwise(0)


def age_group(age) -> F.Column:
    expr = None
    for label, lo, hi in AGE_GROUPS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_group_flows(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Top k league paths per age group at transfer over the last 10 seasons."""
    transfers = read_table(spark, root, "transfer_history")
    recent = _recent(transfers, latest_season(transfers), SEGMENT_SPAN)
    born = (read_table(spark, root, "player_profiles").filter(F.col("date_of_birth").isNotNull())
            .select("player_id", "date_of_birth"))
    seg = (recent.join(born, "player_id", "inner")
           .withColumn("age_group", age_group(completed_years(F.col("transfer_date"),
                                                              F.col("date_of_birth")))))
    return _segment_flows(transfers, read_table(spark, root, "team_details"), seg, "age_group", k)
