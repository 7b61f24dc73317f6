"""Season rules and the feature tables behind both models.

* career features (one row per profile) feed the player tiering model;
* trailing-season features with a next-season label feed transfer prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.functions.seasons import LATEST_SEASON, season_from_date, season_from_label
from pitchscope.functions.text import coerce_numeric
from pitchscope.operators.aggregates import conditional_sums, sum_by
from pitchscope.operators.relational import fill_zero, merge_outer, top_k_per_group
from pitchscope.sources.sinks import publish
from pitchscope.sources.tables import read_table

# The twelve performance metrics, in the order every feature table uses.
METRICS = ("nb_in_group", "nb_on_pitch", "goals", "assists", "own_goals", "yellow_cards",
           "second_yellow_cards", "direct_red_cards", "penalty_goals", "minutes_played",
           "goals_conceded", "clean_sheets")
INJURY_METRICS = ("days_missed", "games_missed")
FIRST_MODEL_SEASON = 2015
MOVES_KEPT = 3


# ---------------------------------------------------------------- season rules

def with_transfer_season(transfers: DataFrame, out: str = "season_id") -> DataFrame:
    """Dated transfers with their season, keeping seasons up to the latest."""
    return (transfers.filter(F.col("transfer_date").isNotNull())
            .withColumn(out, season_from_date("transfer_date"))
            .filter(F.col(out) <= LATEST_SEASON))


def with_label_season(df: DataFrame, out: str = "season_year") -> DataFrame:
    """Rows whose season label parses, with the season year, up to the latest season."""
    return (df.withColumn(out, season_from_label("season_name"))
            .filter(F.col(out).isNotNull() & (F.col(out) <= LATEST_SEASON)))


def transfer_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each dated transfer with the season it counts for."""
    t = with_transfer_season(read_table(spark, root, "transfer_history"))
    return t.select("player_id", "transfer_date", "from_team_id", "to_team_id",
                    "transfer_type", "scraped_at", "season_id")


def performance_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each performance row whose season label parses, with its season year."""
    p = with_label_season(read_table(spark, root, "player_performances"))
    return p.select("player_id", "season_name", "competition_id", "team_id", "season_year")


def transfer_fee_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer with its fee text scraped to a number (scale letters are lost)."""
    t = read_table(spark, root, "transfer_history")
    return t.select("player_id", "transfer_date", "from_team_id", "to_team_id", "scraped_at",
                    "transfer_fee", coerce_numeric("transfer_fee").alias("fee_amount"))


# ---------------------------------------------------------------- per-season sums

def season_stats(performances: DataFrame) -> DataFrame:
    return sum_by(with_label_season(performances), ["player_id", "season_year"], METRICS)


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-player, per-season sums of the twelve metrics; all-null sums are 0."""
    return season_stats(read_table(spark, root, "player_performances"))


def injury_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-player, per-season days and games missed through injury."""
    inj = with_label_season(read_table(spark, root, "player_injuries"))
    return sum_by(inj, ["player_id", "season_year"], INJURY_METRICS)


# ---------------------------------------------------------------- career features

def last_moves(transfers: DataFrame, n: int = MOVES_KEPT) -> DataFrame:
    """The n newest moves of each player as ``move_<rank>_{from,to}_team_id``.

    Newest first by date, then scrape time, then destination and origin id
    descending; exact repeats fill two ranks.  Runs as a per-player group
    limit, so at most n rows per player and partition reach the shuffle.
    """
    t = with_transfer_season(transfers)
    order = [F.desc("transfer_date"), F.desc("scraped_at"), F.desc("to_team_id"),
             F.desc("from_team_id")]
    ranked = top_k_per_group(t.select("player_id", "transfer_date", "scraped_at",
                                      "from_team_id", "to_team_id"),
                             ["player_id"], order, n, rank_col="_r")
    aggs = []
    for r in range(1, n + 1):
        for side in ("from", "to"):
            aggs.append(F.max(F.when(F.col("_r") == r, F.col(f"{side}_team_id")))
                        .alias(f"move_{r}_{side}_team_id"))
    return ranked.groupBy("player_id").agg(*aggs)


def last_three_moves(spark: SparkSession, root: str) -> DataFrame:
    """The three most recent moves of each player, newest first."""
    return last_moves(read_table(spark, root, "transfer_history"))


def career_metric_totals(performances: DataFrame) -> DataFrame:
    """Career sums of the twelve metrics; a total stays null when all values are null."""
    return sum_by(with_label_season(performances), ["player_id"], METRICS,
                  null_as_zero=False, suffix="_total")


def career_totals(spark: SparkSession, root: str) -> DataFrame:
    return career_metric_totals(read_table(spark, root, "player_performances"))


def national_totals(national: DataFrame) -> DataFrame:
    return national.groupBy("player_id").agg(
        F.coalesce(F.sum("matches"), F.lit(0)).cast("bigint").alias("national_matches_total"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("national_goals_total"))


def national_team_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time national-team matches and goals per player."""
    return national_totals(read_table(spark, root, "player_national_performances"))


TOTAL_COLUMNS = tuple(f"{m}_total" for m in METRICS) + (
    "national_matches_total", "national_goals_total")
MOVE_COLUMNS = tuple(f"move_{r}_{s}_team_id" for r in range(1, MOVES_KEPT + 1) for s in ("from", "to"))


def build_career_features(profiles: DataFrame, transfers: DataFrame, performances: DataFrame,
                          national: DataFrame) -> DataFrame:
    """One row per profile: last three moves, metric totals and national totals.

    All three sides are aggregated by player_id, so they share one hash
    partitioning and the left joins add no shuffle beyond the profiles'.
    """
    base = profiles.select("player_id", "player_slug")
    out = (base.join(last_moves(transfers), "player_id", "left")
           .join(career_metric_totals(performances), "player_id", "left")
           .join(national_totals(national), "player_id", "left"))
    out = fill_zero(out, TOTAL_COLUMNS)
    return out.select("player_id", "player_slug", *MOVE_COLUMNS, *TOTAL_COLUMNS)


def career_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return build_career_features(
        read_table(spark, root, "player_profiles"), read_table(spark, root, "transfer_history"),
        read_table(spark, root, "player_performances"),
        read_table(spark, root, "player_national_performances"))


def career_features(spark: SparkSession, root: str) -> DataFrame:
    """The career feature table, written to its output folder and read back."""
    return publish(spark, career_feature_table(spark, root), "career_features", root)


# ---------------------------------------------------------------- transfer features

def target_and_cutoff(transfers: DataFrame) -> tuple[int, int, int]:
    """(target season, cut-off season, distinct seasons) of transfers from 2015 on.

    The target is the latest season; the cut-off is the second-largest
    distinct season, or the target minus one when only one exists.  Only the
    set of distinct seasons (at most a dozen values) reaches the driver.
    """
    seasons = (with_transfer_season(transfers)
               .filter(F.col("season_id") >= FIRST_MODEL_SEASON)
               .agg(F.array_sort(F.collect_set("season_id")).alias("s")).first()["s"])
    if not seasons:
        raise ValueError("no dated transfer falls in the model seasons "
                         f"{FIRST_MODEL_SEASON}-{LATEST_SEASON} (table 'transfer_history')")
    target = seasons[-1]
    cutoff = seasons[-2] if len(seasons) > 1 else target - 1
    return target, cutoff, len(seasons)


def transfer_target_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The prediction target season and the feature cut-off season."""
    t, c, n = target_and_cutoff(read_table(spark, root, "transfer_history"))
    return spark.createDataFrame([(t, c, n)], "target_season int, cutoff_season int, seasons int")


def _season_window(df: DataFrame, cutoff: int) -> DataFrame:
    # One list of seasons instead of bounds: Spark parses the label anew for every comparison.
    seasons = range(max(FIRST_MODEL_SEASON, cutoff - 5), min(cutoff, LATEST_SEASON) + 1)
    return df.withColumn("season_year", season_from_label("season_name")).filter(F.col("season_year").isin(*seasons))


def _transferred(transfers: DataFrame, target: int) -> DataFrame:
    # The season filter is restated as a date range so it reaches the Parquet scan.
    lo = F.make_date(F.lit(target - 1), F.lit(2), F.lit(1))
    hi = F.make_date(F.lit(target), F.lit(1), F.lit(31))
    t = transfers.filter((F.col("transfer_date") >= lo) & (F.col("transfer_date") <= hi))
    return (with_transfer_season(t).filter(F.col("season_id") == target)
            .select("player_id").distinct().withColumn("transferred", F.lit(1)))


def _add_label(features: DataFrame, transfers: DataFrame, target: int) -> DataFrame:
    return (features.join(_transferred(transfers, target), "player_id", "left")
            .withColumn("transferred", F.coalesce("transferred", F.lit(0)).cast("int")))


FEATURE_COLUMNS = (tuple(f"{m}_3yr" for m in METRICS) + tuple(f"{m}_6yr" for m in METRICS)
                   + ("days_missed_inj_3yr", "games_missed_inj_3yr", "days_missed_inj_6yr",
                      "games_missed_inj_6yr", "matches_nat", "goals_nat"))


def trailing_features(performances: DataFrame, injuries: DataFrame, national: DataFrame, cutoff: int) -> DataFrame:
    """Thirty features per player: sums over the three and six seasons up to ``cutoff``, and national totals.

    Both trailing spans come out of one conditional aggregation per source.
    National totals are all-time and ignore the cut-off (a known leak).
    """
    last3 = F.col("season_year") >= cutoff - 2
    perf = conditional_sums(_season_window(performances, cutoff), ["player_id"], METRICS,
                            [(last3, "", "_3yr"), (F.lit(True), "", "_6yr")])
    inj = conditional_sums(_season_window(injuries, cutoff), ["player_id"], INJURY_METRICS,
                           [(last3, "", "_inj_3yr"), (F.lit(True), "", "_inj_6yr")])
    nat = (national_totals(national)
           .withColumnRenamed("national_matches_total", "matches_nat")
           .withColumnRenamed("national_goals_total", "goals_nat"))
    return fill_zero(merge_outer([perf, inj, nat], "player_id"), list(FEATURE_COLUMNS))


def build_transfer_features(transfers: DataFrame, performances: DataFrame, injuries: DataFrame,
                            national: DataFrame) -> DataFrame:
    """The trailing-season features up to the cut-off season and the next-season transfer label."""
    target, cutoff, _ = target_and_cutoff(transfers)
    feats = trailing_features(performances, injuries, national, cutoff)
    return _add_label(feats, transfers, target).select("player_id", *FEATURE_COLUMNS, "transferred")


def transfer_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return build_transfer_features(
        read_table(spark, root, "transfer_history"), read_table(spark, root, "player_performances"),
        read_table(spark, root, "player_injuries"),
        read_table(spark, root, "player_national_performances"))


def transfer_features(spark: SparkSession, root: str) -> DataFrame:
    """The transfer feature table with its label, written and read back."""
    return publish(spark, transfer_feature_table(spark, root), "transfer_features", root)


def season_transfer_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing sums plus per-season metric blocks (2025, and 2026 when before the cut-off).

    No national data.  Fails when no player has a row in the feature window.
    """
    transfers = read_table(spark, root, "transfer_history")
    target, cutoff, _ = target_and_cutoff(transfers)
    last3 = F.col("season_year") >= cutoff - 2
    blocks = [(last3, "", "_last3"), (F.lit(True), "", "_last6")]
    blocks += [(F.col("season_year") == y, f"season_{y}_", "") for y in (2025, 2026) if y <= cutoff]
    perf = conditional_sums(_season_window(read_table(spark, root, "player_performances"), cutoff),
                            ["player_id"], METRICS, blocks)
    inj = conditional_sums(_season_window(read_table(spark, root, "player_injuries"), cutoff),
                           ["player_id"], INJURY_METRICS,
                           [(last3, "", "_last3"), (F.lit(True), "", "_last6")])
    feats = merge_outer([perf, inj], "player_id")
    measure_cols = [c for c in feats.columns if c != "player_id"]
    feats = fill_zero(feats, measure_cols).cache()
    if feats.limit(1).count() == 0:
        raise ValueError("season transfer features are empty: no performance or injury row "
                         f"in seasons {cutoff - 5}-{cutoff}")
    ordered = ([f"{m}_last3" for m in METRICS] + [f"{m}_last6" for m in METRICS]
               + ["days_missed_last3", "games_missed_last3", "days_missed_last6",
                  "games_missed_last6"]
               + [f"season_{y}_{m}" for y in (2025, 2026) if y <= cutoff for m in METRICS])
    return _add_label(feats, transfers, target).select("player_id", *ordered, "transferred")


def transfer_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Players and share per value of the transfer label."""
    feats = transfer_feature_table(spark, root)
    counts = feats.groupBy("transferred").agg(F.count(F.lit(1)).alias("players")).cache()
    total = counts.agg(F.sum("players")).first()[0] or 0
    return counts.select("transferred", "players",
                         (F.col("players") / F.lit(float(total))).alias("share"))
