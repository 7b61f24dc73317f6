"""Association rules between the leagues of players' careers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.plans.features import with_transfer_season
from pitchscope.plans.flows import club_leagues
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.tables import read_table

#: A rule holds for at least one in so many careers.
CAREERS_PER_RULE = 100


def career_leagues(transfers: DataFrame, teams: DataFrame) -> DataFrame:
    """Per player, the distinct leagues of all clubs that they left or joined; players without any are left out."""
    clubs = (with_transfer_season(transfers)
             .select("player_id", F.explode(F.array("from_team_id", "to_team_id")).alias("club_id")).distinct())
    return (clubs.join(club_leagues(teams), "club_id")
            .groupBy("player_id").agg(F.collect_set("league").alias("leagues")))


def frequent_sets(baskets: DataFrame, items: str, total: int, one_in: int) -> DataFrame:
    """Sorted sets of items that meet in at least one of ``one_in`` of the ``total`` baskets, and in how many (players).

    Sets grow by one item at a time, and only from frequent sets, so the rows made are about
    as many as the frequent sets that the baskets hold.
    """
    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy("items").agg(F.count("*").alias("players")).where(F.col("players") * one_in >= total).checkpoint()

    found = [frequent(baskets.select(F.explode(F.transform(items, lambda item: F.array(item))).alias("items")))]
    # At most one_in times the mean size of a basket.
    single = [r["items"][0] for r in found[0].collect()]
    known = F.array_sort(F.array_intersect(items, F.array(*map(F.lit, single)).cast("array<string>")))
    grown = baskets.select(F.array().cast("array<string>").alias("items"), known.alias("rest"))
    while not found[-1].isEmpty():
        longer = grown.select("items", "rest", F.posexplode("rest").alias("at", "next")).select(
            F.concat("items", F.array("next")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
        grown = longer.join(F.broadcast(found[-1].select("items")), "items", "left_semi")
        found.append(frequent(grown.select(F.explode(F.transform(
            "rest", lambda item: F.concat("items", F.array(item)))).alias("items"))))
    return reduce(DataFrame.unionByName, found)


def association_rules(baskets: DataFrame, items: str, one_in: int = CAREERS_PER_RULE) -> DataFrame:
    """All rules with one consequent whose items meet in at least one of ``one_in`` baskets.

    ``baskets`` has an array of distinct texts per row.  Shares are ratios of whole counts.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    baskets = baskets.select(items).cache()
    total = baskets.count()
    sets = frequent_sets(baskets, items, total, one_in)
    baskets.unpersist()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("players").alias("_with_consequent"))
    known = sets.select(F.col("items").alias("antecedent"), F.col("players").alias("_with_antecedent"))
    confidence = F.col("players") / F.col("_with_antecedent")
    return (sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
            .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
            .join(known, "antecedent").join(single, "consequent")
            .select("antecedent", "consequent", "players", (F.col("players") / F.lit(total)).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("_with_consequent") / F.lit(total))).alias("lift")))


def league_corridor_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which leagues meet in players' careers, and how much more often than the leagues' sizes explain."""
    return association_rules(
        career_leagues(read_table(spark, root, "transfer_history"), read_table(spark, root, "team_details")), "leagues")
