"""The network of agents who place players at the same clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.operators.communities import find_communities
from pitchscope.plans.cooccurrence import agent_club_rows
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.tables import read_table


def agent_links(clubs: DataFrame) -> DataFrame:
    """Pairs of agents (node, other), in both directions, and the number of clubs they share (weight).

    ``clubs`` has a row per agent_name and club_id.
    """
    other = clubs.select("club_id", F.col("agent_name").alias("other"))
    return (clubs.join(other, "club_id").where("agent_name != other")
            .groupBy(F.col("agent_name").alias("node"), "other").agg(F.count("*").alias("weight")))


def agent_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of agents who work with the same clubs, by modularity.

    One row per agent: community_id (1 is the largest), its members, the agent's clubs and
    linked agents, and the modularity of the whole grouping.  Players who are represented
    by relatives count for no agent.
    """
    ensure_checkpoint_dir(spark)
    clubs = (agent_club_rows(read_table(spark, root, "player_profiles"), read_table(spark, root, "team_details"))
             .where("lower(player_agent_name) != 'relatives'")
             .select(F.col("player_agent_name").alias("agent_name"), "club_id").distinct().checkpoint())
    links = agent_links(clubs).checkpoint()
    found, modularity = find_communities(links)
    agents = (clubs.groupBy("agent_name").agg(F.count("*").alias("clubs"))
              .join(links.groupBy(F.col("node").alias("agent_name")).agg(F.count("*").alias("links")), "agent_name", "left")
              .join(found.withColumnRenamed("node", "agent_name"), "agent_name", "left")
              .select("agent_name", "clubs", F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                      F.coalesce("community", "agent_name").alias("community")).checkpoint())
    sizes = agents.groupBy("community").agg(F.count("*").alias("members"), F.min("agent_name").alias("first"))
    order = F.desc("members"), "first"
    ranges = sizes.orderBy(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    numbered = (ranges.withColumn("place", place).join(before, "range")
                .select("community", "members", (F.col("before") + F.col("place")).cast("int").alias("community_id")))
    return agents.join(numbered, "community").select(
        "agent_name", "community_id", "members", "clubs", "links", F.lit(float(modularity)).alias("modularity"))
