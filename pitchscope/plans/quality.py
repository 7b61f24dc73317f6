"""Referential checks between the raw tables, with quarantine of orphan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.operators.relational import BROADCAST_ROW_LIMIT
from pitchscope.session import run_concurrently
from pitchscope.sources.sinks import publish
from pitchscope.sources.tables import read_table

# References checked: (table, column, target table, target key).
REFERENCES = (
    ("transfer_history", "player_id", "player_profiles", "player_id"),
    ("player_performances", "player_id", "player_profiles", "player_id"),
    ("player_injuries", "player_id", "player_profiles", "player_id"),
    ("player_national_performances", "player_id", "player_profiles", "player_id"),
    ("player_teammates_played_with", "player_id", "player_profiles", "player_id"),
    ("player_teammates_played_with", "teammate_player_id", "player_profiles", "player_id"),
    ("player_market_value", "player_id", "player_profiles", "player_id"),
    ("player_profiles", "current_club_id", "team_details", "club_id"),
    ("transfer_history", "from_team_id", "team_details", "club_id"),
    ("transfer_history", "to_team_id", "team_details", "club_id"),
    ("player_performances", "team_id", "team_details", "club_id"),
)


def orphan_ids(refs: DataFrame, col: str, targets: DataFrame) -> DataFrame:
    """Distinct non-null ids of a reference column with their row counts, marked when orphaned.

    References are counted per distinct id first (map-side combined, so a hot
    id costs one row), and only the distinct ids meet the target keys.
    """
    per_id = refs.groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = targets.select(F.col("key").alias("ref")).distinct().withColumn("hit", F.lit(True))
    return per_id.join(keys, "ref", "left").withColumn(
        "orphan", F.col("ref").isNotNull() & F.col("hit").isNull())


def reference_counts(marked: DataFrame) -> DataFrame:
    """rows, null refs, orphan refs and distinct orphans of one reference column."""
    return marked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("orphan"), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_refs"),
        F.count_if(F.col("orphan")).cast("bigint").alias("distinct_orphans"))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Count references to unknown players and clubs; quarantine the orphan rows.

    Orphan rows of each reference are published as ``quarantine/<table>.<column>``
    with the table and column names attached.  The orphan id set is usually
    small: when its counted size fits the broadcast limit, the fact table is
    filtered with a broadcast semi join and never shuffled.
    """
    tables = {}

    def table(name):
        if name not in tables:
            tables[name] = read_table(spark, root, name)
        return tables[name]

    for name in {n for ref in REFERENCES for n in (ref[0], ref[2])}:
        table(name)

    def check(ref):
        name, col, target, key = ref
        targets = table(target).select(F.col(key).alias("key"))
        marked = orphan_ids(table(name), col, targets).cache()
        counts = reference_counts(marked).first()
        ids = marked.filter(F.col("orphan")).select(F.col("ref").alias(col))
        if counts["distinct_orphans"] <= BROADCAST_ROW_LIMIT:
            ids = F.broadcast(ids)
        orphans = (table(name).join(ids, col, "left_semi")
                   .withColumn("source_table", F.lit(name)).withColumn("source_column", F.lit(col)))
        publish(spark, orphans, f"quarantine/{name}.{col}", root)
        marked.unpersist()
        return (name, col, target, counts["rows"], counts["null_refs"], counts["orphan_refs"],
                counts["distinct_orphans"])

    rows = run_concurrently(check, REFERENCES)
    return spark.createDataFrame(
        rows, "table_name string, column_name string, target string, rows bigint, null_refs bigint, "
              "orphan_refs bigint, distinct_orphans bigint")
