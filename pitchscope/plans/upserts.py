"""Current-state tables maintained by idempotent merges: moves and latest market values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchscope.operators.upsert import (VersionedTable, current_moves, latest_values, merge_moves,
                                         merge_valuations)
from pitchscope.session import state_dir
from pitchscope.sources.tables import read_table


def moves_table(spark: SparkSession, source: str, name: str = "moves") -> VersionedTable:
    return VersionedTable(spark, state_dir(spark, name, source))


def values_table(spark: SparkSession, source: str,
                 name: str = "latest_market_value") -> VersionedTable:
    return VersionedTable(spark, state_dir(spark, name, source))


def transfer_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the scraped transfer rows into the persistent moves table.

    One row per move (player, date, origin, destination) with its latest
    revision and the number of distinct revisions.  Re-running merges the
    same rows again and changes nothing.
    """
    state = merge_moves(moves_table(spark, root), read_table(spark, root, "transfer_history"))
    return current_moves(state)


def market_value_latest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert valuations into the persistent latest-market-value table."""
    state = merge_valuations(values_table(spark, root), read_table(spark, root, "player_market_value"))
    return latest_values(state)
