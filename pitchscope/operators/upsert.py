"""Idempotent keyed merges into persistent, versioned tables.

A merge folds a batch into the current state by key with an order-free,
duplicate-insensitive rule (a maximum and a set union), so merging batches in
any order, splitting them differently, or re-applying one gives the same
table.  That is what makes the stream sinks exactly-once under replays.

Each merge writes a complete new version folder and then appends a one-row
commit record; readers take the highest committed version, so a crash
mid-write never exposes a half-written table and no earlier data is
deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a scraped move, in table order.
MOVE_COLUMNS = ("player_id", "season_name", "transfer_date", "from_team_id", "from_team_name",
                "to_team_id", "to_team_name", "transfer_type", "value_at_transfer", "transfer_fee",
                "scraped_at")
MOVE_KEY = ("player_id", "transfer_date", "from_team_id", "to_team_id")
# Latest revision first by scrape time, then by these fields (nulls lowest).
MOVE_ORDER = ("scraped_at", "transfer_fee", "value_at_transfer", "season_name", "transfer_type",
              "to_team_name", "from_team_name")


class VersionedTable:
    """A table stored as committed versions under one folder.

    Every write goes to a fresh version folder named by a sequence number
    and a random token, and is then recorded by appending a one-row commit
    record (version, folder).  Readers take the highest committed version.
    Nothing is ever deleted or overwritten, so a crash mid-write leaves the
    previous version readable, and an interrupted attempt never collides
    with its retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _latest(self):
        try:
            # Merged schemas: a commit log may hold records of an older layout without a folder.
            commits = self.spark.read.option("mergeSchema", "true").parquet(self._commits)
        except AnalysisException:
            return None
        if "folder" not in commits.columns:
            return None
        return (commits.filter(F.col("folder").isNotNull()).orderBy(F.desc("version"))
                .select("version", "folder").first())

    def latest_version(self) -> int | None:
        row = self._latest()
        return None if row is None else int(row["version"])

    def latest_path(self) -> str | None:
        row = self._latest()
        return None if row is None else row["folder"]

    def read(self) -> DataFrame | None:
        folder = self.latest_path()
        return None if folder is None else self.spark.read.parquet(folder)

    def write(self, writer) -> str:
        """Write a new version with ``writer(folder)`` and commit it; returns the folder."""
        v = (self.latest_version() or 0) + 1
        folder = f"{self.path}/v{v:08d}-{uuid.uuid4().hex[:8]}"
        writer(folder)
        self.spark.createDataFrame([(v, folder)], "version int, folder string").write.mode(
            "append").parquet(self._commits)
        return folder

    def commit(self, df: DataFrame) -> DataFrame:
        folder = self.write(lambda f: df.write.parquet(f))
        return self.spark.read.parquet(folder)


def _revision_id(cols: Sequence[str]):
    """Digest of a row's values at full precision; null differs from any text."""
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in cols]
    return F.md5(F.to_json(F.array(*marked)))


def move_state(batch: DataFrame) -> DataFrame:
    """Per move: the latest revision and the set of distinct revision ids."""
    latest = F.struct(*[F.col(c) for c in MOVE_ORDER],
                      *[F.col(c) for c in MOVE_COLUMNS if c not in MOVE_ORDER and c not in MOVE_KEY])
    return (batch.select(*MOVE_COLUMNS)
            .withColumn("_rev", _revision_id(MOVE_COLUMNS))
            .groupBy(*MOVE_KEY)
            .agg(F.max(latest).alias("latest"), F.collect_set("_rev").alias("revisions")))


def merge_move_states(states: Sequence[DataFrame]) -> DataFrame:
    all_states = states[0]
    for s in states[1:]:
        all_states = all_states.unionByName(s)
    return all_states.groupBy(*MOVE_KEY).agg(
        F.max("latest").alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("revisions"))).alias("revisions"))


def current_moves(state: DataFrame) -> DataFrame:
    """The moves table: one current row per move with its revision count."""
    return state.select(*[F.col(c) if c in MOVE_KEY else F.col(f"latest.{c}").alias(c)
                          for c in MOVE_COLUMNS],
                        F.size("revisions").cast("bigint").alias("revision_count"))


def merge_moves(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Merge scraped transfer rows into the persistent moves state; returns the new state."""
    incoming = move_state(batch)
    prior = table.read()
    merged = incoming if prior is None else merge_move_states([prior, incoming])
    return table.commit(merged)


def valuation_state(batch: DataFrame) -> DataFrame:
    """Per player: the latest non-null valuation and the set of distinct valuations."""
    v = batch.filter(F.col("value").isNotNull() & F.col("player_id").isNotNull())
    pair = F.struct(F.col("date_unix"), F.col("value"))
    return v.groupBy("player_id").agg(F.max(pair).alias("latest"),
                                      F.collect_set(pair).alias("valuations"))


def merge_valuation_states(states: Sequence[DataFrame]) -> DataFrame:
    all_states = states[0]
    for s in states[1:]:
        all_states = all_states.unionByName(s)
    return all_states.groupBy("player_id").agg(
        F.max("latest").alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("valuations"))).alias("valuations"))


def latest_values(state: DataFrame) -> DataFrame:
    """The latest-value table: one row per player."""
    return state.select(
        "player_id", F.col("latest.date_unix").alias("date_unix"),
        F.date_from_unix_date(F.floor(F.col("latest.date_unix") / 86400).cast("int")).alias("latest_date"),
        F.col("latest.value").alias("value"),
        F.size("valuations").cast("bigint").alias("valuation_count"))


def merge_valuations(table: VersionedTable, batch: DataFrame) -> DataFrame:
    incoming = valuation_state(batch)
    prior = table.read()
    merged = incoming if prior is None else merge_valuation_states([prior, incoming])
    return table.commit(merged)


def replace_by_key(table: VersionedTable, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert rows that carry complete current values: a key's new row replaces its old one."""
    prior = table.read()
    if prior is None:
        return table.commit(batch)
    new = batch.select(*[F.col(c).alias(f"_new_{c}") for c in key])
    same = [prior[c].eqNullSafe(new[f"_new_{c}"]) for c in key]
    kept = prior.join(new, same, "left_anti")
    return table.commit(kept.unionByName(batch))
