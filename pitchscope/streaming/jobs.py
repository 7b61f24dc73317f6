"""Structured Streaming jobs over scraped rows arriving as Parquet files.

Every job reads a folder of Parquet files as a stream, checkpoints its
progress (and its aggregation state) in the shared checkpoint folder, and
writes through ``foreachBatch`` into a versioned table with an idempotent
merge.  A micro-batch replayed after a failure therefore changes nothing,
a restart resumes from the checkpoint without losing rows, and no row is
ever dropped for lateness (there is no watermark: late rows update their
key however late they arrive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.functions.seasons import LATEST_SEASON, season_from_label
from pitchscope.operators.upsert import (MOVE_KEY, VersionedTable, current_moves, merge_moves,
                                         latest_values, merge_valuations, replace_by_key)
from pitchscope.plans.features import METRICS
from pitchscope.session import state_dir
from pitchscope.sources.tables import declared_schema


def source_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream of a raw table's Parquet files in ``folder`` with its declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The stream of ``<root>/<table>.parquet``, which may be one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return source_stream(spark, f"{root}/{table}.parquet", table, files_per_batch=files_per_batch)
    return source_stream(spark, root, table, f"{table}.parquet", files_per_batch)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _paths(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    base = state_dir(spark, f"streams/{name}", source)
    return f"{base}/table", f"{base}/_checkpoint"


# ---------------------------------------------------------------- transfers -> moves

def ingest_transfers(spark: SparkSession, stream: DataFrame, source: str,
                     name: str = "transfer_ingest", available_now: bool = True):
    """Merge each micro-batch of scraped transfer rows into the moves table."""
    table_path, checkpoint = _paths(spark, name, source)
    table = VersionedTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_moves(table, batch)

    _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)
    return table


def transfer_stream_ingest(spark: SparkSession, root: str, files_per_batch: int | None = None,
                           name: str = "transfer_ingest") -> DataFrame:
    """Stream the transfer table into the current-moves table and return that table."""
    stream = table_stream(spark, root, "transfer_history", files_per_batch)
    table = ingest_transfers(spark, stream, root, name)
    return current_moves(table.read())


# ---------------------------------------------------------------- monthly move counts

def month_move_rows(stream: DataFrame) -> DataFrame:
    """Streaming counts per (month, type, move); state holds one row per move and month."""
    dated = stream.filter(F.col("transfer_date").isNotNull())
    return (dated.groupBy(F.trunc("transfer_date", "month").alias("month"), "transfer_type", *MOVE_KEY)
            .agg(F.count(F.lit(1)).alias("rows")))


def count_months(spark: SparkSession, stream: DataFrame, source: str,
                 name: str = "transfer_month_counts", available_now: bool = True):
    table_path, checkpoint = _paths(spark, name, source)
    table = VersionedTable(spark, table_path)
    key = ["month", "transfer_type", *MOVE_KEY]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(table, batch.dropDuplicates(key), key)

    _run(month_move_rows(stream).writeStream.outputMode("update").foreachBatch(upsert),
         checkpoint, available_now)
    return table


def month_counts(per_move: DataFrame) -> DataFrame:
    return per_move.groupBy("month", "transfer_type").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("moves"))


def transfer_month_counts_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                                 name: str = "transfer_month_counts") -> DataFrame:
    """Running counts of rows and distinct moves per calendar month and transfer type."""
    stream = table_stream(spark, root, "transfer_history", files_per_batch)
    table = count_months(spark, stream, root, name)
    return month_counts(table.read())


# ---------------------------------------------------------------- latest market value

def upsert_valuations(spark: SparkSession, stream: DataFrame, source: str,
                      name: str = "market_value_upsert", available_now: bool = True):
    table_path, checkpoint = _paths(spark, name, source)
    table = VersionedTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_valuations(table, batch)

    _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)
    return table


def market_value_stream_upsert(spark: SparkSession, root: str, files_per_batch: int | None = None,
                               name: str = "market_value_upsert") -> DataFrame:
    """Keep each player's latest market value from the valuation stream."""
    stream = table_stream(spark, root, "player_market_value", files_per_batch)
    return latest_values(upsert_valuations(spark, stream, root, name).read())


# ---------------------------------------------------------------- career totals

def career_total_updates(stream: DataFrame) -> DataFrame:
    """Streaming career sums per player over rows whose season label parses."""
    season = season_from_label("season_name")
    rows = stream.filter(season.isNotNull() & (season <= LATEST_SEASON))
    return rows.groupBy("player_id").agg(*[F.sum(m).alias(f"{m}_total") for m in METRICS])


def keep_career_totals(spark: SparkSession, stream: DataFrame, source: str,
                       name: str = "career_totals", available_now: bool = True):
    table_path, checkpoint = _paths(spark, name, source)
    table = VersionedTable(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(table, batch.dropDuplicates(["player_id"]), ["player_id"])

    _run(career_total_updates(stream).writeStream.outputMode("update").foreachBatch(upsert),
         checkpoint, available_now)
    return table


def career_totals_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                         name: str = "career_totals") -> DataFrame:
    """Career totals of the twelve metrics, kept up to date from the performance stream."""
    stream = table_stream(spark, root, "player_performances", files_per_batch)
    return keep_career_totals(spark, stream, root, name).read()
