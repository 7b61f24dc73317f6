"""Weighted rendezvous hashing of records over shards, in SQL functions only.

Every shard draws a random number for each record's key; the shard with the best draw, in
proportion to its weight, takes the record.  A new shard changes no draw of the others, so
it takes records only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.llm.numbering import number_within
from pitchscope.session import ensure_checkpoint_dir


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's bid for a key: -ln(uniform) / weight, the time to a random arrival; the least wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that takes ``key``; null keys share one shard.  Weights must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.coalesce(key.cast("string"), F.lit(""))
    bids = [F.struct(_draw(key, shard, weight).alias("bid"), F.lit(shard).alias("shard"))
            for shard, weight in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str, order: Sequence[str]) -> DataFrame:
    """Add each record's shard and its slot, counted from 0 without gaps within the shard.

    ``docs`` should be slim: it is stored once in the checkpoint folder.  Slots follow a
    hash of the ``order`` columns, so reruns agree; rows equal in them may swap slots.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    placed = docs.withColumn("shard", rendezvous_shard(F.col(key), weights)).checkpoint()
    return number_within(placed, "shard", list(order), "slot")


def write_shards(docs: DataFrame, weights: Sequence[float], key: str, folder: str) -> None:
    """Write whole records as Parquet, one folder ``shard=N`` for each shard."""
    docs.withColumn("shard", rendezvous_shard(F.col(key), weights)).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Place all documents into equal shards by doc_id, and say where one more shard would put them.

    Null texts have 0 bytes; null ids share a shard; an empty table has no rows.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    placed = assign_shards(docs, [1.0] * shards, "doc_id", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
