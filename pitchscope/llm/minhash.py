"""Near-duplicate groups by min-max hashing of word shingles.

Under each permutation of the shingles both the first and the last one are kept, so half
the permutations give a signature of full length.  The signature is cut into bands; sets
that agree in a whole band share a bucket and are candidates.  With 40 bands of 6 values,
one pair in 200,000 at a similarity of 0.8 shares none.  Candidates are confirmed on their
full shingle sets, and the links' connected components are the groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.llm.wordhash import mixed, shingle_hashes, text_slices, word_hashes, word_starts
from pitchscope.session import ensure_checkpoint_dir

BANDS, ROWS = 40, 6
#: Shingles that a block of sets to be compared in one task holds, about.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(77)
_TURNS = _random.integers(0, 1 << 31, BANDS * ROWS // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_JOIN = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a set under each permutation, all smallest first."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_TURNS), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(_TURNS), np.uint32)
    for at in range(0, len(short), 2048):
        turned = np.multiply.outer(_TURNS, short[at:at + 2048])
        np.minimum(low, turned.min(1), out=low)
        np.maximum(high, turned.max(1), out=high)
    return np.concatenate([low, high])


def buckets(signatures: np.ndarray) -> np.ndarray:
    """One bucket number per band and signature; bands don't share buckets."""
    bands = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mixed((bands * _JOIN).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _each_set(batch: pa.RecordBatch, words: int):
    """The shingle set of every text of the batch's last column, in order."""
    for _, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
        begin, at = word_starts(data, offsets)
        hashes = word_hashes(data, begin)
        for a, b in zip(at, at[1:], strict=False):
            yield shingle_hashes(hashes[a:b], words)


def _set_key(shingles: np.ndarray) -> int | None:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def shingle_signatures(docs: DataFrame, words: int) -> DataFrame:
    """For each document its number of shingles, a key of the whole set, and its buckets (doc_id, text_hash, text)."""
    def sign(batches):
        for batch in batches:
            sizes, keys, signs = [], [], []
            for shingles in _each_set(batch, words):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                signs.append(signature(shingles))
            flat = buckets(np.array(signs, np.uint32).reshape(-1, BANDS * ROWS)).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), pa.array(flat))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "buckets"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, set_key long, buckets array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The shingle sets themselves, by key (column text)."""
    def gather(batches):
        for batch in batches:
            sets = [s for s in _each_set(batch, words) if len(s)]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_key, sets), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(flat))], ["key", "shingles"])

    return docs.select("text").mapInArrow(gather, "key long, shingles array<long>")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): rows node, root.

    Every pass joins each node to its smallest neighbour and contracts the edges, until
    none is left; chains halve at least, and groups around one node end in two or three passes.
    """
    edges = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.min("a")).alias("next"))
        # A second step along the way of the first shortens chains.
        step = (step.alias("s").join(step.select(F.col("old").alias("via"), F.col("next").alias("beyond")), F.col("next") == F.col("via"))
                .select("old", F.col("beyond").alias("next")).checkpoint())
        roots = (roots.join(step, F.col("root") == F.col("old"), "left")
                 .select("node", F.coalesce("next", "root").alias("root")).checkpoint())
        left, right = step.toDF("a", "_a"), step.toDF("b", "_b")
        edges = (edges.join(left, "a").join(right, "b").where("_a != _b")
                 .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct().checkpoint())
    return roots


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys whose sets have 100 * intersection >= percent * union."""
    first, second = sets.toDF("a", "_left"), sets.toDF("b", "_right")
    both = F.size(F.array_intersect("_left", "_right"))
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * both >= percent * (F.size("_left") + F.size("_right") - both)).select("a", "b"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (key, label) after the groups of linked keys became one."""
    named = (links.join(labels.toDF("a", "_a"), "a").join(labels.toDF("b", "_b"), "b")
             .select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    return (labels.join(connected(named), F.col("label") == F.col("node"), "left")
            .select("key", F.coalesce("root", "label").alias("label")).checkpoint())


def _links_apart(members: pd.DataFrame, apart: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each set of ``apart`` one link to every other label that it has in ``members`` (key, label, shingles)."""
    found: list[tuple[int, int]] = []
    if len(members) and len(apart):
        keys, labels, sizes = members["key"].to_numpy(), members["label"].to_numpy(), members["shingles"].str.len().to_numpy()
        flat = np.concatenate(members["shingles"].to_list())
        order = np.argsort(flat)
        flat, owner = flat[order], np.repeat(np.arange(len(keys)), sizes)[order]
        for key, label, own in zip(apart["key"], apart["label"], apart["shingles"], strict=True):
            low, high = np.searchsorted(flat, own), np.searchsorted(flat, own, "right")
            count = high - low
            both = np.bincount(owner[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())], minlength=len(keys))
            linked = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (labels != label))
            found += [(key, keys[linked[k]]) for k in np.unique(labels[linked], return_index=True)[1]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _linked_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups among the sets of shared buckets: ``members`` (bucket, key, size) to rows key, label.

    Every bucket is filed under its set with the most company, its centre.  All sets first
    meet their centres, which unites the copies of a text without comparing them all.
    Sets that then stand outside the largest group around a centre are compared with all
    sets around it, in blocks that return links only; so no link between groups is missed.
    """
    company = (members.join(members.groupBy("bucket").agg(F.count("*").alias("rows")), "bucket")
               .groupBy("key").agg(F.sum("rows").alias("company")))
    centres = members.join(company, "key").groupBy("bucket").agg(F.max(F.struct("company", "key"))["key"].alias("centre"))
    around = members.join(centres, "bucket").select("centre", "key", "size").distinct().checkpoint()
    labels = _merged(around.select("key", F.col("key").alias("label")).distinct(),
                     _confirmed(around.where("key != centre").select(F.col("centre").alias("a"), F.col("key").alias("b")), sets, percent))
    named = around.join(labels, "key")
    divided = (named.groupBy("centre", "label").agg(F.count("*").alias("rows"), F.sum("size").alias("shingles"))
               .groupBy("centre").agg(F.max(F.struct("rows", "label"))["label"].alias("main"), F.count("*").alias("labels"),
                                      F.sum("rows").alias("rows"), F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
               .where("labels > 1 AND rows > 2").drop("labels", "rows"))
    named = named.join(divided, "centre").join(sets, "key").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    block = named.select("centre", "part", every.alias("other"), "key", "label", "shingles")
    apart = named.where("label != main").select("centre", every.alias("part"), F.col("part").alias("other"), "key", "label", "shingles")
    # toDF() gives the two sides of one table columns of their own.
    block, apart = (side.toDF(*side.columns).groupBy("centre", "part", "other") for side in (block, apart))
    return _merged(labels, block.cogroup(apart).applyInPandas(
        lambda members, apart: _links_apart(members, apart, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``words``-word shingles are similar by ``percent`` or more.

    Words are runs of anything but white space, blind to the case of A-Z; a text with fewer
    words is one shingle.  Rows: doc_id, text_hash, n_shingles, component_id (the smallest id
    of the group), kept (whether that is the document's own) and group_key, which names the
    group whether or not ids are set and unique.  Texts without words are alone, without a key.  Rows with equal id and text are equal here too; null ids count as larger than all.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    signed = shingle_signatures(docs, words).checkpoint()
    worded = signed.where("set_key IS NOT NULL")
    firsts = worded.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    members = (worded.select("set_key", "n_shingles", F.explode("buckets").alias("bucket"))
               .select("bucket", F.col("set_key").alias("key"), F.col("n_shingles").alias("size")))
    shared = members.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("bucket")
    members = members.join(shared, "bucket").distinct().checkpoint()
    wanted = members.select(F.col("key").alias("set_key")).distinct().join(firsts, "set_key").select(F.col("first").alias("_id")).distinct()
    sets = (shingle_sets(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi"), words)
            .dropDuplicates(["key"]).checkpoint())
    labels = _linked_sets(members, sets, percent)
    found = labels.join(firsts, F.col("key") == F.col("set_key"))
    groups = found.groupBy("label").agg(F.min("first").alias("group"))
    found = found.join(groups, "label").select("key", "group", "label")
    ids = firsts.join(found, F.col("set_key") == F.col("key"), "left").select(
        F.col("set_key").alias("_set"), F.coalesce("group", "first").alias("_component"), F.coalesce("label", "set_key").alias("group_key"))
    return (signed.drop("buckets").join(ids, F.col("set_key") == F.col("_set"), "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("_component")))
            .select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "group_key"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles, similar by 80% or more."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs, words=2).select("doc_id", "n_shingles", "component_id", "kept")
