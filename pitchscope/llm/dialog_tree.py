"""The tree of shared conversation beginnings, and what storing each beginning once saves.

A node is a distinct sequence of first turns.  Sums over subtrees come from an Euler tour: each
node has an arc that enters it and one that leaves it, the arcs form one linked list through the
whole tree, and what the list gathers between a node's two arcs is its subtree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchscope.llm.list_ranking import MOST_SEGMENTS, sums_before
from pitchscope.llm.storage import new_folder

#: Children of one node are chained in so many parts, as one node may have most of all nodes below it.
PARTS = 1024
#: Ids up to so far apart are written into one text before a node's texts are digested in order.
ID_RANGE = 4096
_KEY = ["depth", "k1", "k2"]


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the key of its first turns, that of one turn less, and the last turn's length.

    A key is the exclusive-or of 128-bit hashes of each turn with its place.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (turns.where(F.col("conv_id").isNotNull())
              .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("size"),
                      F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"))
              .withColumn("depth", F.row_number().over(order))
              .withColumn("ends", F.lead("depth").over(order).isNull()))
    for k in ("1", "2"):
        own = F.xxhash64("depth", f"h{k}")
        placed = placed.withColumn(f"k{k}", F.bit_xor(own).over(until)).withColumn(f"up{k}", F.col(f"k{k}").bitwiseXOR(own))
    return placed.select("conv_id", *_KEY, "up1", "up2", "size", "ends")


def _digests(ends: DataFrame) -> DataFrame:
    """Per node key, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas."""
    texts = (ends.groupBy(*_KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        schema = pa.schema([("depth", pa.int32()), ("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
        key, running = None, None
        for batch in batches:
            found = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in [*_KEY, "ids"]), strict=True):
                if own == key:
                    running.update(f",{ids}".encode())
                    continue
                if key:
                    found.append(dict(zip(schema.names, (*key, running.hexdigest()), strict=True)))
                key, running = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(found, schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, running.hexdigest()), strict=True))], schema)

    ordered = texts.repartition(*_KEY).sortWithinPartitions(*_KEY, "range")
    return ordered.mapInArrow(digest, "depth int, k1 long, k2 long, ends_sha256 string")


def _arc(conv_id: str, depth: Column, leaves: bool) -> Column:
    """Name of the arc that enters or leaves a node; a node's smallest member and depth name it."""
    return F.when(F.col(conv_id).isNotNull(), F.struct(F.col(conv_id).alias("conv_id"), depth.alias("depth"), F.lit(leaves).alias("leaves")))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour as a linked list, with the leaves and savings that each adds."""
    below = nodes.where("depth > 0").withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)))
    parent = [F.col("parent_conv_id"), F.col("depth")]
    firsts = below.groupBy(*parent, "part").agg(F.min("conv_id").alias("first"))
    later = firsts.withColumn("later", F.lead("first").over(Window.partitionBy(*parent).orderBy("part"))).drop("first")
    beside = (below.withColumn("beside", F.lead("conv_id").over(Window.partitionBy(*parent, "part").orderBy("conv_id")))
              .join(later, ["parent_conv_id", "depth", "part"])
              .select("conv_id", "depth", F.coalesce("beside", "later").alias("beside")))
    child = firsts.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.min_by("first", "part").alias("child"))
    depth = F.col("depth")
    linked = nodes.join(beside, ["conv_id", "depth"], "left").join(child, ["conv_id", "depth"], "left")
    enter = F.struct(_arc("conv_id", depth, False).alias("id"), F.coalesce(_arc("child", depth + 1, False), _arc("conv_id", depth, True)).alias("next"),
                     F.col("child").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    leave = F.struct(_arc("conv_id", depth, True).alias("id"), F.coalesce(_arc("beside", depth, False), _arc("parent_conv_id", depth - 1, True)).alias("next"),
                     F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    return linked.select(F.inline(F.array(enter, leave)))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most: int = MOST_SEGMENTS) -> DataFrame:
    """All distinct beginnings of conversations, from the empty one on, with sums over their subtrees.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids
    that have no turn.  Turns are taken in ascending order, null first, those with equal
    numbers in a fixed order by content; null roles and texts count as empty, repeated rows
    are turns of their own, and rows without conv_id are left out.  A conversation is read in
    order by one task.  Returns per node: conv_id (smallest member) and depth, which name it;
    parent_conv_id; n_convs (members); n_children; n_leaves (childless nodes in its subtree);
    saved_tokens (characters that the subtree needn't repeat); ends_sha256 (of the ids that
    end there).  No conversation gives no node.  ``most`` is the list length that one task may walk along.
    """
    spark = turns.sparkSession
    folder = new_folder(spark, "dialogs")
    _beginnings(turns).write.parquet(f"{folder}/beginnings")
    rows = spark.read.parquet(f"{folder}/beginnings")
    started = rows.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        started = started.unionByName(silent.join(started, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    zero = F.lit(0).cast("long")
    rows = rows.unionByName(started.select("conv_id", F.lit(0).alias("depth"), *[zero.alias(c) for c in ("k1", "k2", "up1", "up2", "size")], "ends"))

    nodes = rows.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
                                    F.min("up1").alias("up1"), F.min("up2").alias("up2"))
    nodes.write.parquet(f"{folder}/keyed")
    nodes = spark.read.parquet(f"{folder}/keyed")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    nodes.join(above, ["depth", "up1", "up2"], "left").drop("up1", "up2").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    sums = sums_before(_tour(nodes), ["n_leaves", "saved_tokens"], most)
    inside = (sums.groupBy("id.conv_id", "id.depth")  # what lies between a node's two arcs
              .agg(*[(F.max(c) - F.min(c)).alias(c) for c in ("n_leaves", "saved_tokens")]))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nothing = hashlib.sha256().hexdigest()
    return (nodes.join(_digests(rows.where("ends")), _KEY, "left").join(inside, ["conv_id", "depth"])
            .join(children, ["conv_id", "depth"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
