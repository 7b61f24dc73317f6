"""Mixing sources to target weights by order sampling, in SQL functions only.

Each source gets a target number of words.  Its documents are taken whole as often as the
target holds the source, and the rest of the target is drawn without repeats: every
document has a uniform random number, and documents are taken in its rising order until
the words are reached.  One that no longer fits is passed over, and the draw goes on
behind it.  Documents of a source thus enter with equal probability, save that very long
ones fit less often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.session import ensure_checkpoint_dir

#: Ranks are first cut into so many equal steps of the random number, and counted per step.
STEPS = 4096
#: Documents that are put in order at once where a source fills up, if a step has no more.
LINE_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of runs of anything but space, tab, newline, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source: ``share`` of all words dealt out by weight, at most ``most`` times a source.

    ``sizes`` has one row per source (source, source_size).  Sources in code-point order,
    null last, take ``weights`` in turn.  What a full source can't take is dealt to the
    others by weight: with sources ordered by how soon they fill, the first level that
    leaves the next source unfilled holds for all that follow.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("full_at", F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                                  - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def _fill(docs: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """Draw documents in the order of their random number, each that still fits its source's room.

    Every pass goes on behind the last one with the documents that fit the room left.  It
    takes the steps that fit as a whole, then walks document by document through the steps
    that follow.  A row per source and pass: documents of up to _room words with a random
    number between _after and _first are drawn, and those listed in _rows.
    """
    up_to = Window.partitionBy("source").orderBy("_step")
    state = sources.where("_rest > 0").select("_source", F.col("_rest").alias("_room"), F.lit(-1.0).alias("_after"))
    passes = None
    while passes is None or not state.isEmpty():
        fitting = docs.join(state, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_u") > F.col("_after"))
                            & (F.col("size") > 0) & (F.col("size") <= F.col("_room")))
        edges = (fitting.groupBy("source", F.floor(F.col("_u") * STEPS).alias("_step"))
                 .agg(F.sum("size").alias("_words"), F.count("*").alias("_count"), F.min("_u").alias("_from"), F.max("_u").alias("_to"),
                      F.first("_room").alias("_room"))
                 .withColumn("_reached", F.sum("_words").over(up_to)).where("_reached > _room")
                 .withColumn("_line", F.sum("_count").over(up_to)).where((F.col("_line") == F.col("_count")) | (F.col("_line") <= LINE_ROWS))
                 .groupBy(F.col("source").alias("_of"))
                 .agg(F.min("_from").alias("_first"), F.max("_to").alias("_last"),
                      F.max(F.col("_room") - F.col("_reached") + F.col("_words")).alias("_left")))
        walked = F.aggregate(
            "_line", F.struct(F.col("_left").alias("room"), F.array().cast("array<long>").alias("rows")),
            lambda found, doc: F.when(doc["size"] <= found["room"], F.struct(
                (found["room"] - doc["size"]).alias("room"), F.array_append(found["rows"], doc["_row"]).alias("rows"))).otherwise(found))
        lines = (fitting.join(edges, F.col("source").eqNullSafe(F.col("_of")) & F.col("_u").between(F.col("_first"), F.col("_last")))
                 .groupBy("_of", "_first", "_last", "_left").agg(F.sort_array(F.collect_list(F.struct("_u", "size", key, "_row"))).alias("_line"))
                 .select("_of", "_first", "_last", walked.alias("_end")))
        # A source without such a line takes all that fits.
        found = (state.join(lines, F.col("_source").eqNullSafe(F.col("_of")), "left")
                 .select("_source", "_room", "_after", F.coalesce("_first", F.lit(2.0)).alias("_first"), "_last",
                         F.col("_end.room").alias("_left"), F.col("_end.rows").alias("_rows")).checkpoint())
        passes = found if passes is None else passes.union(found)
        state = found.where("_left >= 1").select("_source", F.col("_left").alias("_room"), F.col("_last").alias("_after"))
    return passes


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: int = 2, seed: int = 0,
        key: str = "doc_id") -> DataFrame:
    """How often each document enters the mix: the rows of ``docs`` with source_size, target and copies.

    ``docs`` needs ``key``, source and size (words) and should be slim; it is stored once.
    Random numbers come from a hash of the key, so reruns agree; ties go to the smaller
    document.  A source's remaining gap after the ordered draw is closed by the one document
    left whose size is nearest to it, if that brings the words closer.  Documents without
    words follow their random number alone.  No source is ever gathered in one task: ranks
    are counted in steps of the random number, and only the steps in which a source fills
    up are put in order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = (docs.withColumn("_u", (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / float(1 << 53))
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    sources = (source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
               .withColumn("_times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
               .withColumn("_whole", F.floor("_times"))
               .withColumn("_p", F.col("_times") - F.col("_whole"))
               .withColumn("_rest", F.col("_p") * F.col("source_size"))
               .select(F.col("source").alias("_source"), "source_size", "target", "_whole", "_p", "_rest").checkpoint())
    passes = _fill(docs, sources, key)
    stretches = passes.groupBy(F.col("_source").alias("_of")).agg(F.collect_list(F.struct("_room", "_after", "_first")).alias("_stretches"))
    within = F.exists("_stretches", lambda s: (F.col("_u") > s["_after"]) & (F.col("_u") < s["_first"]) & (F.col("size") <= s["_room"]))
    # One row per source, so no source's documents are brought together.
    drawn = (docs.join(F.broadcast(sources.join(stretches, F.col("_source").eqNullSafe(F.col("_of")), "left")),
                       F.col("source").eqNullSafe(F.col("_source")))
             .join(passes.select(F.explode("_rows").alias("_single")), F.col("_row") == F.col("_single"), "left")
             .withColumn("_drawn", F.when(F.col("size") > 0, F.col("_single").isNotNull() | F.coalesce(within, F.lit(False)))
                         .otherwise(F.col("_u") < F.col("_p")))
             .select(*docs.columns, "source_size", "target", "_whole", "_rest", "_drawn").checkpoint())
    gaps = drawn.groupBy("source").agg((F.first("_rest") - F.sum(F.when(F.col("_drawn"), F.col("size")).otherwise(0))).alias("_gap"))
    last = (drawn.where(~F.col("_drawn") & (F.col("size") > 0) & (F.col("_rest") > 0))
            .join(gaps.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
            .where(F.abs(F.col("_gap") - F.col("size")) < F.col("_gap"))
            .groupBy("source").agg(F.min(F.struct(F.abs(F.col("_gap") - F.col("size")), "_u", "size", key, "_row"))["_row"].alias("_last"))
            .select("_last"))
    return (drawn.join(last, F.col("_row") == F.col("_last"), "left")
            .withColumn("copies", (F.col("_whole") + (F.col("_drawn") | F.col("_last").isNotNull()).cast("int")).cast("int"))
            .drop("_u", "_row", "_whole", "_rest", "_drawn", "_last"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words, none over twice its own."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(docs, [3, 1, 2], share=1.5).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
