"""Sums along a linked list that no single machine could hold or walk."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchscope.llm.storage import new_folder

#: So many segments are few enough for one task to walk along; longer lists are joined up further.
MOST_SEGMENTS = 8192


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sums_before(arcs: DataFrame, weights: list[str], most: int = MOST_SEGMENTS) -> DataFrame:
    """For each element of a linked list, the sums of the weights of all elements before it.

    ``arcs`` has ``id``, ``next`` (the id of the following element, null at the end) and the
    weights.  In each round a coin per element decides: tails behind heads are taken up by
    them, about a quarter of the list, until ``most`` segments are left.  One task adds these
    up, then the elements taken up follow in reverse order, each behind its head.  Every
    round is stored, so a lost executor costs one round at most.
    """
    folder = new_folder(arcs.sparkSession, "ranking")
    segments = _stored(arcs.select("id", "next", *weights), f"{folder}/arcs")
    taken: list[DataFrame] = []
    while segments.count() > most:
        turn = len(taken)

        def heads(element: Column, turn: int = turn) -> Column:
            return F.xxhash64(F.lit(turn), element) % 2 == 0

        ahead = segments.where(heads(F.col("id"))).select(F.struct("*").alias("head"))
        behind = segments.where(~heads(F.col("id"))).select(F.struct("*").alias("tail"))
        pairs = _stored(ahead.join(behind, F.col("head.next") == F.col("tail.id"), "full_outer"), f"{folder}/pairs-{turn}")
        both = F.col("head").isNotNull() & F.col("tail").isNotNull()
        taken.append(pairs.where(both).select(F.col("tail.id").alias("id"), F.col("head.id").alias("behind"), *[F.col(f"head.{w}").alias(w) for w in weights]))
        segments = pairs.select(
            F.coalesce("head.id", "tail.id").alias("id"), F.when(F.col("tail").isNotNull(), F.col("tail.next")).otherwise(F.col("head.next")).alias("next"),
            *[(F.coalesce(f"head.{w}", F.lit(0)) + F.coalesce(f"tail.{w}", F.lit(0))).alias(w) for w in weights])
    sums = _stored(_walk(segments, weights), f"{folder}/walked")
    for turn in reversed(range(len(taken))):
        before = sums.select(F.col("id").alias("behind"), *[F.col(w).alias(f"_{w}") for w in weights])
        found = taken[turn].join(before, "behind").select("id", *[(F.col(w) + F.col(f"_{w}")).alias(w) for w in weights])
        sums = _stored(sums.unionByName(found), f"{folder}/sums-{turn}")
    return sums


def _walk(segments: DataFrame, weights: list[str]) -> DataFrame:
    """The sums before each segment, by one walk along them."""
    def walk(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        rows = table.to_pylist() if table else []
        follows = {str(row["next"]) for row in rows}
        by_id = {str(row["id"]): row for row in rows}
        at = next((row for key, row in by_id.items() if key not in follows), None)
        sums, found = dict.fromkeys(weights, 0), []
        while at:
            found.append({"id": at["id"], **sums})
            sums = {w: sums[w] + at[w] for w in weights}
            at = by_id.get(str(at["next"]))
        if found:
            yield pa.RecordBatch.from_pylist(found, table.schema.remove(table.schema.get_field_index("next")))

    return segments.repartition(1).mapInArrow(walk, segments.drop("next").schema)
