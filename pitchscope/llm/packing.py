"""Packing documents into as few fixed-length sequences as possible, by length patterns.

Only the histogram of lengths matters for a good packing.  Lengths are rounded to bins, all
patterns of one to three documents that fill a sequence are listed, and non-negative least
squares finds how often to repeat each pattern to use up the histogram.  The repeats,
rounded down, place all but the shortest document of each pattern.  Best fit by exact
length then fills the patterns up and packs what is left over.  The plan says which ranks of each length go to which sequences, so
documents find their place by their rank and are never gathered.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.llm.numbering import number_within
from pitchscope.llm.tokens import encoder, tokenizer_file
from pitchscope.session import ensure_checkpoint_dir

BINS = 64


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method: few entries of x are positive."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(4 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-7 * max(1.0, b.max(initial=0)):
            break
        active[best] = True
        while True:
            use = np.flatnonzero(active)
            part = a[:, use]
            solved = np.linalg.solve(part.T @ part + 1e-9 * np.eye(len(use)), part.T @ b)
            if (solved > 0).all():
                x[:] = 0
                x[use] = solved
                break
            low = solved <= 0
            step = (x[use][low] / np.maximum(x[use][low] - solved[low], 1e-300)).min()
            x[use] += step * (solved - x[use])
            gone = use[(x[use] <= 1e-12) & low]
            x[gone] = 0
            active[gone] = False
    return x


def length_patterns(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` with one, two or three documents of whole bins, longest first."""
    return ([(bins,)] + [(bins - k, k) for k in range(1, bins // 2 + 1)]
            + [(bins - i - j, i, j) for j in range(1, bins // 3 + 1) for i in range(j, (bins - j) // 2 + 1)])


def packing_plan(histogram: np.ndarray, most: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where documents go by length and rank, and the number of sequences.

    ``histogram[n]`` counts the documents of n tokens, 0 < n <= most.  A plan row (length,
    first, items, sequence, spread) sends rank ``first + k`` of that length, k < items, to
    sequence ``sequence + k % spread``.  The plan's size depends on ``most`` alone, as does
    the time to make it.
    """
    unit = -(-most // BINS)
    bins = -(-most // unit)
    left, used = histogram.astype(np.int64).tolist(), [0] * (most + 1)
    rows: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
    sequences = 0

    def place(length: int, items: int, sequence: int, spread: int) -> None:
        rows.append((length, used[length], items, sequence, spread))
        used[length] += items
        left[length] -= items

    half = unit // 2
    in_bin = [range(unit * (k + 1) - half - 1, unit * k - half - 1 if k > 1 else 0, -1) for k in range(bins + 1)]
    count = lambda k: sum(left[n] for n in in_bin[k] if 0 < n <= most)
    wanted = np.array([count(k) for k in range(1, bins + 1)], float)
    patterns = length_patterns(bins)
    matrix = np.zeros((bins, len(patterns)))
    for column, pattern in enumerate(patterns):
        for k in pattern:
            matrix[k - 1, column] += 1
    repeats = np.floor(nonnegative_least_squares(matrix, wanted) + 1e-6).astype(np.int64)
    for column in np.flatnonzero(repeats).tolist():
        pattern = patterns[column]
        times = min([int(repeats[column]), *(count(k) // pattern.count(k) for k in pattern)])
        filled: dict[int, int] = defaultdict(int)  # change of the filled length at each place among the repeats
        for k in pattern[:-1] or pattern:
            at = 0
            for length in in_bin[k]:
                if 0 < length <= most and (items := min(left[length], times - at)):
                    place(length, items, sequences + at, items)
                    filled[at] += length
                    filled[at + items] -= length
                    at += items
        tokens, places = 0, sorted(filled)
        for at, end in zip(places, places[1:], strict=False):
            tokens += filled[at]
            free[most - tokens].append((sequences + at, end - at))
        sequences += times
    for length in range(most, 0, -1):
        while left[length]:
            room = next((n for n in range(length, most) if free.get(n)), None)
            if room is None:
                each = min(most // length, left[length])
                room, first, spread = most, sequences, left[length] // each
                sequences += spread
            else:
                first, spread = free[room].pop()
                each = min(room // length, max(1, left[length] // spread))
            taking = min(spread, left[length] // each)
            if taking < spread:
                free[room].append((first + taking, spread - taking))
            place(length, taking * each, first, taking)
            free[room - each * length].append((first, taking))
    return rows, sequences


def pack(pieces: DataFrame, most: int, order: list[str]) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``most`` tokens (column length).

    ``pieces`` is stored once and should be slim.  Pieces of ``most`` tokens stand alone.
    The rest is ranked within its length by the ``order`` columns.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    histogram = np.zeros(most + 1, np.int64)
    for length, n in pieces.where(F.col("length") < most).groupBy("length").count().collect():  # at most `most` rows
        histogram[length] = n
    rows, sequences = packing_plan(histogram, most)
    plan = spark.createDataFrame(rows or [(0, 0, 0, 0, 1)], "_length long, _first long, _items long, _sequence long, _spread long")
    ranked = number_within(pieces.where(F.col("length") < most), "length", order, "_rank")
    since = F.col("_rank") - F.col("_first")
    # The plan's size is bounded by the sequence length, whatever the number of documents.
    placed = (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (since >= 0) & (since < F.col("_items")))
              .withColumn("sequence_id", F.col("_sequence") + since % F.col("_spread")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_row").rowsBetween(Window.unboundedPreceding, -1)
    shared = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    alone = (pieces.where(F.col("length") == most)
             .withColumn("sequence_id", F.col("_row") + sequences).withColumn("offset", F.lit(0).cast("long")))
    columns = [c for c in pieces.columns if c != "_row"] + ["sequence_id", "offset"]
    return shared.select(columns).unionByName(alone.select(columns))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, most: int) -> DataFrame:
    """The token ids of each text and ``end_id``, cut into pieces of ``most`` tokens, the first being what is over.

    Rows: doc_id, piece, start, length and ids_crc32 (of the ids as little-endian 32-bit
    integers).  A null text counts as empty and gives one piece with the end id.
    """
    def cut(batches):
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, ids, at in encode(batch.column(1)):
                out: list[tuple] = []
                raw = np.insert(ids, at[1:], end_id).astype("<u4").tobytes()
                ends = (at + np.arange(len(at))).tolist()
                for k, (begin, end) in enumerate(zip(ends, ends[1:], strict=False)):
                    first = (end - begin) % most or most
                    for piece, stop in enumerate(range(begin + first, end + 1, most)):
                        start = max(begin, stop - most) if piece else begin
                        out.append((doc_ids[row + k], piece, start - begin, stop - start, zlib.crc32(raw[4 * start:4 * stop])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def document_sequences(spark: SparkSession, root: str, most: int = 2048) -> DataFrame:
    """Pack all documents, in tokens of the byte tokenizer and ended by id 0, into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, most=most)
    return pack(pieces, most, ["doc_id", "piece", "ids_crc32"])
