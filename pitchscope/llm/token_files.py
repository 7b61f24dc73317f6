"""Token files: frequency-ranked ids in one to four bytes each, control bytes kept apart.

A file is a run of segments.  Each segment ranks the ids of its own documents by how
often they occur there, so the frequent ones take one byte, and stands alone: it holds the
ranking, the documents' ids and lengths, the control bytes (two bits per token: its number
of bytes less one) and the bytes of the ranks.  A reader turns control bytes into byte
positions with two lookup tables and needs no loop over tokens.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.llm.storage import new_folder, read_stream, written_file
from pitchscope.llm.tokens import encoder, tokenizer_file

#: A segment is closed at so many tokens, which bounds the memory of writers and readers.
SEGMENT_TOKENS = 1 << 20
_HEADER = "<4sIQII"
_MAGIC = b"FRQ1"

_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_TOTAL = _SIZES.sum(1)
_BEFORE = np.cumsum(_SIZES, 1) - _SIZES
#: For each control byte, where the 16 bytes of its four ranks come from; -1 is a zero byte.
_SOURCE = np.where(np.arange(4) < _SIZES[:, :, None], _BEFORE[:, :, None] + np.arange(4), -1).reshape(256, 16)


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The ids by falling frequency, the control bytes and the bytes of the ranks."""
    ranked, which, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    ranks = np.append(rank[which], np.zeros(-len(ids) % 4, np.uint32)).astype("<u4")
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = ((size.reshape(-1, 4) - 1) << np.array([0, 2, 4, 6])).sum(1).astype(np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return ranked[order].astype("<u4"), control.tobytes(), data.tobytes()


def unpack_ids(ranked: np.ndarray, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The inverse of pack_ids."""
    if not n_tokens:
        return np.empty(0, np.uint32)
    control = np.frombuffer(control, np.uint8)
    padded = np.frombuffer(data + b"\0", np.uint8)
    total = _TOTAL[control]
    source = _SOURCE[control]
    place = np.where(source < 0, len(data), source + (np.cumsum(total) - total)[:, None])
    return ranked[padded[place].view("<u4").ravel()[:n_tokens]]


def write_segment(out, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    ranked, control, data = pack_ids(ids)
    out.write(struct.pack(_HEADER, _MAGIC, len(doc_ids), len(ids), len(ranked), len(data)))
    out.write(np.array([i is None for i in doc_ids], np.uint8).tobytes())
    out.write(np.array([i or 0 for i in doc_ids], "<i8").tobytes())
    out.write(np.array(lengths, "<u4").tobytes())
    out.write(ranked.tobytes())
    out.write(control)
    out.write(data)


def read_segments(source) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of each segment of an open file."""
    while head := source.read(struct.calcsize(_HEADER)):
        magic, n_docs, n_tokens, n_ranked, n_data = struct.unpack(_HEADER, head)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        missing = np.frombuffer(source.read(n_docs), np.uint8)
        doc_ids = np.frombuffer(source.read(8 * n_docs), "<i8").tolist()
        lengths = np.frombuffer(source.read(4 * n_docs), "<u4").astype(np.int64)
        ranked = np.frombuffer(source.read(4 * n_ranked), "<u4")
        control = source.read((n_tokens + 3) // 4)
        ids = unpack_ids(ranked, control, source.read(n_data), n_tokens)
        yield [None if gone else i for i, gone in zip(doc_ids, missing, strict=True)], lengths, ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, end each with ``end_id`` and write the ids in ascending document order.

    Each range of document ids becomes one file.  Null texts count as empty, null ids come
    first, documents with equal ids follow each other by text.  Returns the manifest, one
    row per file: number (ascending with the documents), path, tokens, and the tokens in the files before it.
    """
    def write(batches):
        number = TaskContext.get().partitionId()
        path, total, encode = f"{folder}/tokens-{number:06d}.bin", 0, encoder(tokenizer_path).encode
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        with written_file(path) as out:
            for batch in batches:
                own = batch.column(0).to_pylist()
                for row, ids, at in encode(batch.column(1)):
                    n = len(at) - 1
                    held.append(np.insert(ids, at[1:], end_id))
                    lengths += (np.diff(at) + 1).tolist()
                    doc_ids += own[row:row + n]
                    total += len(ids) + n
                    if sum(map(len, held)) >= SEGMENT_TOKENS:
                        write_segment(out, doc_ids, lengths, np.concatenate(held))
                        doc_ids, lengths, held = [], [], []
            if doc_ids:
                write_segment(out, doc_ids, lengths, np.concatenate(held))
        yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "tokens": [total]})

    spark = docs.sparkSession
    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, "number long, path string, tokens long")
     .write.parquet(f"{folder}/manifest"))
    # One small row per file, so one task can add them up.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/manifest")
            .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (tokens before it), n_tokens, ids_crc32."""
    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with read_stream(path) as source:
                    for doc_ids, lengths, ids in read_segments(source):
                        ends = np.cumsum(lengths)
                        raw = ids.astype("<u4").tobytes()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(doc_ids, pa.int64()), "start": start + ends - lengths, "n_tokens": lengths,
                            "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(
                                ends.tolist(), lengths.tolist(), strict=True)], pa.int64())})
                        start += int(ends[-1])

    files = max(1, manifest.count())
    return (manifest.repartitionById(files, F.col("number").cast("int") % files).select("path", "before")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files with the word tokenizer, end id 2, and read them back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return read_token_files(write_token_files(
        docs, new_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), end_id=2))
