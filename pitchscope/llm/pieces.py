"""SentencePiece ids of whole texts by exact backtracking, and texts from ids.

A merge-type model joins the best neighbouring parts of a text until nothing joins.  A row of
pieces is its result exactly if each two neighbours, joined and merged anew, fall into the same
two pieces.  So the encoder walks along the text, takes the longest piece that fits the one
before it, and steps back where none fits.  Places from which the rest can't be encoded are
marked, so none is tried twice and the work stays linear in the text.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchscope.llm.tokens import tokenizer_file
from pitchscope.llm.workers import kept

#: How models write a space.
SPACE = "▁"
#: A worker remembers the ids of so many different words of so many characters at most.
MOST_WORDS, WORD_LENGTH = 2_000_000, 64
_WORD = re.compile(" *[^ ]+| +")
_NORMAL, _BYTE = 1, 6
_NEVER = float("-inf")


class _Prefixes(dict):
    """The longest piece or single character that a piece begins with, itself excluded; empty if there is none."""

    def __init__(self, pieces: dict[str, int]):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, piece: str) -> str:
        self[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.pieces), "")
        return self[piece]


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with a merge-type model that has byte pieces."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as format_of

        with open(path, "rb") as file:
            model = format_of.ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.escape_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or not plain:
            raise ValueError(f"{path} is no merge-type model with byte pieces and unchanged text")
        self.lead = " " if rules.add_dummy_prefix else ""
        normal = [(p.piece.replace(SPACE, " "), k, p.score) for k, p in enumerate(model.pieces) if p.type == _NORMAL]
        self.id = {piece: k for piece, k, _ in normal}
        self.score = {piece: score for piece, _, score in normal}
        self.byte = [0] * 256
        for k, p in enumerate(model.pieces):
            if p.type == _BYTE:
                self.byte[int(p.piece[1:-1], 16)] = k
        if any(" " in p.lstrip(" ") for p in self.id):
            raise ValueError(f"{path} has pieces that reach over the end of a word")
        self.pieces = ahocorasick.Automaton()
        for piece in self.id:
            self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        self.prefix = _Prefixes(self.id)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The parts of a short text after all merges: the best score first, then the leftmost."""
        parts = list(text)
        join = [self.score.get(a + b, _NEVER) for a, b in pairwise(parts)]
        while join and (best := max(join)) > _NEVER:
            k = join.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del join[k]
            if k:
                join[k - 1] = self.score.get(parts[k - 1] + parts[k], _NEVER)
            if k < len(join):
                join[k] = self.score.get(parts[k] + parts[k + 1], _NEVER)
        return parts

    def fits(self, last: str, piece: str) -> bool:
        """Whether merging leaves these two neighbours as they are (``last`` is empty at the start)."""
        fit = self.pairs[last, piece] = self.merge(last + piece) == ([last, piece] if last else [piece])
        return fit

    def split(self, text: str) -> list[str]:
        """The pieces of a text; a character without a piece stands for itself."""
        longest = [1] * len(text)
        for end, length in self.pieces.iter(text):  # later ends give longer pieces of the same start
            longest[end - length + 1] = length
        failed = bytearray(len(text) // 8 + 1)  # a bit per place
        found: list[str] = []
        pairs, shorter, at, last, size = self.pairs, self.prefix, 0, "", len(text)
        piece = text[:longest[0]] if text else ""
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fit = pairs.get((last, piece))
                    if fit or fit is None and self.fits(last, piece):
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at, last = end, piece
                piece = text[at:at + longest[at]] if at < size else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                found.pop()
                at -= len(last)
                piece, last = shorter[last], found[-1] if found else ""
        return found

    def word(self, word: str) -> bytes:
        """The ids of a word with the spaces before it, across which no piece reaches, in four bytes each."""
        ids: list[int] = []
        for piece in self.split(word):
            own = self.id.get(piece)
            ids += [self.byte[b] for b in piece.encode()] if own is None else [own]
        packed = array("i", ids).tobytes()
        if len(word) <= WORD_LENGTH:
            if len(self.words) >= MOST_WORDS:
                self.words.clear()
                self.pairs.clear()
            self.words[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        known = self.words.get
        words = _WORD.findall(self.lead + text.replace(SPACE, " ")) if text else []
        return np.frombuffer(b"".join([known(w) or self.word(w) for w in words]), np.int32)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its piece ids without begin or end ids.

    Null and empty texts have no ids.  All other columns stay; one named as ``ids`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches):
        encoder = kept(f"pieces of {model_path}", lambda: PieceEncoder(model_path))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [encoder.encode(t.as_py() or "") for t in part.column(len(others))]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], [*others, ids])

    schema = T.StructType([*docs.select(others).schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*others, text).mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the sentencepiece library decodes from a column of ids; no ids give an empty text."""
    others = [c for c in docs.columns if c != text]

    def decode(batches):
        from sentencepiece import SentencePieceProcessor

        decoder = SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [decoder.decode(row.as_py() or []) for row in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.select(others).columns, pa.array(texts, pa.string())], [*others, text])

    schema = T.StructType([*docs.select(others).schema, T.StructField(text, T.StringType())])
    return docs.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode all documents with the piece tokenizer, decode them again, and digest ids and texts."""
    model = tokenizer_file("piece_bpe_32k.model", folder or os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
