"""Merkle-tree fingerprints of texts, which tell equality at the root and locate edits below it.

A text is a tree of sections, paragraphs and short runs of characters.  Lines are paragraphs.
A section ends at an empty line or behind a paragraph whose own hash says so, and a run ends
where a hash of the eight bytes before says so; cuts thus depend on the text around them, and
an edit leaves the rest of the tree as it was.  Text that repeats itself may hold no such
place and is cut at fixed distances.  Every node's digest covers those of its children.

A fingerprint is written as ``root:section/section/...``; a section is
``digest=paragraph.paragraph...``, a paragraph its digest and those of its runs, eight
hexadecimal digits each.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.llm.wordhash import joined_hashes, mixed, node_hashes, word_starts

#: Characters in a run on average: a quarter of what precedes it within these bounds, so that short texts have several runs too.
SHORT_RUN, LONG_RUN = 6, 64


def _hex(digests: np.ndarray) -> list[str]:
    text = (digests >> np.uint64(32)).astype(">u4").tobytes().hex()
    return [text[k:k + 8] for k in range(0, len(text), 8)]


def _run_starts(data: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """Where runs begin: at ``opening``, where the bytes before say so, and at fixed distances in what is still long."""
    character = np.flatnonzero((data & 0xC0) != 0x80)
    window = np.concatenate([np.zeros(8, np.uint64), data])
    for size in (1, 2, 4):
        window = window[size:] | window[:-size] << np.uint64(8 * size)
    mean = np.clip(np.arange(len(character)) / 4, SHORT_RUN, LONG_RUN)
    ends = character[(mixed(window[character]) >> np.uint64(32)) * mean < 1 << 32]
    ends = ends[ends - opening[np.searchsorted(opening, ends, "right") - 1] >= 8]  # the paragraph before has no say
    starts = np.union1d(opening, ends)
    places = np.searchsorted(character, starts)
    lengths = np.diff(places, append=len(character))
    ends = np.cumsum(np.clip(8 * np.arange(lengths.max() // (4 * SHORT_RUN) + 1), 4 * SHORT_RUN, 4 * LONG_RUN))
    first = np.searchsorted(ends, 4 * mean[places])  # up to four times the mean, a run may stay whole
    cuts = np.maximum(np.searchsorted(ends, lengths) - first, 0)
    further = np.repeat(places, cuts) + ends[np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts - first, cuts)]
    return np.union1d(starts, character[further])


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null counts as empty.  Equal texts, and only they, share a root."""
    raw = (text or "").encode()
    root = hashlib.blake2b(digest_size=16)
    data = np.frombuffer(raw, np.uint8)
    words, _ = word_starts(data, np.array([0, len(data)]))
    if not len(words):
        root.update(raw)
        return root.hexdigest() + ":"
    lines = np.flatnonzero(data == 10)
    line = np.searchsorted(lines, words)
    opens = np.diff(line, prepend=-1) > 0
    opening = words[opens]
    opening[0] = 0  # white space before the first word belongs to it
    starts = _run_starts(data, opening)
    runs = joined_hashes(data, starts)
    paragraph = np.searchsorted(starts, opening)
    paragraphs = node_hashes(runs, paragraph)
    section = np.ones(len(paragraph), bool)
    section[1:] = (paragraphs[:-1] % np.uint64(6) == 0) | (np.diff(line[opens]) > 1)
    section = np.flatnonzero(section)
    sections = node_hashes(paragraphs, section)
    root.update(sections.tobytes() + len(raw).to_bytes(8, "little"))
    leaf, inner, top = _hex(runs), _hex(paragraphs), _hex(sections)
    ends, groups = [*paragraph.tolist(), len(leaf)], [*section.tolist(), len(inner)]
    inner = [node + "".join(leaf[ends[k]:ends[k + 1]]) for k, node in enumerate(inner)]
    return root.hexdigest() + ":" + "/".join(
        node + "=" + ".".join(inner[groups[k]:groups[k + 1]]) for k, node in enumerate(top))


def _differing(a: str, b: str) -> tuple[Counter, Counter]:
    """Runs of each tree that the other lacks; equal sections and paragraphs are not opened."""
    a_parts, b_parts = Counter(a[33:].split("/")), Counter(b[33:].split("/"))
    for split in (lambda s: s[9:].split("."), lambda p: [p[k:k + 8] for k in range(8, len(p), 8)]):
        a_parts, b_parts = a_parts - b_parts, b_parts - a_parts
        a_parts, b_parts = (Counter(x for part, n in parts.items() for x in split(part) * n if x) for parts in (a_parts, b_parts))
    return a_parts - b_parts, b_parts - a_parts


def _runs(tree: str) -> int:
    """Number of runs: every section has a digest, '=' and a separator, every paragraph a digest and a dot."""
    if len(tree) <= 33:
        return 0
    sections, dots = tree.count("/") + 1, tree.count(".")
    return (len(tree) - 33 - (sections - 1) - 9 * sections - dots) // 8 - (dots + sections)


def likeness(a: str, b: str) -> float:
    """Share of runs that two fingerprints have in common: 1 if equal, 0 if nothing is shared."""
    if a[:32] == b[:32]:
        return 1.0
    total = _runs(a) + _runs(b)
    mine, other = _differing(a, b)
    return max(0.0, 1 - (mine.total() + other.total()) / total) if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Places, from 0, of the paragraphs in ``a`` that ``b`` lacks."""
    split = lambda tree: [p for s in tree[33:].split("/") if s for p in s[9:].split(".")]
    other = Counter(split(b))
    found = []
    for place, paragraph in enumerate(split(a)):
        if other[paragraph]:
            other[paragraph] -= 1
        else:
            found.append(place)
    return found


def with_next_text(docs: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare(doc_id, text, next_text)`` to each document and the one after it by doc_id.

    The first follows the last.  Null ids come first; documents with equal ids follow each
    other by text.  Documents are dealt into ranges of ids, one shuffle of the texts; the
    first document of each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    bounds = sorted(set(docs.where("doc_id is not null").approxQuantile("_id", [k / parts for k in range(1, parts)], 0.2 / parts)))
    ranges = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_id", outputCol="_range")
    docs = (ranges.transform(docs) if bounds else docs.withColumn("_range", F.lit(0.0))).withColumn("_range", F.col("_range").cast("int")).drop("_id")
    firsts = docs.groupBy("_range").agg(F.min(F.struct("doc_id"))["doc_id"].alias("doc_id")).orderBy("_range").collect()  # a row per range
    before = {r["doc_id"]: firsts[k - 1]["_range"] for k, r in enumerate(firsts)}
    heads = F.broadcast(spark.createDataFrame([*before.items()] or [(None, 0)], "_first long, _to int"))
    looking = (docs.where(F.col("doc_id").isin([i for i in before if i is not None]) | F.col("doc_id").isNull())
               .join(heads, F.col("doc_id").eqNullSafe(F.col("_first")))
               .select("doc_id", "text", F.col("_to").alias("_range"), F.lit(True).alias("_ahead")))

    def walk(batches):
        last = None
        for batch in batches:
            out = []
            for doc_id, text, ahead in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last is not None:
                    out.append(compare(*last, text))
                last = None if ahead else (doc_id, text)
                if ahead:
                    break
            if out:
                yield pa.RecordBatch.from_pylist(out)
            if last is None:
                return

    return (docs.withColumn("_ahead", F.lit(False)).unionByName(looking)
            .repartitionById(len(bounds) + 1, F.col("_range")).sortWithinPartitions("_ahead", "doc_id", "text")
            .select("doc_id", "text", "_ahead").mapInArrow(walk, schema))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its edited text, whose last quarter is the next document's beginning."""
    remembered: dict[str, str] = {}

    def compare(doc_id, text, following):
        own = remembered.pop("next", None) if remembered.get("text") == text else None
        own = own or fingerprint(text)
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        changed, after = fingerprint(edited), fingerprint(following)
        remembered.update(text=following, next=after)
        return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": own, "edited_fingerprint": changed,
                "near_edited": likeness(own, changed), "near_next": likeness(own, after)}

    return with_next_text(spark.read.parquet(f"{root}/documents.parquet"), compare,
                          "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double")
