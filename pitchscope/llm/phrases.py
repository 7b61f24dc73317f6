"""Collocations: phrases whose words occur together more often than apart.

Only the longest windows of words are counted.  Each word opens one window, padded where its
piece of text ends, so sums over ever shorter beginnings of the windows (a ROLLUP) give the
counts of all shorter phrases, and no text is cut into phrases of each length anew.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.session import ensure_checkpoint_dir

#: Phrases don't reach across these signs.
PIECE_ENDS, BLANKS = r"[.,;:!?\x0A-\x0D]", r"[\x20\x09]+"
#: Texts are taken together up to so many bytes, so that frequent windows leave a task few times.
SLICE_BYTES = 8 << 20
#: Room for products of three counts.
_WHOLE = "decimal(38,0)"


def _slices(batch: pa.RecordBatch):
    """Runs of rows of about SLICE_BYTES of text (column 1), of one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        # Copied, as lower-casing a mere view of later rows takes the wrong bytes.
        yield batch.take(pa.array(np.arange(start, end)))
        start, before = end, int(ends[end - 1])


def _lead_windows(groups: pa.Array, texts: pa.Array, longest: int) -> pa.Table:
    """Different windows of words of some texts and how often each occurs."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.cast(texts, pa.large_string())), PIECE_ENDS)
    words = pc.split_pattern_regex(pc.list_flatten(pieces), BLANKS)
    flat, piece = pc.list_flatten(words), pc.list_parent_indices(words)
    filled = pc.not_equal(flat, "")
    flat, piece = flat.filter(filled).dictionary_encode(), piece.filter(filled).to_numpy()
    own = pc.take(pc.list_parent_indices(pieces), pa.array(piece)) if len(piece) else pa.array([], pa.int64())
    order = pc.sort_indices(flat.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    word = place[flat.indices.to_numpy()]  # numbers in the words' own order
    columns = [pc.take(groups, own).dictionary_encode().indices, pa.array(word)]
    for k in range(1, longest):
        led = np.full(len(word), -1, np.int32)
        same = piece[k:] == piece[:-k]
        led[:len(word) - k][same] = word[k:][same]
        columns.append(pa.array(led))
    names = ["_group", *[f"w{k + 1}" for k in range(longest)]]
    found = pa.table(columns, names).group_by(names, use_threads=False).aggregate([([], "count_all")])
    found = found.sort_by([(n, "ascending") for n in names])  # neighbours that share words take little room in a shuffle
    # An absent word has the place behind all others, which holds the empty text.
    known = pa.concat_arrays([flat.dictionary.take(order).cast(pa.string()), pa.array([""])])
    values = pc.take(groups, own).dictionary_encode().dictionary
    words = [known.take(pc.if_else(pc.less(found[n], 0), len(known) - 1, found[n])) for n in names[1:]]
    return pa.table([values.take(found["_group"]), pc.binary_join_element_wise(*words[:-1], " "), words[-1], found["count_all"]],
                    ["_group", "_head", "_last", "_n"])


def windows(docs: DataFrame, longest: int, group: str = "lang", text: str = "text") -> DataFrame:
    """The windows of ``longest`` words that open at each word: _group, _head (all words but the last), _last and their number _n.

    Letters A-Z are lower-cased.  Past the end of a piece the words are empty texts.  Equal
    windows of neighbouring texts are counted together; they can still occur in several rows.
    """
    def count(batches):
        for batch in batches:
            for part in _slices(batch):
                yield from _lead_windows(part.column(0), part.column(1), longest).to_batches()

    return (docs.where(F.col(text) != "").select(F.col(group).alias("_group"), F.col(text).alias("_text"))
            .mapInArrow(count, "_group string, _head string, _last string, _n long"))


def phrase_counts(docs: DataFrame, longest: int, least: int, group: str = "lang", text: str = "text") -> DataFrame:
    """Counts of all phrases of 1 to ``longest`` words that occur ``least`` times or more.

    Returns ``_group``, words (array), f, and as a row without words the number of all words
    of the group.
    """
    names = [f"w{k + 1}" for k in range(longest)]
    # Windows with the same head meet in one task, where the head's own count is summed as well.
    full = (windows(docs, longest, group, text).repartition("_group", "_head")
            .groupBy("_group", "_head", "_last").agg(F.sum("_n").alias("_n"))
            .withColumn("_heads", F.sum("_n").over(Window.partitionBy("_group", "_head"))))
    # What is rare counts for its beginnings alone, so its last word may count as absent.
    words = F.split("_head", " ")
    full = full.select("_group", "_n", *[words[k].alias(n) for k, n in enumerate(names[:-2])],
                       F.when(F.col("_heads") >= least, words[longest - 2]).otherwise("").alias(names[-2]),
                       F.when(F.col("_n") >= least, F.col("_last")).otherwise("").alias(names[-1]))
    summed = (full.rollup("_group", *names)
              .agg(F.sum("_n").alias("f"), F.grouping("_group").alias("_all")).where("_all = 0"))
    # Absent words are empty texts, summed-up ones null.  Only whole beginnings of windows are phrases;
    # as this depends on the grouped columns alone, Spark drops the others before it shuffles the sums.
    whole = reduce(Column.__and__, [F.coalesce(F.col(n) != "", F.lit(True)) for n in names])
    return (summed.where(whole).where(F.col("w1").isNull() | (F.col("f") >= least))
            .select("_group", F.array_compact(F.array(*names)).alias("words"), "f"))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exact although the products pass 64 bits."""
    a, left, right = (x.cast("decimal(19,0)").cast(_WHOLE) for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast(_WHOLE) * a * a, left * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50,
                 group: str = "lang", text: str = "text") -> DataFrame:
    """Score all phrases of 2 to ``longest`` words that occur ``least`` times or more in their group.

    A phrase that occurs a times is cut where its parts, which occur l and r times, give the
    lowest score floor(1000000 a a / (l r)), the earliest place among equals.  A phrase goes
    if a longer one around it occurs at least ``inside_percent`` as often.  Returns ``group``
    (null: ``und``), phrase, a, l, r, n (all words of the group) and score.  Null and empty
    texts hold no words; repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.coalesce(group, F.lit("und")).alias("_of"), F.col(text).alias("_text"))
    counts = phrase_counts(named, longest, least, "_of", "_text").checkpoint()
    totals = counts.where(F.size("words") == 0).select("_group", F.col("f").alias("n"))
    known = counts.where(F.size("words") > 0).select("_group", "words", _joined(F.col("words")).alias("phrase"), "f")
    phrases = known.where(F.size("words") > 1)

    cut = phrases.select("_group", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = (cut.withColumn("_left", _joined(F.slice("words", 1, F.col("k"))))
           .withColumn("_right", _joined(F.slice("words", F.col("k") + 1, F.size("words")))))
    for side, name in (("_left", "l"), ("_right", "r")):
        part = known.select(F.col("_group").alias("_of"), F.col("phrase").alias("_part"), F.col("f").alias(name))
        cut = cut.join(part, (F.col("_group") == F.col("_of")) & (F.col(side) == F.col("_part"))).drop("_of", "_part")
    score = cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score")
    scored = (cut.groupBy("_group", "phrase").agg(F.min(F.struct(score, "k", "a", "l", "r")).alias("_best"))
              .select("_group", "phrase", "_best.*"))

    places = F.sequence(F.lit(1), F.size("words") - 1)
    parts = F.flatten(F.transform(places, lambda at: F.transform(
        F.sequence(F.lit(2), F.least(F.size("words") - at + 1, F.size("words") - 1)),
        lambda size: _joined(F.slice("words", at, size)))))
    around = (phrases.where(F.size("words") > 2).select("_group", F.explode(parts).alias("_part"), "f")
              .groupBy(F.col("_group").alias("_of"), "_part").agg(F.max("f").alias("_around")))
    return (scored.join(around, (F.col("_group") == F.col("_of")) & (F.col("phrase") == F.col("_part")), "left")
            .where(F.col("_around").isNull() | (100 * F.col("_around") < inside_percent * F.col("a"))).drop("_of")
            .join(totals.withColumnRenamed("_group", "_of"), F.col("_group") == F.col("_of"))
            .select(F.col("_group").alias(group), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(spark.read.parquet(f"{root}/documents.parquet")).withColumn("rank", F.row_number().over(order).cast("long"))
            .where("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
