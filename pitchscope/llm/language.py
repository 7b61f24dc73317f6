"""Language identification by compression with one raw-content dictionary per language.

A text compresses best with a dictionary of its own language.  Each language's dictionary
is a sample of its labelled texts; the whole text is compressed with each of them, slice by
slice, and the smallest sum names the language.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts sampled per language, and bytes of them kept as its dictionary: the whole model.
SAMPLE_TEXTS, DICTIONARY_BYTES = 200, 65_536
#: Bytes that one text gives to its dictionary at most: with 64 texts or more in each full
#: dictionary, no long or mislabelled one shapes it.
PIECE_BYTES = DICTIONARY_BYTES // 64
LEVEL = 6
#: Bytes compressed on their own.  A dictionary saves a bounded number of bytes before a text
#: compresses against its own history, so only slices keep the margin from shrinking with length.
SLICE_BYTES = 16_384
#: A text should compress better by this share in one language than in any other, however long it is.
CLEAR_MARGIN = 0.004

_NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_only(text: str) -> bytes:
    """The text in lower case with single spaces for all that is not a letter."""
    return b" " + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split()) + b" "


def learn_languages(docs: DataFrame) -> list[tuple[str, bytes]]:
    """A dictionary per value of ``lang``, the most frequent first, from a bounded sample of ``docs``.

    The sample is the SAMPLE_TEXTS documents of each language with the smallest hash of
    their id, so reruns agree.  Each gives a piece from a hashed place, so that an opening
    which many texts share doesn't fill the dictionary.  Rows without a language, or without
    a letter, teach nothing.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("_draw", F.xxhash64("doc_id", F.lit(9)))
    frequency = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    nearest = Window.partitionBy("lang").orderBy("_draw")
    drawn = docs.select("lang", "_draw").withColumn("_place", F.row_number().over(nearest)).where(F.col("_place") <= SAMPLE_TEXTS)
    last = drawn.groupBy("lang").agg(F.max("_draw").alias("_last")).withColumnRenamed("lang", "_lang")
    # One row per language, so the texts are filtered where they are read.
    sample = (docs.join(F.broadcast(last), (F.col("lang") == F.col("_lang")) & (F.col("_draw") <= F.col("_last")))
              .select("lang", "_draw", F.regexp_replace("text", _NO_LETTERS, " ").alias("text")))
    places = F.greatest(F.length("text") - PIECE_BYTES, F.lit(0)) + 1
    sample = sample.withColumn("text", F.col("text").substr((F.pmod(F.xxhash64("_draw", "text"), places) + 1).cast("int"), F.lit(PIECE_BYTES)))
    texts: dict[str, list[bytes]] = {lang: [] for lang in frequency}
    room = dict.fromkeys(frequency, DICTIONARY_BYTES)
    for row in sample.orderBy("_draw", "text").toLocalIterator():
        if room[row["lang"]] > 0:
            texts[row["lang"]].append(words_only(row["text"])[:min(room[row["lang"]], PIECE_BYTES)])
            room[row["lang"]] -= len(texts[row["lang"]][-1])
    return [(lang, b"".join(texts[lang])) for lang in sorted(frequency, key=lambda x: (-frequency[x], x))]


def classify(docs: DataFrame, languages: list[tuple[str, bytes]], carry: list[str],
             names: tuple[str, str, str] = ("lang_pred", "score", "clear")) -> DataFrame:
    """Predict the language of each whole text, from the text alone.

    Returns the columns in ``carry`` and, under ``names``: the language, the share by which
    it compresses better than the next (0 to 1), and whether that margin is clear.  Null texts and texts without a letter
    are ``und`` with score 0 and not clear.  Ties go to the more frequent language.
    """
    def predict(batches):
        import zstandard

        packers = []
        for lang, content in languages:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            packers.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False).compress))
        for batch in batches:
            found = []
            for text in batch.column(len(carry)):
                text = text.as_py()
                if not packers or not text or not any(map(str.isalpha, text)):
                    found.append(("und", 0.0, False))
                    continue
                words = words_only(text)
                slices = [words[at:at + SLICE_BYTES] for at in range(0, len(words), SLICE_BYTES)]
                sizes = [sum(len(pack(part)) for part in slices) for _, pack in packers]
                best = sizes.index(min(sizes))
                others = sizes[:best] + sizes[best + 1:]
                score = 1 - sizes[best] / min(others) if others else 1.0
                found.append((packers[best][0], score, score >= CLEAR_MARGIN))
            lang, score, clear = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(clear, pa.bool_())],
                [*carry, *names])

    schema = T.StructType([*docs.select(carry).schema, *map(T.StructField, names, (T.StringType(), T.DoubleType(), T.BooleanType()))])
    return docs.select(*carry, F.col("text").alias("_text")).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, learnt from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return classify(docs, languages, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "clear")
