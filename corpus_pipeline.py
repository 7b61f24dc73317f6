"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is written as
Parquet before the next stage reads it, so a lost executor costs one stage at most.  Documents
travel as one struct column, so they may have columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.llm import language, minhash, mixing, packing, toxicity
from pitchscope.llm.storage import new_folder
from pitchscope.llm.tokens import tokenizer_file

SEQUENCE_TOKENS = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the chain of toxicity classifiers, learnt from the labels, doesn't call toxic.

    Null and empty texts have no toxic words and stay; repeated rows share one fate.
    """
    chain = toxicity.learn_chain(docs, toxicity.labelled_categories(spark, root), toxicity.CATEGORIES)
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.score(rows, chain, toxicity.CATEGORIES, ["doc"]).where("toxic < 0.5").select("doc.*")


def drop_unclear_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a clear language; a missing ``lang`` is filled in.

    Texts that are null or have no letter are in no language and go; repeated rows share one fate.
    """
    languages = language.learn_languages(docs.select("doc_id", "text", "lang"))
    named = language.classify(docs.select(F.struct("*").alias("doc"), "text"), languages, ["doc"])
    filled = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return named.where("clear").select(filled.alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that is similar by 80% or more in runs of five words: the one with the smallest id.

    Of repeated rows one stays, and so does one of those with equal id and text.  Texts
    without words resemble nothing and stay.
    """
    alone = F.when(F.col("group_key").isNull(), F.struct("doc_id", "text_hash"))
    kept = (minhash.near_duplicates(docs.select("doc_id", "text"), words=5, percent=80).groupBy("group_key", alone.alias("_alone"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("_first"))
            .select(F.col("_first.doc_id").alias("_id"), F.col("_first.text_hash").alias("_hash")))
    copies = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    return (docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("doc.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many words as before, with sources weighing 3, 1 and 2 in turn; a document may enter twice.

    A null source is a source of its own.  Texts without words count nothing and enter as
    often as their source's others on average; repeated rows enter once for each.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key"), "source",
                        mixing.word_count(F.col("text")).alias("size"))
    copies = (mixing.mix(keyed.select("key", "source", "size"), [3, 1, 2], share=1.0, key="key").groupBy(F.col("key").alias("_of"))
              .agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0"))
    return (keyed.join(copies, F.col("key") == F.col("_of"))
            .withColumn("row", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("row = 1")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens.

    Null texts count as empty, and every row takes its place, repeated ones too.
    """
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, most=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed sequences."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
