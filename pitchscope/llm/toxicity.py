"""Toxicity by a chain of linear classifiers over the words of a text.

The categories are learnt in order, and each model sees the probabilities of the
categories before it.  For training, those come from models that did not see the document,
so a later model learns how far it can trust the earlier ones on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchscope.llm.wordhash import LETTERS, text_slices, word_hashes, word_starts

#: Labelled documents to learn from at most, folds for held-out probabilities, words a model may use.
SAMPLE_DOCUMENTS, FOLDS, MODEL_WORDS = 10_000, 3, 256
#: A word counts for a category if its frequency differs by so many standard errors.
CERTAINTY = 5.0


@dataclass
class LinearModel:
    words: np.ndarray    # sorted hashes of the words it uses
    weights: np.ndarray  # of these words, then of the earlier categories' probabilities
    bias: float


def _present(texts: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """For each text whether it has each word."""
    found = np.zeros((len(texts), len(words)), np.float64)
    for row, own in enumerate(texts):
        found[row, np.isin(words, own, assume_unique=True)] = 1
    return found


def fit(texts: list[np.ndarray], earlier: np.ndarray, label: np.ndarray) -> LinearModel:
    """Logistic regression with a ridge penalty on the words that tell the label, by Newton's method."""
    positive = int(label.sum())
    negative = len(label) - positive
    words = np.empty(0, np.uint64)
    if positive and negative:
        every, which = np.unique(np.concatenate(texts), return_inverse=True)
        owner = np.repeat(label, [len(t) for t in texts])
        with_it = np.bincount(which, minlength=len(every))
        in_positive = np.bincount(which, weights=owner, minlength=len(every))
        overall = with_it / len(label)
        gap = in_positive / positive - (with_it - in_positive) / negative
        error = np.sqrt(np.maximum(overall * (1 - overall), 1e-12) * (1 / positive + 1 / negative))
        surprise = np.where(with_it >= 2, np.abs(gap) / error, 0)
        best = np.argsort(-surprise, kind="stable")[:MODEL_WORDS]
        words = np.sort(every[best[surprise[best] >= CERTAINTY]])
    x = np.hstack([_present(texts, words), earlier, np.ones((len(label), 1))])
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log((positive + 0.5) / (negative + 0.5))
    ridge = np.full(x.shape[1], 0.03)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (label - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(words, weights[:-1], float(weights[-1]))


def probability(model: LinearModel, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.hstack([present, earlier]) @ model.weights + model.bias)))


def fit_chain(texts: list[np.ndarray], labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``, each with the held-out probabilities of those before it."""
    chain, earlier = [], np.zeros((len(texts), 0))
    fold = np.arange(len(texts)) % FOLDS
    for label in labels.T:
        chain.append(fit(texts, earlier, label))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(rest) and len(own):
                part = fit([texts[i] for i in rest], earlier[rest], label[rest])
                unseen[own] = probability(part, _present([texts[i] for i in own], part.words), earlier[own])
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def _distinct_words(batches):
    for batch in batches:
        out = []
        for _, data, offsets in text_slices(batch.column(1)):
            begin, at = word_starts(data, offsets, LETTERS)
            words = word_hashes(data, begin, LETTERS)
            out += [np.unique(words[a:b]).tobytes() for a, b in zip(at, at[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["labels", "words"])


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[LinearModel]:
    """Learn ``categories`` (0/1 columns of ``labels``) from a bounded sample of the labelled documents.

    The sample is the SAMPLE_DOCUMENTS labelled ids with the smallest hash.  Rows with a
    missing label are left out; without labels every probability is one half.
    """
    drawn = (labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
             .select("doc_id", F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    # At most SAMPLE_DOCUMENTS short rows are broadcast, and as many rows of word hashes collected.
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("labels", "text")
            .mapInArrow(_distinct_words, "labels array<double>, words binary").toArrow())
    texts = [np.frombuffer(w, np.uint64) for w in rows.column("words").to_pylist()]
    order = sorted(range(len(texts)), key=lambda i: texts[i].tobytes()[:64])  # the same folds however tasks end
    known = np.array(rows.column("labels").to_pylist(), float).reshape(len(texts), len(categories))
    return fit_chain([texts[i] for i in order], known[order])


def score(docs: DataFrame, chain: list[LinearModel], names: list[str], carry: list[str]) -> DataFrame:
    """The columns in ``carry`` and, under ``names``, the probability of each category for every whole text.

    Null and empty texts have no words and get the probabilities of such a text.
    """
    def predict(batches):
        for batch in batches:
            parts = []
            for _, data, offsets in text_slices(batch.column(len(carry))):
                begin, at = word_starts(data, offsets, LETTERS)
                words = word_hashes(data, begin, LETTERS)
                owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
                found = np.zeros((len(at) - 1, 0))
                for model in chain:
                    present = np.zeros((len(at) - 1, len(model.words)))
                    if len(model.words):
                        place = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                        hit = model.words[place] == words
                        present[owner[hit], place[hit]] = 1
                    found = np.hstack([found, probability(model, present, found)[:, None]])
                parts.append(found)
            scores = np.concatenate(parts) if parts else np.zeros((0, len(chain)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c) for c in scores.T)], [*carry, *names])

    schema = T.StructType([*docs.select(carry).schema, *(T.StructField(n, T.DoubleType()) for n in names)])
    return docs.select(*carry, F.col("text").alias("_text")).mapInArrow(predict, schema)


def labelled_categories(spark: SparkSession, root: str) -> DataFrame:
    """The labels as a chain of categories: low quality first, then toxic."""
    return spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


CATEGORIES = ["low_quality", "toxic"]


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents: the probability of each category, and whether the text counts as toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    chain = learn_chain(docs, labelled_categories(spark, root), CATEGORIES)
    return score(docs, chain, CATEGORIES, ["doc_id"]).select(
        "doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("toxic_probability"),
        F.col("low_quality").alias("low_quality_probability"))
