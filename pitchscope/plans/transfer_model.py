"""Next-season transfer prediction with exact k-nearest neighbours.

The chain: transfer features -> id/label/vector -> exact stratified 70/20/10
split (seed 42) -> z-scoring fitted on the train split -> exact 3 nearest
train players of every validation and test player -> majority vote ->
accuracy, F1, confusion matrix and classification report.  The model is the
scaled train split itself and is stored as a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.operators import metrics
from pitchscope.operators.knn import knn_join, vote
from pitchscope.operators.sampling import seeded_top_n_per_group, stratified_split as split_rows
from pitchscope.operators.scaling import Standardizer, fit_array_standardizer
from pitchscope.plans.features import FEATURE_COLUMNS, transfer_feature_table
from pitchscope.session import ensure_checkpoint_dir
from pitchscope.sources.sinks import files_digest, kept_table, publish, published
from pitchscope.sources.tables import read_tables, table_path

K = 3
SEED = 42
DIM = len(FEATURE_COLUMNS)
# Sample sizes of the reduced run: train, validation, test.
SUBSET_SIZES = {"train": 1000, "validation": 200, "test": 100}
# Tables that the split depends on, and the state of its rules: a change to the features or
# the split needs a new number, so that splits stored before it are not read again.
SPLIT_INPUTS = ("transfer_history", "player_performances", "player_injuries", "player_national_performances")
SPLIT_RULES = 1


def knn_input(features: DataFrame) -> DataFrame:
    """id, label and the thirty features as one double vector, unscaled."""
    return features.select(
        F.col("player_id").alias("id"), F.col("transferred").cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))


def scale_vectors(df: DataFrame, st: Standardizer) -> DataFrame:
    cols = [F.col("features").getItem(i) for i in range(DIM)]
    return df.withColumn("features", F.array(*st.expressions(cols)))


@dataclass
class SplitRun:
    labelled: DataFrame      # id, label, features (unscaled), split
    scaler: Standardizer

    def scaled(self) -> DataFrame:
        return scale_vectors(self.labelled, self.scaler)

    def train(self) -> DataFrame:
        return self.scaled().filter(F.col("split") == "train")

    def queries(self) -> DataFrame:
        return self.scaled().filter(F.col("split") != "train")


def split_table(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """The exact stratified split: the stored one if its input files are unchanged, else made and stored."""
    read_tables(spark, root, SPLIT_INPUTS)  # names the table that is missing
    digest = files_digest(spark, [table_path(root, name) for name in SPLIT_INPUTS])
    table = kept_table(spark, f"transfer_split/rules{SPLIT_RULES}-{digest}")
    stored = table.read()
    if stored is not None:
        return stored
    if features is None:
        ensure_checkpoint_dir(spark)
        features = transfer_feature_table(spark, root).checkpoint()  # read twice: to count the rows and to deal them out
    split = split_rows(knn_input(features), "id", "label", seed=SEED)
    return table.commit(split.select("id", "label", "split", "features"))


def prepare(spark: SparkSession, root: str, features: DataFrame | None = None) -> SplitRun:
    ensure_checkpoint_dir(spark)
    labelled = split_table(spark, root, features)
    st = fit_array_standardizer(labelled.filter(F.col("split") == "train"), "features", DIM)
    return SplitRun(labelled, st)


def nearest_train_rows(spark: SparkSession, run: SplitRun, k: int = K) -> DataFrame:
    return knn_join(spark, run.queries().select("id", "features"), run.train().select("id", "label", "features"), k)


def neighbours(spark: SparkSession, run: SplitRun, k: int = K) -> DataFrame:
    """The nearest train rows with the split of the row that they are nearest to."""
    return nearest_train_rows(spark, run, k).join(run.queries().select("id", "split"), "id", "inner").select(
        "id", "split", "rank", "neighbour_id", "neighbour_label", "distance")


def classify(run: SplitRun, nb: DataFrame) -> DataFrame:
    """One prediction per validation and test id; no neighbours gives null."""
    q = run.labelled.filter(F.col("split") != "train").select("id", "split", "label")
    return q.join(vote(nb, tie="smallest"), "id", "left").select(
        "id", "split", "label", F.col("predicted").cast("int"))


def predictions(spark: SparkSession, root: str) -> DataFrame:
    run = prepare(spark, root)
    return classify(run, nearest_train_rows(spark, run))


# ---------------------------------------------------------------- jobs

def transfer_knn_input(spark: SparkSession, root: str) -> DataFrame:
    """The transfer features packed as id, label and an unscaled 30-long vector."""
    return knn_input(transfer_feature_table(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact stratified 70/20/10 split of the labelled players (persisted)."""
    return split_table(spark, root).select("id", "label", "split")


def knn_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Exact 3 nearest train players of every validation and test player."""
    run = prepare(spark, root)
    return neighbours(spark, run)


def transfer_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Majority-vote predictions for validation and test, written and read back."""
    return publish(spark, predictions(spark, root), "transfer_predictions", root)


def transfer_knn_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and label-1 F1 per evaluation split."""
    return metrics.accuracy_f1(predictions(spark, root).cache())


def transfer_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True by predicted label per evaluation split, zeros included."""
    return metrics.confusion_matrix(predictions(spark, root).cache())


def transfer_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(predictions(spark, root).cache())


MODEL_TABLE = "transfer_knn_model"


def store_model(spark: SparkSession, root: str, run: SplitRun, k: int = K) -> None:
    """Publish the model table (scaled train rows, scaler vectors, k) as the current model of ``root``."""
    means = F.array(*[F.lit(float(m)) for m in run.scaler.means])
    devs = F.array(*[F.lit(float(s or 0.0)) for s in run.scaler.deviations])
    publish(spark, run.train().select("id", "label", "features", means.alias("means"),
                                      devs.alias("deviations"), F.lit(k).cast("int").alias("k")),
            MODEL_TABLE, root)


def load_model(spark: SparkSession, root: str) -> tuple[DataFrame, Standardizer, int]:
    """Reload the current model of ``root``: train rows, the scaler and k."""
    model = published(spark, MODEL_TABLE, root)
    if model is None:
        raise ValueError(f"no stored model table '{MODEL_TABLE}' for {root}")
    head = model.select("means", "deviations", "k").first()
    if head is None:
        return model, Standardizer(tuple(), tuple(), tuple()), K
    st = Standardizer(tuple(f"features[{i}]" for i in range(len(head["means"]))),
                      tuple(head["means"]), tuple(head["deviations"]))
    return model, st, int(head["k"])


def score_with_model(spark: SparkSession, model: DataFrame, st: Standardizer, k: int,
                     labelled: DataFrame) -> DataFrame:
    """Predict validation and test rows of ``labelled`` with a reloaded model."""
    q = scale_vectors(labelled.filter(F.col("split") != "train"), st)
    nb = knn_join(spark, q.select("id", "features"), model.select("id", "label", "features"), k)
    return (q.select("id", "split", "label").join(vote(nb, tie="smallest"), "id", "left")
            .select("id", "split", "label", F.col("predicted").cast("int")))


def knn_model_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the fitted model as a table and return it as read back from storage."""
    run = prepare(spark, root)
    store_model(spark, root, run)
    model, _, _ = load_model(spark, root)
    return model


def transfer_knn_subset(spark: SparkSession, root: str) -> DataFrame:
    """Reduced run: 1,000 train, 200 validation and 100 test players sampled with seed 42.

    Votes break ties by the nearest neighbour's label.
    """
    run = prepare(spark, root)
    sample = seeded_top_n_per_group(run.scaled(), "id", "split", SUBSET_SIZES, SEED,
                                    "knn-subset").cache()
    train = sample.filter(F.col("split") == "train")
    q = sample.filter(F.col("split") != "train")
    nb = knn_join(spark, q.select("id", "features"), train.select("id", "label", "features"), K)
    pred = (q.select("id", "split", "label").join(vote(nb, tie="nearest"), "id", "left"))
    return metrics.accuracy_f1(pred).select("split", "rows", "accuracy")


def transfer_knn_predict(spark: SparkSession, root: str) -> DataFrame:
    """End to end: features, split, train-fitted scaling, 3-NN over the whole train split,
    predictions and evaluation.  Writes the features, the predictions and the model."""
    feats = publish(spark, transfer_feature_table(spark, root), "transfer_features", root)
    run = prepare(spark, root, feats)
    pred = publish(spark, classify(run, nearest_train_rows(spark, run)), "transfer_predictions", root)
    store_model(spark, root, run)
    acc = metrics.accuracy_f1(pred)
    report = metrics.classification_report(pred)
    macro = report.filter(F.col("name") == "macro avg").select("split", F.col("f1").alias("macro_f1"))
    weighted = report.filter(F.col("name") == "weighted avg").select(
        "split", F.col("f1").alias("weighted_f1"))
    return (acc.join(macro, "split", "left").join(weighted, "split", "left")
            .select("split", "rows", "accuracy", "f1", "macro_f1", "weighted_f1"))
