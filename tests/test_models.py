import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchscope.operators import cluster_scores
from pitchscope.operators.kmeans import assign, kmeans_fit, kmeans_pp_seeds, update_centroids
from pitchscope.operators import knn
from pitchscope.operators.knn import cells_in_reach, draw_pivots, file_by_pivot, knn_join, vote
from pitchscope.operators.metrics import accuracy_f1, classification_report, confusion_matrix
from pitchscope.operators.sampling import split_sizes, stratified_split
from pitchscope.operators.scaling import fit_standardizer, minmax_scale, standardize
from pitchscope.plans import transfer_model


def _points(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x0 double")


def test_assign_ties_to_lowest(spark):
    got = assign(_points(spark, [1.0]), "id", ["x0"], [[0.0], [2.0]]).first()["cluster_id"]
    assert got == 0


def test_empty_cluster_keeps_centroid(spark):
    new = update_centroids(_points(spark, [0.0, 1.0]), "id", ["x0"], [[0.5], [100.0]])
    assert new == [[0.5], [100.0]]


def test_lloyd_from_given_seeds(spark):
    res = kmeans_fit(_points(spark, [0, 2, 10, 12]), "id", ["x0"], k=2, init=[[0.0], [12.0]])
    assert res.centroids == [[1.0], [11.0]]
    assert res.shifts[1:] == [1.0, 0.0]


def test_kmeans_pp_seeds_distinct_and_partition_free(spark):
    pts = spark.createDataFrame([(i, float(i % 7), float(i % 3)) for i in range(60)],
                                "id long, x0 double, x1 double")
    ids_a, seeds_a = kmeans_pp_seeds(pts, "id", ["x0", "x1"], 5, seed=42)
    ids_b, seeds_b = kmeans_pp_seeds(pts.repartition(7), "id", ["x0", "x1"], 5, seed=42)
    assert ids_a == ids_b
    assert len({tuple(s) for s in seeds_a}) == 5
    with pytest.raises(ValueError):
        kmeans_pp_seeds(_points(spark, [1.0, 1.0, 2.0]), "id", ["x0"], 3)


def test_cluster_scores_small_case(spark):
    df = spark.createDataFrame([(0, 0, 0.0), (1, 0, 2.0), (2, 1, 10.0), (3, 1, 12.0)],
                               "id long, cluster_id int, x0 double")
    means = cluster_scores.cluster_means(df, ["x0"])
    disp = cluster_scores.dispersion(df, ["x0"], means)
    assert cluster_scores.davies_bouldin(means, disp) == pytest.approx(0.2)
    assert cluster_scores.calinski_harabasz(means, disp) == pytest.approx(50.0)
    sil = cluster_scores.silhouette(spark, df.select("id", "cluster_id", F.array("x0").alias("features")), 2)
    assert sil == pytest.approx(0.797980, abs=1e-6)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(150, 3))
    lab = rng.integers(0, 3, size=150)
    lab[0] = 2
    rows = [(i, int(lab[i]), [float(v) for v in x[i]]) for i in range(150)]
    df = spark.createDataFrame(rows, "id long, cluster_id int, features array<double>")
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(150):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert cluster_scores.silhouette(spark, df, 3) == pytest.approx(np.mean(s), abs=1e-9)


def test_standardize_and_minmax(spark):
    df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    z = standardize(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in z] == [(-1.0, 0.0), (1.0, 0.0)]
    m = minmax_scale(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in m] == [(0.0, 0.0), (1.0, 0.0)]
    st = fit_standardizer(df, ["a"])
    assert st.deviations == (1.0,)


def test_split_sizes_exact_and_partition_free(spark):
    assert split_sizes(70) == (49, 14, 7)
    assert split_sizes(30) == (21, 6, 3)
    rows = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = stratified_split(df, "id", "label").collect()
    b = stratified_split(df.repartition(5), "id", "label").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {}
    for r in a:
        counts[(r["label"], r["split"])] = counts.get((r["label"], r["split"]), 0) + 1
    assert counts == {(0, "train"): 49, (0, "validation"): 14, (0, "test"): 7,
                      (1, "train"): 21, (1, "validation"): 6, (1, "test"): 3}
    assert len({r["id"] for r in a}) == 100


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    train = rng.integers(0, 3, size=(60, 4)).astype(float)   # many exact ties
    queries = rng.integers(0, 3, size=(25, 4)).astype(float)
    tdf = spark.createDataFrame([(i, int(i % 2), [float(v) for v in train[i]]) for i in range(60)],
                                "id long, label int, features array<double>")
    qdf = spark.createDataFrame([(1000 + i, [float(v) for v in queries[i]]) for i in range(25)],
                                "id long, features array<double>")
    got = knn_join(spark, qdf, tdf, k=3, block_rows=16).collect()
    by_query = {}
    for r in got:
        by_query.setdefault(r["id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
    for qi in range(25):
        d = np.sqrt(((train - queries[qi]) ** 2).sum(-1))
        order = sorted(range(60), key=lambda j: (d[j], j))[:3]
        mine = sorted(by_query[1000 + qi])
        assert [m[1] for m in mine] == order
        assert [m[2] for m in mine] == pytest.approx([d[j] for j in order])


def test_knn_visits_few_cells_of_clustered_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 5)) * 50
    train = centres[np.arange(600) % 12] + rng.normal(size=(600, 5))
    train[:200] = train[0]  # a third of all rows are the same
    queries = centres[np.arange(60) % 12] + rng.normal(size=(60, 5))
    queries[0] = 1000.0
    tdf = spark.createDataFrame([(i, i % 2, row.tolist()) for i, row in enumerate(train)],
                                "id long, label int, features array<double>")
    qdf = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(queries)], "id long, features array<double>")
    got = {(r["id"], r["rank"]): r["neighbour_id"] for r in knn_join(spark, qdf, tdf, k=3, block_rows=50).collect()}
    far = np.sqrt(((queries[:, None] - train) ** 2).sum(-1))
    assert got == {(q, n + 1): t for q in range(60) for n, t in enumerate(np.lexsort((np.arange(600), far[q]))[:3])}

    pivots = draw_pivots(tdf, 600)
    filed = file_by_pivot(tdf, pivots).toPandas().groupby("cell")["reach"].agg(["size", "max"]).reindex(range(len(pivots)))
    placed = file_by_pivot(qdf, pivots).withColumn("bound", F.lit(None).cast("double"))
    visits = cells_in_reach(placed, pivots, filed["max"].to_numpy(), 3).toPandas()
    compared = filed["size"][visits["cell"]].sum() + filed["size"][placed.toPandas()["cell"]].sum()
    assert compared < 60 * 600 / 3


def test_rows_are_filed_by_a_product_and_compared_again_only_when_close(monkeypatch):
    rng, compared, distances = np.random.default_rng(4), [], knn._distances
    pivots = rng.integers(0, 4, size=(9, 5)) + 1e6
    halfway = (pivots[0] + pivots[1:4]) / 2
    rows = np.vstack([rng.normal(size=(500, 5)) * 1e4 + 1e6, pivots, halfway])
    monkeypatch.setattr(knn, "_distances", lambda some, all_: compared.append(len(some)) or distances(some, all_))
    cell, reach = knn._nearest_pivot(rows, pivots)
    far = distances(rows, pivots)
    assert cell.tolist() == far.argmin(1).tolist() and reach == pytest.approx(far.min(1))
    assert compared[0] < 50


def test_parts_of_a_cell_hide_no_neighbour():
    rng = np.random.default_rng(5)
    rows, queries = rng.normal(size=(900, 6)).round(1), rng.normal(size=(80, 6)).round(1)
    squares = ((queries[:, None] - rows) ** 2).sum(-1)
    bound = np.where(np.arange(80) % 2, np.inf, np.sqrt(np.sort(squares, axis=1)[:, 2]))
    query, _, found = knn._Cell(rows).nearest(queries, bound, 3)
    assert query.tolist() == np.repeat(np.arange(80), 3).tolist()
    assert found == pytest.approx(np.sort(squares, axis=1)[:, :3].ravel())


def test_boxes_of_a_cell_hide_no_neighbour(monkeypatch):
    monkeypatch.setattr(knn, "PART_ROWS", 16)
    rng = np.random.default_rng(8)
    spread = np.linspace(3, 0.1, 20)
    rows, queries = ((rng.normal(size=(n, 20)) * spread).round() + 1000 for n in (1500, 90))
    rows[:300] = rows[0]
    squares = ((queries[:, None] - rows) ** 2).sum(-1)
    order = np.argsort(squares, axis=1, kind="stable")[:, :3]
    bound = np.where(np.arange(90) % 2, np.inf, np.sqrt(np.take_along_axis(squares, order, 1)[:, 2]))
    query, row, found = knn._Cell(rows).nearest(queries, bound, 3)
    assert query.tolist() == np.repeat(np.arange(90), 3).tolist()
    assert row.tolist() == order.ravel().tolist()
    assert found == pytest.approx(np.take_along_axis(squares, order, 1).ravel())


def test_search_takes_features_as_arrow_columns():
    features = pa.array([[9.0, 9.0], [0.0, 1.0], [3.0, None]])
    assert knn._vectors(features.slice(1, 1)).tolist() == [[0.0, 1.0]]
    assert np.isnan(knn._vectors(pa.chunked_array([features[:1], features[2:]]))[1]).tolist() == [False, True]
    train = pa.table({"id": [7, 5, 6], "label": pa.array([1, 0, 0], pa.int32()), "features": [[0.0, 0.0], [0.0, 0.0], [4.0, 3.0]]})
    queries = pa.table({"id": [1], "features": [[0.0, 0.0]], "bound": pa.array([None], pa.float64())})
    found = knn._nearest_kernel(3)(queries, train)
    assert found.to_pydict() == {"id": [1, 1, 1], "neighbour_id": [5, 7, 6], "neighbour_label": [0, 1, 0],
                                 "distance": [0.0, 0.0, 5.0]}
    assert knn._nearest_kernel(3)(queries, train[:0]).num_rows == 0


def test_neighbours_read_twice_are_searched_once(spark, monkeypatch):
    searches, kernel = spark.sparkContext.accumulator(0), knn._nearest_kernel

    def counting(k):
        search = kernel(k)

        def counted(q, t):
            searches.add(1)
            return search(q, t)
        return counted

    monkeypatch.setattr(knn, "_nearest_kernel", counting)
    tdf = spark.range(90).selectExpr("id", "cast(id % 2 as int) label", "array(double(id), 0D) features")
    got = knn_join(spark, spark.range(20).selectExpr("id", "array(id + 0.2D, 1D) features"), tdf, k=3)
    assert got.count() == 60
    before = searches.value
    assert before > 0 and len(got.collect()) == 60
    assert searches.value == before


def test_equal_rows_are_searched_once(spark, monkeypatch):
    searched, search = [], knn._search

    def counting(visits, filed, *rest):
        searched.append((visits.count(), filed.count()))
        return search(visits, filed, *rest)

    monkeypatch.setattr(knn, "_search", counting)
    tdf = spark.range(900).selectExpr("id", "cast(id % 2 as int) label", "array(double(id % 3), 0D) features")
    qdf = spark.range(600).selectExpr("id", "array(double(id % 2), 1D) features")
    got = {(r["id"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in knn_join(spark, qdf, tdf, k=3).collect()}
    assert got == {(q, n + 1): (q % 2 + 3 * n, 1.0) for q in range(600) for n in range(3)}
    assert searched[0] == (2, 9)


def test_equal_rows_are_sorted_together_by_a_number(spark, monkeypatch):
    grouped, top = [], knn.top_k_per_group

    def noting(rows, group, *rest):
        grouped.append(dict(rows.dtypes)[group[0]])
        return top(rows, group, *rest)

    monkeypatch.setattr(knn, "top_k_per_group", noting)
    tdf = spark.range(9).selectExpr("id", "0 label", "array(0D, double(id % 3)) features")
    qdf = spark.range(4).selectExpr("id", "array(if(id % 2 = 0, 0D, -0D), 0D) features")  # both zeros are equal
    got = {(r["id"], r["rank"]): r["neighbour_id"] for r in knn_join(spark, qdf, tdf, k=2).collect()}
    assert got == {(q, n + 1): 3 * n for q in range(4) for n in range(2)}
    assert grouped == ["bigint"]


def test_features_are_made_once_for_the_split(spark, data_dir, scratch_dir, monkeypatch):
    made, table = spark.sparkContext.accumulator(0), transfer_model.transfer_feature_table

    def counting(session, root):
        features = table(session, root)

        def count(batches):
            for batch in batches:
                made.add(batch.num_rows)
                yield batch
        return features.mapInArrow(count, features.schema)

    monkeypatch.setattr(transfer_model, "transfer_feature_table", counting)
    monkeypatch.setattr(transfer_model, "files_digest", lambda *_: scratch_dir.rpartition("-")[2])  # nothing stored yet
    assert transfer_model.split_table(spark, f"{data_dir}/sf0.001").count() == made.value > 0


def test_predictions_need_no_split_of_each_neighbour(spark, data_dir, monkeypatch):
    monkeypatch.setattr(transfer_model, "neighbours", None)
    root = f"{data_dir}/sf0.001"
    asked = transfer_model.split_table(spark, root).filter("split != 'train'").count()
    assert transfer_model.predictions(spark, root).filter("predicted IS NOT NULL").count() == asked > 0


def test_vote_ties(spark):
    nb = spark.createDataFrame([(1, 1, 1, 1.0), (1, 2, 0, 2.0)],
                               "id long, rank int, neighbour_label int, distance double")
    assert vote(nb, "nearest").first()["predicted"] == 1
    assert vote(nb, "smallest").first()["predicted"] == 0


def test_metrics_example(spark):
    pred = spark.createDataFrame([("test", y, p) for y, p in zip([1, 1, 0, 0, 0], [1, 0, 0, 0, 1])],
                                 "split string, label int, predicted int")
    row = accuracy_f1(pred).first()
    assert (row["accuracy"], row["f1"]) == (pytest.approx(0.6), pytest.approx(0.5))
    cm = {(r["label"], r["predicted"]): r["rows"] for r in confusion_matrix(pred, ("test",)).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    rep = {r["name"]: r for r in classification_report(pred).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    assert rep["Transfer"]["precision"] == pytest.approx(0.5)
    assert rep["No Transfer"]["recall"] == pytest.approx(2 / 3)
    assert rep["macro avg"]["support"] == 5
    assert rep["weighted avg"]["f1"] == pytest.approx((0.5 * 2 + (2 * 2 / (2 * 2 + 1 + 1)) * 3) / 5)
    assert math.isclose(rep["macro avg"]["f1"], (0.5 + 2 / 3) / 2)
