"""Laws of the model jobs, checked against NumPy and pandas on the smallest tables."""

import os

import numpy as np
import pandas as pd
import pytest

from pitchscope.operators.knn import vote
from pitchscope.operators.sampling import split_sizes
from pitchscope.plans import tiers, transfer_model


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _matrix(rows, col="features"):
    return np.array([r[col] for r in rows], dtype=float)


def test_standardized_features_and_export(spark, root):
    std = {r["player_id"]: r["features"] for r in tiers.standardized_career_features(spark, root).collect()}
    x = np.array(list(std.values()))
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    dev = x.std(axis=0)
    assert all(abs(d - 1) < 1e-9 or d == 0 for d in dev)
    back = {r["player_id"]: r["features"] for r in tiers.cluster_input_export(spark, root).collect()}
    assert back == std


def test_kmeans_trace_laws(spark, root):
    points = np.array([r["features"] for r in tiers.standardized_career_features(spark, root).collect()])
    trace = sorted((r["iteration"], r["cluster_id"], r["centroid"], r["max_shift"])
                   for r in tiers.kmeans_trace(spark, root).collect())
    seeds = sorted((r["cluster_id"], r["features"]) for r in tiers.kmeans_seeds(spark, root).collect())
    iters = max(t[0] for t in trace)
    cents = {i: np.array([t[2] for t in trace if t[0] == i]) for i in range(iters + 1)}
    assert np.array_equal(cents[0], np.array([s[1] for s in seeds]))
    wcss = []
    for i in range(iters):
        d = ((points[:, None, :] - cents[i][None, :, :]) ** 2).sum(-1)
        lab = d.argmin(axis=1)
        wcss.append(d[np.arange(len(points)), lab].sum())
        for j in range(len(cents[i])):
            expect = points[lab == j].mean(axis=0) if (lab == j).any() else cents[i][j]
            assert np.allclose(cents[i + 1][j], expect, atol=1e-9)
        shift = np.sqrt(((cents[i + 1] - cents[i]) ** 2).sum(-1)).max()
        assert [t[3] for t in trace if t[0] == i + 1][0] == pytest.approx(shift)
    assert all(b <= a + 1e-9 for a, b in zip(wcss, wcss[1:]))


def test_tiers_nearest_and_summary(spark, root):
    run = tiers.fit_tiers(spark, root)
    pts = run.points.select("player_id", *tiers.X).toPandas().set_index("player_id")
    table = tiers.player_tiers(spark, root).toPandas().set_index("player_id")
    cents = np.array(run.model.centroids)
    d = ((pts.values[:, None, :] - cents[None]) ** 2).sum(-1)
    assert (d.argmin(axis=1) == table.loc[pts.index, "cluster_id"].values).all()
    summary = tiers.tier_summary(spark, root).toPandas()
    assert summary["players"].sum() == len(pts)
    assert summary["percent"].sum() == pytest.approx(100.0)
    assert set(summary["player_label"]) <= set(tiers.TIER_NAMES)


def test_pca_matches_numpy(spark, root):
    feats = {r["player_id"]: r["features"] for r in tiers.standardized_career_features(spark, root).collect()}
    x = np.array(list(feats.values()))
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    order = np.argsort(-vals)
    got = tiers.pca_projection(spark, root).toPandas().set_index("player_id").loc[list(feats)]
    assert got["explained_1"].iloc[0] == pytest.approx(vals[order[0]] / vals.sum())
    v1 = vecs[:, order[0]]
    v1 = v1 if v1[np.argmax(np.abs(v1))] > 0 else -v1
    assert np.allclose(got["pc1"].values, xc @ v1, atol=1e-8)


def test_feature_summary_matches_pandas(spark, root):
    from pitchscope.plans.features import career_feature_table
    active = tiers.active_career_features(career_feature_table(spark, root)).toPandas()
    got = tiers.feature_summary(spark, root).toPandas().set_index("feature")
    for f in tiers.CLUSTER_FEATURES:
        col = active[f].astype(float)
        assert got.loc[f, "count"] == len(col)
        assert got.loc[f, "std"] == pytest.approx(col.std())
        assert got.loc[f, "p75"] == pytest.approx(col.quantile(0.75))


def test_split_exact_and_knn_brute_force(spark, root):
    run = transfer_model.prepare(spark, root)
    lab = run.labelled.toPandas()
    for label, group in lab.groupby("label"):
        train, val, test = split_sizes(len(group))
        counts = group["split"].value_counts()
        assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == (train, val, test)
    scaled = run.scaled().toPandas()
    train = scaled[scaled["split"] == "train"].sort_values("id")
    tx, tid = np.vstack(train["features"].values), train["id"].values
    nb = transfer_model.neighbours(spark, run).toPandas()
    for _, q in scaled[scaled["split"] != "train"].iterrows():
        d = np.sqrt(((tx - np.asarray(q["features"])) ** 2).sum(-1))
        best = sorted(range(len(tid)), key=lambda j: (d[j], tid[j]))[:3]
        mine = nb[nb["id"] == q["id"]].sort_values("rank")
        assert list(mine["neighbour_id"]) == [tid[j] for j in best]


def test_reloaded_model_scores_like_classify(spark, root):
    run = transfer_model.prepare(spark, root)
    direct = transfer_model.classify(run, transfer_model.neighbours(spark, run))
    transfer_model.store_model(spark, root, run)
    model, st, k = transfer_model.load_model(spark, root)
    again = transfer_model.score_with_model(spark, model, st, k, run.labelled)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, again.collect()))
