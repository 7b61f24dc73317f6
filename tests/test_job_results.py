"""Results of whole jobs on the smallest tables, against pandas and against each other."""

import os

import numpy as np
import pandas as pd
import pytest

from pitchscope.plans import cooccurrence, profiling, tiers, transfer_model, upserts
from pitchscope.streaming import jobs as streaming


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def performances(root):
    return pd.read_parquet(f"{root}/player_performances.parquet")


def test_approx_bounds_stay_near_their_rank(spark, root, performances):
    got = profiling.approx_winsor_bounds(spark, root).collect()
    assert len(got) == 14
    for row in got:
        values = np.sort(performances[row.column_name].dropna().to_numpy(float))
        assert row.n == len(values)
        for share, bound in ((0.01, row.p01), (0.99, row.p99)):
            first, last = np.searchsorted(values, bound), np.searchsorted(values, bound, "right") - 1
            rank = share * (len(values) - 1)
            assert first <= last
            assert max(first - rank, rank - last, 0) <= max(1, 0.001 * len(values))


def test_players_per_competition(spark, root, performances):
    groups = performances.groupby("competition_id", dropna=False)["player_id"]
    got = profiling.approx_competition_players(spark, root).toPandas().set_index("competition_id")
    assert got["rows"].to_dict() == groups.size().to_dict()
    exact = groups.nunique()
    close = (got["players"].reindex(exact.index) - exact).abs() <= 0.02 * exact
    assert close.mean() >= 0.95


def test_wide_matrix_holds_the_long_one(spark, root):
    long = {(r.player_agent_name, r.club_name): r.players for r in cooccurrence.agent_club_matrix(spark, root).collect()}
    wide = cooccurrence.agent_club_wide_matrix(spark, root)
    clubs = wide.columns[1:]
    assert {(r[0], club): n for r in wide.collect() for club, n in zip(clubs, r[1:], strict=True)} == long


def test_centroids_are_means_of_their_tier(spark, root):
    profile = tiers.centroid_profile(spark, root).toPandas()
    assert len(profile) == 50
    label = {r.player_id: r.player_label for r in tiers.player_tiers(spark, root).collect()}
    points = {r.player_id: r.features for r in tiers.standardized_career_features(spark, root).collect()}
    for name, rows in profile.groupby("player_label"):
        members = np.array([points[p] for p, tier in label.items() if tier == name])
        assert rows.sort_values("feature_index")["value"].to_numpy() == pytest.approx(members.mean(0), abs=1e-4)


def test_streamed_valuations_equal_the_batch(spark, root):
    streamed = streaming.market_value_stream_upsert(spark, root)
    latest = upserts.market_value_latest(spark, root).select(streamed.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, latest.collect()))


def test_stored_split_is_read_again_until_its_inputs_change(spark, root, scratch_dir):
    for name in transfer_model.SPLIT_INPUTS:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    first = transfer_model.split_table(spark, scratch_dir)
    again = transfer_model.split_table(spark, scratch_dir)
    assert first.inputFiles() == again.inputFiles()
    spark.read.parquet(f"{root}/player_injuries.parquet").limit(3).write.mode("append").parquet(
        f"{scratch_dir}/player_injuries.parquet")
    assert transfer_model.split_table(spark, scratch_dir).inputFiles() != first.inputFiles()


def test_end_to_end_prediction_reports_the_same_accuracy(spark, root):
    whole = {r.split: (r.rows, r.accuracy, r.f1) for r in transfer_model.transfer_knn_predict(spark, root).collect()}
    parts = {r.split: (r.rows, r.accuracy, r.f1) for r in transfer_model.transfer_knn_metrics(spark, root).collect()}
    assert whole == parts and whole.keys() == {"test", "validation"}
    subset = {r.split: r.rows for r in transfer_model.transfer_knn_subset(spark, root).collect()}
    assert subset == {s: min(n, transfer_model.SUBSET_SIZES[s]) for s, (n, _, _) in whole.items()}
