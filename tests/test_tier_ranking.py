"""Tier names follow the clusters' scores."""

import pytest

from pitchscope.plans.tiers import RANKING_MEANS, ranking_frame


def test_clusters_are_named_in_score_order(spark):
    sources = [source for _, source in RANKING_MEANS]
    # Cluster 3 has the highest means, 0 and 2 tie in the middle, 1 is the lowest; the last mean is constant.
    members = [(3, 10), (3, 30), (0, 10), (2, 5), (2, 15), (1, 0)]
    df = spark.createDataFrame([(c, *[v] * (len(sources) - 1), 7) for c, v in members],
                               ["cluster_id", *sources])
    got = {r.cluster_id: r for r in ranking_frame(df).collect()}
    assert {c: r.player_label for c, r in got.items()} == {
        3: "Elite", 0: "Star", 2: "Reliable Player", 1: "Squad Player"}
    assert {c: r.players for c, r in got.items()} == {3: 2, 0: 1, 2: 2, 1: 1}
    assert {c: r.score for c, r in got.items()} == pytest.approx({3: 4.0, 0: 2.0, 2: 2.0, 1: 0.0})
