"""Forecasts, similar players and league rules against plain recomputation."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchscope.operators import neighbour_graph
from pitchscope.plans import corridors, tiers, transfer_forecast, transfer_model, value_forecast
from pitchscope.sources.sinks import published
from pitchscope.sources.tables import TABLE_NAMES


@pytest.mark.parametrize("baskets", [7, 300, 700])
def test_rules_equal_plain_counting(spark, baskets):
    draw = random.Random(baskets)
    rows = [sorted({draw.choice("abcdefgé") for _ in range(draw.randint(1, 5))}) for _ in range(baskets)]
    rows[:baskets // 100] = [["y", "z"]] * (baskets // 100)  # just frequent enough
    support = {}
    for n in range(1, 6):
        for items in combinations("abcdefgyzé", n):
            held = sum(set(items) <= set(row) for row in rows)
            if held and 100 * held >= baskets:
                support[items] = held
    want = {}
    for items, held in support.items():
        for item in items if len(items) > 1 else ():
            rest = tuple(x for x in items if x != item)
            want[rest, item] = (held, held / baskets, held / support[rest], held * baskets / support[rest] / support[item,])
    got = corridors.association_rules(spark.createDataFrame([(r,) for r in rows], "items array<string>"), "items").collect()
    assert {(tuple(r[0]), r[1]): pytest.approx(tuple(r[2:])) for r in got} == want and len(got) == len(want)


def test_frequent_sets_grow_from_frequent_items(spark):
    baskets = spark.createDataFrame([(["c", "a", "b"],), (["b", "a"],), (["a", "d"],), ([],)], "items array<string>")
    found = {(tuple(r["items"]), r["players"]) for r in corridors.frequent_sets(baskets, "items", 4, 2).collect()}
    assert found == {(("a",), 3), (("b",), 2), (("a", "b"), 2)}


def test_no_careers_have_no_rules(spark):
    assert corridors.association_rules(spark.createDataFrame([], "items array<string>"), "items").count() == 0


def test_forecast_scores_with_the_stored_model(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, transfer_forecast.next_window_forecast(spark, root).collect()))
    monkeypatch.setattr(transfer_forecast, "prepare", None)  # a second fit would fail
    assert first == sorted(map(tuple, transfer_forecast.next_window_forecast(spark, root).collect()))
    assert first == sorted(map(tuple, published(spark, "next_window_forecast", root).collect()))

    model = sorted(transfer_model.load_model(spark, root)[0].collect(), key=lambda r: r["id"])
    vectors, labels = np.array([r["features"] for r in model]), np.array([r["label"] for r in model])
    means, spread = np.array(model[0]["means"]), np.array(model[0]["deviations"])
    newest = transfer_forecast.trailing_features(*(transfer_forecast.read_table(spark, root, t) for t in (
        "player_performances", "player_injuries", "player_national_performances")), first[0][1] - 1)
    want = []
    for row in newest.select("player_id", *transfer_forecast.FEATURE_COLUMNS).collect():
        point = np.where(spread > 0, (np.array(row[1:], float) - means) / np.where(spread > 0, spread, 1), 0)
        near = labels[np.argsort(((vectors - point) ** 2).sum(1), kind="stable")[:3]]
        want.append((row[0], first[0][1], pytest.approx(near.mean()), int(near.sum() > 1)))
    assert first == sorted(want, key=lambda r: r[0])


def test_balanced_model_finds_transfers_and_ignores_asked_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    split = transfer_model.split_table(spark, root)
    rows = transfer_forecast.balanced_scores(split)[1].toPandas()
    flipped = split.repartition(7).withColumn("label", F.when(F.col("split") == "train", F.col("label")).otherwise(1 - F.col("label")))
    again = transfer_forecast.balanced_scores(flipped)[1].toPandas()
    assert dict(zip(rows["id"], rows["score"], strict=True)) == dict(zip(again["id"], again["score"], strict=True))
    hits, asked = (rows["label"] * rows["predicted"]).sum(), rows["label"].sum()
    near = transfer_model.predictions(spark, root).toPandas()
    assert hits / asked > (near["label"] * near["predicted"]).sum() / near["label"].sum()
    assert 2 * hits / (asked + rows["predicted"].sum()) > 2 * asked / (asked + len(rows))


def test_value_forecast_knows_nothing_of_the_season(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = value_forecast.market_value_forecast(spark, root).toPandas()
    for name in TABLE_NAMES:
        if name != "player_market_value":
            os.symlink(f"{root}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    values = spark.read.parquet(f"{root}/player_market_value.parquet")
    later = F.col("date_unix") >= F.unix_timestamp(F.lit("2025-07-01"), "yyyy-MM-dd")
    values.withColumn("value", F.when(later, F.col("value") * 3 + 7).otherwise(F.col("value"))).write.parquet(f"{scratch_dir}/player_market_value.parquet")
    changed = value_forecast.market_value_forecast(spark, scratch_dir).toPandas()
    assert not changed["actual"].equals(rows["actual"])
    assert dict(zip(rows["player_id"], rows["predicted"], strict=True)) == dict(zip(changed["player_id"], changed["predicted"], strict=True))

    def error(column):
        return np.abs(np.log1p(rows[column]) - np.log1p(rows["actual"])).mean()

    assert len(rows) >= 300 and rows["predicted"].min() >= 0 and error("predicted") < error("previous_value")


@pytest.mark.parametrize("task_rows", [20_000, 300])
def test_neighbour_graph_is_nearly_exact(spark, data_dir, monkeypatch, task_rows):
    monkeypatch.setattr(neighbour_graph, "TASK_ROWS", task_rows)
    monkeypatch.setattr(neighbour_graph, "LEAF_ROWS", 200)
    points = tiers.standardized_career_features(spark, os.path.join(data_dir, "sf0.01")).toPandas().sort_values("player_id")
    found = neighbour_graph.neighbour_graph(spark.createDataFrame(points.rename(columns={"player_id": "id"})).repartition(5), 10).toPandas()
    ids, values = points["player_id"].to_numpy(), np.vstack(points["features"])
    exact = np.sqrt(((values[:, None] - values[None]) ** 2).sum(2))
    at, to = np.searchsorted(ids, found["id"]), np.searchsorted(ids, found["neighbour_id"])
    assert np.allclose(found["distance"], exact[at, to]) and (at != to).all()
    assert len(found) == 10 * len(ids) == len(found.drop_duplicates(["id", "neighbour_id"]))
    np.fill_diagonal(exact, np.inf)
    assert (found["distance"] <= np.sort(exact, 1)[at, 9] * (1 + 1e-9)).mean() >= 0.95


def test_equal_and_few_points_are_neighbours(spark):
    same = spark.range(1000).select("id", F.array(F.lit(1.0), F.lit(2.0)).alias("features"))
    assert neighbour_graph.neighbour_graph(same, 10).where("distance = 0").count() == 10_000
    assert neighbour_graph.neighbour_graph(same.limit(4), 10).count() == 12
    assert neighbour_graph.neighbour_graph(same.limit(1), 10).count() == 0
