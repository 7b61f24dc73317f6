import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchscope.operators.profiling import correlation_matrix, histogram, joint_bins, uniform_row_sample
from pitchscope.sources.vectors import read_vectors, write_vectors


def test_vectors_round_trip_exactly(spark, scratch_dir):
    vals = [(1, [0.1, -1e-300, 1.0 / 3.0]), (2, [2.5e17, 0.0, -7.25])]
    df = spark.createDataFrame(vals, "id long, features array<double>")
    path = os.path.join(scratch_dir, "vec")
    write_vectors(df, "id", "features", path)
    back = sorted((r["id"], r["features"]) for r in read_vectors(spark, path, id_first=True).collect())
    assert back == vals


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    rows = {r["bin"]: r["rows"] for r in histogram(df, "v", 2).collect()}
    assert rows == {1: 1, 2: 2}
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = [(r["bin"], r["rows"]) for r in histogram(const, "v", 3).orderBy("bin").collect()]
    assert got == [(1, 2), (2, 0), (3, 0)]


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): (r["pairs"], r["correlation"]) for r in
           correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (2, pytest.approx(1.0))
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] == (3, None)


def test_joint_bins_sum(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)] + [(None, 1)], "x long, y long")
    assert sum(r["rows"] for r in joint_bins(df, "x", "y", 10).collect()) == 30


def test_uniform_sample_exact_and_partition_free(spark):
    # made-up rows with heavy repeats, so copies must be sampled as separate rows
    rows = [(i % 4, i % 3) for i in range(200)] + [(9, 9)] * 100
    df = spark.createDataFrame(rows, "a long, b long")
    s1 = [tuple(r) for r in uniform_row_sample(df, ["a", "b"], 50, 42).collect()]
    s2 = [tuple(r) for r in uniform_row_sample(df.repartition(7), ["a", "b"], 50, 42).collect()]
    assert len(s1) == 50 and Counter(s1) == Counter(s2)
    pool = Counter(tuple(r) for r in rows)
    assert all(Counter(s1)[k] <= pool[k] for k in Counter(s1))
    holes = spark.createDataFrame([(1, None), (None, 1), (None, None), (1, None)], "a long, b long")
    assert Counter(map(tuple, uniform_row_sample(holes, ["a", "b"], 9, 42).collect())) == {
        (1, None): 2, (None, 1): 1, (None, None): 1}
    small = uniform_row_sample(df.limit(5), ["a", "b"], 50, 42).count()
    assert small == 5


def test_teammate_id_candidates(spark, scratch_dir):
    from pitchscope.plans.cooccurrence import teammate_country_pairs
    from pitchscope.sources.tables import MissingInputError

    root = os.path.join(scratch_dir, "tables")
    # made-up profiles and an edge table whose teammate column uses another accepted name
    spark.createDataFrame([(1, "Italy"), (2, "Spain"), (3, None)],
                          "player_id long, country_of_birth string").write.parquet(
        f"{root}/player_profiles.parquet")
    spark.createDataFrame([(1, 2), (2, 1), (1, 1), (1, 3)], "player_id long, teammateId long").write.parquet(
        f"{root}/player_teammates_played_with.parquet")
    got = {r["pair"]: (r["edges"], r["rank"]) for r in teammate_country_pairs(spark, root).collect()}
    assert got == {"Italy | Spain": (2, 1), "Italy | Italy": (1, 2)}
    bad = os.path.join(scratch_dir, "bad")
    spark.createDataFrame([(1, "Italy")], "player_id long, country_of_birth string").write.parquet(
        f"{bad}/player_profiles.parquet")
    spark.createDataFrame([(1, 2)], "player_id long, mate long").write.parquet(
        f"{bad}/player_teammates_played_with.parquet")
    with pytest.raises(ValueError, match="player_teammates_played_with"):
        teammate_country_pairs(spark, bad)
    with pytest.raises(MissingInputError, match="player_profiles"):
        teammate_country_pairs(spark, os.path.join(scratch_dir, "nowhere"))
