"""Edge cases of stored state, streams, cluster scores, correlations and fee texts, on rows made up for the tests."""

import datetime
import os

from pyspark.sql import functions as F

from pitchscope.functions.text import fee_in_euros
from pitchscope.operators.cluster_scores import silhouette
from pitchscope.operators.profiling import correlation_matrix
from pitchscope.operators.upsert import VersionedTable, current_moves, merge_moves, replace_by_key
from pitchscope.sources.tables import declared_schema
from pitchscope.streaming import jobs


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    tables = ("transfer_history", "player_market_value", "player_performances")
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.transfer_stream_ingest, jobs.transfer_month_counts_stream,
                jobs.market_value_stream_upsert, jobs.career_totals_stream):
        one_file, folder = job(spark, source), job(spark, scratch_dir)
        assert one_file.count() > 0
        assert folder.exceptAll(one_file).isEmpty() and one_file.exceptAll(folder).isEmpty()


def test_a_null_key_is_replaced_too(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "null-key"))
    schema = "kind string, player_id long, rows long"
    replace_by_key(table, spark.createDataFrame([(None, 1, 1), ("Loan", 1, 4)], schema), ["kind", "player_id"])
    replace_by_key(table, spark.createDataFrame([(None, 1, 2)], schema), ["kind", "player_id"])
    assert sorted(map(tuple, table.read().collect()), key=str) == [("Loan", 1, 4), (None, 1, 2)]


def test_rows_a_microsecond_apart_are_two_revisions(spark, scratch_dir):
    day, seen = datetime.date(2023, 7, 1), datetime.datetime(2023, 7, 2, 1, 1, 1, 100)
    rows = [(1, "23/24", day, 10, "A", 20, "B", "Loan", None, None, seen + datetime.timedelta(microseconds=k)) for k in (0, 1, 1)]
    table = VersionedTable(spark, os.path.join(scratch_dir, "revisions"))
    merge_moves(table, spark.createDataFrame(rows, declared_schema("transfer_history")))
    assert current_moves(table.read()).first()["revision_count"] == 2


def test_silhouette_of_lone_and_coincident_points(spark):
    points = [(1, 0, [0.0]), (2, 0, [0.0]), (3, 1, [0.0]), (4, 1, [0.0]), (5, 2, [9.0])]
    assert silhouette(spark, spark.createDataFrame(points, "id long, cluster_id int, features array<double>"), 3) == 0.0


def test_correlation_with_a_column_constant_over_the_pair_is_null(spark):
    rows = [(7, i) for i in range(10)] + [(0, None), (3, None), (6, None)]
    cells = correlation_matrix(spark.createDataFrame(rows, "x long, y long"), ["x", "y"]).collect()
    assert {(r["col_a"], r["col_b"]): r["correlation"] for r in cells}["x", "y"] is None


def test_fee_texts_with_capitals_and_separators(spark):
    texts = ["€1.25M", "€1,200", "€350k", "loan fee:€300K", "free transfer", "?", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(fee_in_euros(F.col("t")).alias("v")).collect()
    assert [r["v"] for r in got] == [1_250_000, 1_200, 350_000, 300_000, 0, None, None]
