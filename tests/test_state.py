"""Idempotent merges and streams: any batching, replays and restarts give the batch result."""

import datetime
import os

from pyspark.sql import functions as F

from pitchscope.operators.upsert import (VersionedTable, current_moves, latest_values, merge_moves,
                                         merge_valuations)
from pitchscope.sources.tables import declared_schema
from pitchscope.streaming import jobs

D = datetime.date
T = datetime.datetime


def _moves(spark):
    # made-up scraped rows: an exact repeat, a later revision and an undated move
    rows = [
        (1, "23/24", D(2023, 7, 1), 10, "A", 20, "B", "Transfer", 5.0, "€1m", T(2023, 7, 2)),
        (1, "23/24", D(2023, 7, 1), 10, "A", 20, "B", "Transfer", 5.0, "€1m", T(2023, 7, 2)),
        (1, "23/24", D(2023, 7, 1), 10, "A", 20, "B", "Transfer", 6.0, "€2m", T(2024, 1, 5)),
        (2, None, None, 30, "C", 40, "D", "Loan", None, None, T(2022, 1, 1)),
        (2, None, None, 30, "C", 40, "D", "Loan", None, "?", T(2022, 1, 1)),
        (3, "24/25", D(2024, 1, 10), 50, "E", 60, "F", "Free transfer", None, "-", T(2026, 9, 1)),
    ]
    return spark.createDataFrame(rows, declared_schema("transfer_history"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_moves_merge_is_idempotent_and_order_free(spark, scratch_dir):
    batch = _moves(spark)
    once = VersionedTable(spark, os.path.join(scratch_dir, "once"))
    merge_moves(once, batch)
    result = current_moves(merge_moves(once, batch))   # re-applied batch changes nothing
    split = VersionedTable(spark, os.path.join(scratch_dir, "split"))
    merge_moves(split, batch.filter(F.col("player_id") != 1))
    merge_moves(split, batch.filter(F.col("player_id") == 1).limit(2))
    merge_moves(split, batch.filter(F.col("player_id") == 1))
    assert _rows(result) == _rows(current_moves(split.read()))
    got = {r["player_id"]: r for r in result.collect()}
    assert got[1]["transfer_fee"] == "€2m" and got[1]["revision_count"] == 2
    assert got[2]["transfer_fee"] == "?" and got[2]["revision_count"] == 2
    assert got[3]["revision_count"] == 1


def test_valuations_keep_latest_and_count_distinct(spark, scratch_dir):
    rows = [(1, 100, 5.0), (1, 100, 7.0), (1, 50, 9.0), (1, 100, 7.0), (2, 10, None), (3, 86400, 1.0)]
    batch = spark.createDataFrame(rows, "player_id long, date_unix long, value double")
    table = VersionedTable(spark, os.path.join(scratch_dir, "values"))
    merge_valuations(table, batch.filter("date_unix = 100"))
    merge_valuations(table, batch)
    got = {r["player_id"]: r for r in latest_values(table.read()).collect()}
    assert set(got) == {1, 3}
    assert (got[1]["date_unix"], got[1]["value"], got[1]["valuation_count"]) == (100, 7.0, 3)
    assert got[3]["latest_date"] == D(1970, 1, 2)


def _write_parts(spark, df, folder, parts):
    for i in range(parts):
        df.filter(F.col("player_id") % parts == i).coalesce(1).write.mode("append").parquet(folder)


def test_transfer_stream_with_restart_equals_batch(spark, scratch_dir):
    batch = _moves(spark)
    source = os.path.join(scratch_dir, "landing")
    _write_parts(spark, batch.filter("player_id = 1"), source, 1)
    stream = jobs.source_stream(spark, source, "transfer_history", files_per_batch=1)
    jobs.ingest_transfers(spark, stream, source, name="t1")
    _write_parts(spark, batch.filter("player_id <> 1"), source, 2)   # more files after a stop
    table = jobs.ingest_transfers(spark, jobs.source_stream(spark, source, "transfer_history",
                                                            files_per_batch=1), source, name="t1")
    ref = VersionedTable(spark, os.path.join(scratch_dir, "ref"))
    assert _rows(current_moves(table.read())) == _rows(current_moves(merge_moves(ref, batch)))


def test_month_counts_stream(spark, scratch_dir):
    batch = _moves(spark)
    source = os.path.join(scratch_dir, "landing")
    _write_parts(spark, batch, source, 3)
    table = jobs.count_months(spark, jobs.source_stream(spark, source, "transfer_history",
                                                        files_per_batch=1), source, name="m")
    got = {(r["month"], r["transfer_type"]): (r["rows"], r["moves"])
           for r in jobs.month_counts(table.read()).collect()}
    assert got == {(D(2023, 7, 1), "Transfer"): (3, 1), (D(2024, 1, 1), "Free transfer"): (1, 1)}


def test_career_totals_stream_keeps_null_totals(spark, scratch_dir):
    schema = declared_schema("player_performances")
    names = [f.name for f in schema.fields]
    base = dict.fromkeys(names)
    rows = []
    for pid, season, goals, minutes in [(1, "24/25", 2, None), (1, "23/24", 3, None), (1, "n/a", 9, 90),
                                        (2, "98/99", 1, 1), (3, "2018-19", None, 45)]:
        r = dict(base, player_id=pid, season_name=season, goals=goals, minutes_played=minutes)
        rows.append(tuple(r[n] for n in names))
    df = spark.createDataFrame(rows, schema)
    source = os.path.join(scratch_dir, "perf")
    _write_parts(spark, df, source, 2)
    table = jobs.keep_career_totals(spark, jobs.source_stream(
        spark, source, "player_performances", files_per_batch=1), source, name="c")
    got = {r["player_id"]: (r["goals_total"], r["minutes_played_total"]) for r in table.read().collect()}
    assert got == {1: (5, None), 3: (None, 45)}
