"""Model tables prepared from CSV, against the same preparation of the Parquet tables."""

import os

import pytest
from pyspark.sql import functions as F

from pitchscope.plans.model_tables import column_summary, prepare_model_tables
from pitchscope.sources.tables import read_table


def test_column_summary(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b")], "n int, t string")
    assert [tuple(r)[2:] for r in column_summary(df, "m", "t").collect()] == [
        ("n", "int", 3, 1, 1, 2.0), ("t", "string", 3, 1, 2, None)]
    assert [tuple(r)[2:] for r in column_summary(df.where("false"), "m", "t").collect()] == [
        ("n", "int", 0, 0, 0, None), ("t", "string", 0, 0, 0, None)]
