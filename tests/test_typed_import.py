"""CSV of undeclared types: values, text kept to the character, and the report of whole tables."""

from datetime import date, datetime

from pyspark.sql import functions as F

from pitchscope.operators.aggregates import distinct_counts, value_counts
from pitchscope.sources.tables import read_table

TEXTS = [' outer spaces ', 'a,comma "and quotes"', 'two\nlines\r\nand more', None, '"', 'back\\slash', 'N/A ']


def test_values_are_counted_per_column(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, None), (1.5, "a")], "x double, t string")
    assert distinct_counts(df) == [2, 1] and distinct_counts(df.where("false")) == [0, 0]
    counts = {tuple(r) for r in value_counts(df, [F.col("t"), F.col("t")]).collect()}
    assert counts == {(k, v, n) for k in (0, 1) for v, n in (("a", 2), (None, 1))}
