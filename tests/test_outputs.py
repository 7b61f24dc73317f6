"""Job outputs lie at fixed paths with one current copy each."""

import os

import pytest

from pitchscope.plans import features
from pitchscope.sources.sinks import publish, published


def test_sources_of_the_same_name_stay_apart(spark):
    for parent, rows in (("/a", 3), ("/b", 5)):
        publish(spark, spark.range(rows), "numbers", f"{parent}/tables")
    assert [published(spark, "numbers", f"{p}/tables").count() for p in ("/a", "/b")] == [3, 5]
    assert published(spark, "numbers", "/c/tables") is None


def test_failed_write_leaves_the_current_copy(spark):
    publish(spark, spark.range(4), "kept", "/a")
    with pytest.raises(Exception, match="made up"):
        publish(spark, spark.range(9).selectExpr("raise_error('made up for the test')"), "kept", "/a")
    assert published(spark, "kept", "/a").count() == 4
