from pyspark.sql import functions as F

from pitchscope.functions.seasons import season_from_date, season_from_label
from pitchscope.functions.text import (coerce_numeric, fee_in_euros, normalize_whitespace,
                                      split_distinct)
from pitchscope.plans.features import _season_window


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_whitespace_unicode(spark):
    df = _one_col(spark, ["a  b\t", None, "  x   y  "])
    got = [r[0] for r in df.select(normalize_whitespace("v")).collect()]
    assert got == ["a b", None, "x y"]


def test_coerce_numeric_scrapes_digits(spark):
    df = _one_col(spark, ["€1,200", "1.5m", ".5", "1-2", "1.2.3", "", "loan fee:€300k", "?"])
    got = [r[0] for r in df.select(coerce_numeric("v")).collect()]
    assert got == [1200.0, 1.5, 0.5, None, None, None, 300.0, None]


def test_fee_in_euros_applies_scale(spark):
    texts = ["€1.25m", "€350k", "loan fee:€300k", "free transfer", "Free Transfer ", "€2bn", "€900",
             "loan transfer", "End of loan", "?", "-", None]
    got = [r[0] for r in _one_col(spark, texts).select(fee_in_euros("v")).collect()]
    assert got == [1250000.0, 350000.0, 300000.0, 0.0, 0.0, 2e9, 900.0,
                   None, None, None, None, None]


def test_season_from_date(spark):
    df = spark.createDataFrame([("2024-01-31",), ("2024-02-01",), ("2024-12-31",), (None,)], "d string")
    got = [r[0] for r in df.select(season_from_date(F.to_date("d"))).collect()]
    assert got == [2024, 2025, 2025, None]


def test_season_from_label(spark):
    labels = ["24/25", "2018-19", "99/00", "98/99", "2018/2019", "2024", " 1999/2000 ", None, "n/a"]
    got = [r[0] for r in _one_col(spark, labels).select(season_from_label("v")).collect()]
    assert got == [2025, 2019, 2000, 2099, 2020, None, 2020, None, None]


def test_season_window_parses_each_label_once(spark):
    labels = F.format_string("%02d/%02d", F.col("id") + 17, F.col("id") + 18).alias("season_name")
    window = _season_window(spark.range(10).select("id", labels), 2025)
    assert sorted(r["season_year"] for r in window.collect()) == [2020, 2021, 2022, 2023, 2024, 2025]
    plan = window._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line.count("regexp_extract") for line in plan if "Filter" in line] == [1]


def test_split_distinct(spark):
    # made-up citizenship texts: repeated entry, trailing spaces, inner single space
    df = _one_col(spark, ["B  A  B  C", None, "Côte d'Ivoire  France ", "   "])
    got = [r[0] for r in df.select(split_distinct("v")).collect()]
    assert got == [["A", "B", "C"], None, ["Côte d'Ivoire", "France"], []]


def test_parse_date_formats(spark):
    from pitchscope.functions.seasons import parse_date
    df = _one_col(spark, ["2024-05-01", "01/05/2024", "junk", None])
    got = [r[0] for r in df.select(parse_date("v", ("yyyy-MM-dd", "dd/MM/yyyy"))).collect()]
    import datetime
    assert got == [datetime.date(2024, 5, 1), datetime.date(2024, 5, 1), None, None]
