"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsight.functions import (
    bands,
    guarded_stddev,
    int_text,
    one_hot,
    slot_counts,
    stay_counts,
    top_coded,
    utc_date,
)
from claimsight.specs import LOS_BANDS, SEX_INDICATORS


def _values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_int_text_accepts_only_integer_text(spark):
    texts = [" 14", "7 ", "1.5", "162 +", "-", "NA", "", None, "-3", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = _values(df.select(int_text("s").alias("v")), "v")
    assert got == [14, 7, None, None, None, None, None, None, -3, None]


def test_top_coded(spark):
    df = spark.createDataFrame([("162+",), ("161",), ("162 +",), ("7+",), (None,)], "s string")
    assert _values(df.select(top_coded("s", 162).alias("v")), "v") == [162, 161, None, None, None]


def test_bands_match_exactly(spark):
    texts = ["1 day", "26+ weeks", "8-12 weeks", "1 Day", " 1 day", None, "1- 2 weeks"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert _values(df.select(bands("s", LOS_BANDS).alias("v")), "v") == [1, 180, None, None, None, None, 11]


def test_one_hot_exact_and_null_slot(spark):
    df = spark.createDataFrame([("M",), ("F",), (None,), ("f",), (" F",), ("M ",)], "Sex string")
    rows = df.select(*one_hot("Sex", SEX_INDICATORS)).collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0),
    ]


def test_guarded_stddev(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", 5), ("b", None), ("c", 1), ("c", 3)], "g string, v int"
    )
    got = dict(df.groupBy("g").agg(guarded_stddev("v").alias("s")).collect())
    assert got["a"] == 0.0  # one row, even with a NULL value
    assert got["b"] is None  # two rows, one value
    assert abs(got["c"] - 2 ** 0.5) < 1e-12


def test_slot_counts_zero_filled_and_null_slot(spark):
    df = spark.createDataFrame([("x",), (None,), ("X",), ("x",)], "c string")
    row = df.agg(*slot_counts("c", "s", ["x", "y", None])).first()
    assert tuple(row) == (2, 0, 1)


def test_stay_counts_ignore_null_flag(spark):
    df = spark.createDataFrame(
        [(None, 0), (None, 1), (None, None), ("8-12 weeks", 0), ("1 day", 1)],
        "stay string, sup smallint",
    )
    row = df.agg(*stay_counts("stay", "sup")).first()
    assert tuple(row) == (1, 1, 2)


def test_utc_date_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-03-01 23:30:00 UTC' AS ts")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(utc_date("ts").alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(got) == "2024-03-01"


def test_decoding_never_raises_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("junk",), ("1e9",), ("9" * 40,)], "s string")
    assert _values(df.select(int_text(F.col("s")).alias("v")), "v") == [None, None, None]


def test_cast_columns_by_name(spark):
    from claimsight.sources.tables import cast_columns

    df = spark.createDataFrame([("1", " 2", "x"), ("1.5", None, "y")], "a string, b string, c string")
    out = cast_columns(df, {"a": "smallint", "b": "bigint"}).collect()
    assert [tuple(r) for r in out] == [(1, 2, "x"), (None, None, "y")]


def test_describe_codes_exact_match(spark):
    from claimsight.operators.codes import describe_codes

    df = spark.createDataFrame([("AMI",), ("ami",), (None,)], "PrimaryConditionGroup string")
    d = spark.createDataFrame([("AMI", "Acute myocardial infarction")], "PrimaryConditionGroup string, Description string")
    got = sorted((r[0] or "", r[1] or "") for r in describe_codes(df, "PrimaryConditionGroup", d).collect())
    assert got == [("", ""), ("AMI", "Acute myocardial infarction"), ("ami", "")]


def test_share_of_unlabelled_group_is_null(spark, tmp_path):
    from claimsight.plans import reports
    from claimsight.specs import SCHEMAS

    # Made-up outcome rows whose day counts do not parse.
    tables = {
        "days_y2": [(1, "0", "x")], "days_y3": [(2, "0", "?")], "days_y4": [(3, "0", None)],
        "members": [(1, "0-9", "M")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = reports.hospital_days_by_demographics(spark, str(tmp_path)).collect()
    assert {r["YEAR_mm"]: (r["labelled"], r["hospitalised_share"]) for r in got} == {"Y1": (0, None), "Y2": (0, None)}
