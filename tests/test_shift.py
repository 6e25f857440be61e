"""Shift between two distributions: exact counts, and differences within the
error that the sketches are allowed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimsight.plans import shift
from claimsight.specs import MODEL_FEATURES

from comparing import data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shift_is_close_to_the_exact_one(spark, scale):
    found = {r[0]: r for r in shift.feature_distribution_shift(spark, data_dir(scale)).collect()}
    exact = duck_for(data_dir(scale)).sql(shift.FEATURE_DISTRIBUTION_SHIFT_SQL).fetchall()
    assert set(found) == set(MODEL_FEATURES) == {r[0] for r in exact}
    for name, ones, zeros, distance in exact:
        assert tuple(found[name])[1:3] == (ones, zeros)
        if distance is None:
            assert found[name]["shift"] is None
        else:
            assert found[name]["shift"] == pytest.approx(distance, abs=0.01)


def test_changed_spread_shows_although_means_agree(spark):
    rows = spark.range(40_000).select(
        (F.col("id") % 2).cast("int").alias("side"),
        ((F.col("id") % 1000 - 499.5) * F.when(F.col("id") % 2 == 1, 3).otherwise(1)).alias("spread"),
        (F.col("id") % 1000).alias("alike"),
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("one_sided"),
        (F.col("id") % 2 * 10).alias("apart"),
    )
    names = ["spread", "alike", "one_sided", "apart"]
    found = {r["column_name"]: r["shift"] for r in shift.distribution_shift(rows, names, "side").collect()}
    assert found["spread"] == pytest.approx(1 / 3, abs=0.01)
    assert found["alike"] == pytest.approx(0, abs=0.01)
    assert found["one_sided"] is None
    assert found["apart"] == 1.0
