"""Invariants that hold whatever the data: row counts, slot sums, the split,
ordering, repartitioning and export round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from claimsight.operators.claims import decode_claims, member_year_features
from claimsight.operators.ranking import global_rank
from claimsight.plans import features, inputs, reports
from claimsight.sources.storage import export_csv, work_path
from claimsight.specs import (
    CONDITION_FEATURES,
    DEMOGRAPHIC_FEATURES,
    PLACE_FEATURES,
)

from comparing import assert_same_rows, data_dir

ODD = data_dir("odd")


def test_matrix_rows_equal_spine_rows(spark):
    assert features.matrix_wide(spark, ODD).count() == inputs.spine(spark, ODD).count()


def test_one_hot_sums_to_one_for_known_members(spark):
    demo = inputs.demographics(spark, ODD)
    age = sum(F.col(c) for c in DEMOGRAPHIC_FEATURES[:10])
    sex = sum(F.col(c) for c in DEMOGRAPHIC_FEATURES[10:])
    assert demo.filter((age > 1) | (sex > 1)).count() == 0


def test_place_slots_sum_to_claims_for_standard_values(spark):
    wide = features.claim_features_wide(spark, ODD)
    slots = sum(F.col(c) for c in PLACE_FEATURES)
    standard = inputs.typed_claims(spark, ODD).groupBy("MemberID", "Year").agg(
        F.count_if(~F.col("PlaceSvc").isin("Office", "Independent Lab", "Urgent Care",
                                           "Outpatient Hospital", "Inpatient Hospital",
                                           "Ambulance", "Other", "Home") & F.col("PlaceSvc").isNotNull()).alias("odd")
    )
    bad = wide.join(standard, ["MemberID", "Year"]).filter(
        (F.col("odd") == 0) & (slots != F.col("no_Claims"))
    )
    assert bad.count() == 0
    cond = sum(F.col(c) for c in CONDITION_FEATURES)
    assert wide.filter(cond > F.col("no_Claims")).count() == 0


def test_features_do_not_depend_on_partitioning(spark):
    claims = decode_claims(inputs.typed_claims(spark, ODD))
    a = member_year_features(claims)
    b = member_year_features(claims.repartition(3, "PCP"))
    assert_same_rows(a.collect(), b.collect())


def test_editing_one_year_leaves_other_years(spark):
    claims = decode_claims(inputs.typed_claims(spark, ODD))
    edited = claims.withColumn(
        "PayDelay", F.when(F.col("Year") == "Y3", F.lit("0")).otherwise(F.col("PayDelay"))
    )
    keep = F.col("Year") != "Y3"
    a = member_year_features(claims).filter(keep)
    b = member_year_features(decode_claims(edited.drop("PayDelayI", "dsfsI", "CharlsonIndexI", "LengthOfStayI"))).filter(keep)
    assert_same_rows(a.collect(), b.collect())


def test_training_rows_in_order(spark):
    rows = features.training_rows_in_order(spark, ODD).select("YEAR_mm", "MemberID_mm").collect()
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys)


def test_csv_and_parquet_exports_agree(spark, tmp_path):
    wide = features.persisted_matrix(spark, ODD).filter("trainset = 1")
    back = export_csv(wide, str(tmp_path / "csv"))
    assert len(back.columns) == 143
    assert_same_rows(back.collect(), wide.collect())


def test_export_overwrites(spark, tmp_path):
    df = spark.range(5)
    export_csv(df, str(tmp_path / "x"))
    assert export_csv(df.limit(2), str(tmp_path / "x")).count() == 2


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], "r", work_path(spark, "test", "rank")).collect()
    ranks = sorted(r["r"] for r in ranked)
    assert ranks == list(range(1, 1001))
    by_rank = sorted(ranked, key=lambda r: r["r"])
    assert [r["v"] for r in by_rank] == sorted((r["v"] for r in ranked), reverse=True)


@pytest.mark.parametrize("k", [1, 5])
def test_top_members_match_brute_force(spark, k):
    top = reports.top_members_by_claims(spark, ODD, k=k).collect()
    counts = inputs.raw(spark, ODD, "claims").groupBy("Year", "MemberID").count().collect()
    expect = []
    for year in {r["Year"] for r in counts}:
        ranked = sorted((r for r in counts if r["Year"] == year), key=lambda r: (-r["count"], r["MemberID"]))
        expect += [(year, i + 1, r["MemberID"], r["count"]) for i, r in enumerate(ranked[:k])]
    assert sorted(tuple(r) for r in top) == sorted(expect)
