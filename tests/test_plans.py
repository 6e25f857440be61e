"""Physical plans: no Python in the hot path, no cartesian products, filters
and column pruning reaching the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsight.operators.claims import (
    decode_claims,
    incremental_member_year_features,
    member_year_features,
    type_claims,
)
from claimsight.plans import features, inputs, quality, reports
from claimsight.specs import CLAIMS_SCHEMA

from comparing import data_dir

SMALL = data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_plan_has_no_python_or_cartesian(spark):
    plan = _plan(features.matrix_wide(spark, SMALL))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filter_and_projection_reach_the_scan(spark):
    df = inputs.raw(spark, SMALL, "claims").filter(F.col("Year") == "Y2").select("MemberID")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(Year), EqualTo(Year,Y2)]" in plan
    assert "ReadSchema: struct<MemberID:bigint,Year:string>" in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(reports.top_members_by_claims(spark, SMALL))
    assert "WindowGroupLimit" in plan


def test_member_year_features_do_not_expand_rows(spark):
    claims = decode_claims(inputs.typed_claims(spark, SMALL))
    plan = _plan(member_year_features(claims))
    assert "Expand" not in plan


def test_stream_features_keep_state_in_the_state_store(spark):
    stream = spark.readStream.schema(CLAIMS_SCHEMA).option("pathGlobFilter", "claims.parquet").parquet(SMALL)
    df = incremental_member_year_features(decode_claims(type_claims(stream)))
    text = df._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in text and "Aggregate" in text
    # The lines, three identifiers, and unusual values of all categories.
    assert text.count("StreamingRelation") == 5


def test_counting_matrix_rows_reads_no_claims(spark):
    plan = _plan(features.matrix_row_counts(spark, SMALL))
    assert "days_y2" in plan and "claims" not in plan


def test_claims_are_scanned_once_per_identifier(spark):
    claims = decode_claims(inputs.typed_claims(spark, SMALL))
    assert _plan(member_year_features(claims)).count("FileScan") == 5


def test_unique_claim_lines_are_not_held_for_comparison(spark):
    plan = _plan(quality.duplicate_claim_lines(spark, SMALL))
    assert "LeftSemi" in plan and "keys=[_digest" in plan
