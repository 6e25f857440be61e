"""Approximate aggregates for cheap monitoring at scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across tasks, so neither ever holds a whole group's values,
and the catch-all member's huge group costs the same fixed sketch as any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.text import top_coded
from claimsight.operators.ranking import broadcast_if_small
from claimsight.plans import inputs
from claimsight.specs import PAY_DELAY_CAP, SPECIALTY_SLOTS

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# 2^13 registers: a relative standard deviation of about 0.01 as well.
SKETCH_BITS = 13
# Quantile sketch accuracy: rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_providers_member_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct providers and vendors per member and year."""
    claims = inputs.raw(spark, data_dir, "claims")
    # These sketches stay small for small groups, which most member-years are.
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))).cast("double")
    return claims.groupBy("MemberID", "Year").agg(
        estimate("ProviderID").alias("approx_providers"), estimate("Vendor").alias("approx_vendors")
    )


def approx_pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of the
    decoded pay delay per year."""
    delay = top_coded("PayDelay", PAY_DELAY_CAP)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        inputs.raw(spark, data_dir, "claims")
        .groupBy("Year")
        .agg(F.count(delay).alias("n"), q.alias("q"))
        .select(
            "Year",
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def approx_members_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members per year and standard specialty."""
    standard = [s for s in SPECIALTY_SLOTS if s is not None]
    claims = inputs.raw(spark, data_dir, "claims").filter(F.col("Specialty").isin(*standard))
    return claims.groupBy("Year", "Specialty").agg(
        F.approx_count_distinct("MemberID", DISTINCT_RSD).cast("double").alias("approx_members")
    )


def approx_heavy_provider_lines(
    spark: SparkSession, data_dir: str, share: float = 0.005, slack: float = 0.0005
) -> DataFrame:
    """Providers billing at least ``share`` of a year's lines (non-NULL
    provider lines), with their line counts.

    Per-provider counts are exact group-by counts combined on the map side; a
    provider is reported when its count reaches ``share - slack`` of the
    year's total, so every provider at ``share`` is reported and none far
    below it. The per-year totals have one row per year and are broadcast
    after a row-count check, so the providers are never shuffled by year.
    """
    claims = inputs.raw(spark, data_dir, "claims").filter(F.col("ProviderID").isNotNull())
    per_provider = claims.groupBy("Year", "ProviderID").agg(F.count(F.lit(1)).alias("lines"))
    totals = claims.groupBy("Year").agg(F.count(F.lit(1)).alias("total"))
    return (
        per_provider.join(broadcast_if_small(totals), "Year")
        .filter(F.col("lines") >= F.lit(share - slack) * F.col("total"))
        .select("Year", "ProviderID", F.col("lines").cast("double").alias("est_lines"))
    )
