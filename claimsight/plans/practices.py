"""How practices grow and shrink, whom physicians' members see, and who bills
more of a procedure than others do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.plans import inputs
from claimsight.specs import SERVICE_YEARS


def provider_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and two consecutive service years, in at least one of which
    it has claims: lines and distinct members in both, and their change.

    Lines are reduced to provider-years first; the years of a provider then
    stand side by side in one row, from which both pairs are read.
    """
    claims = inputs.raw(spark, data_dir, "claims").where(F.col("ProviderID").isNotNull())
    yearly = claims.groupBy("ProviderID", "Year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("MemberID").alias("members")
    )

    def of(year: str, c: str):
        return F.sum(F.when(F.col("Year") == year, F.col(c)).otherwise(0)).alias(f"{c}_{year}")

    side_by_side = yearly.groupBy("ProviderID").agg(*[of(y, c) for y in SERVICE_YEARS for c in ("lines", "members")])
    pairs = [
        F.struct(
            F.lit(a).alias("from_year"),
            F.lit(b).alias("to_year"),
            *[
                column
                for c in ("lines", "members")
                for column in (
                    F.col(f"{c}_{a}").alias(f"{c}_from"),
                    F.col(f"{c}_{b}").alias(f"{c}_to"),
                    (F.col(f"{c}_{b}") - F.col(f"{c}_{a}")).alias(f"{c}_change"),
                )
            ],
        )
        for a, b in zip(SERVICE_YEARS, SERVICE_YEARS[1:])
    ]
    return side_by_side.select("ProviderID", F.inline(F.array(*pairs))).where("lines_from > 0 or lines_to > 0")


def pcp_provider_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service year, primary-care physician and provider that share claim
    lines: the lines, their distinct members, and these members' share of all
    that the physician has that year."""
    claims = inputs.raw(spark, data_dir, "claims").where(F.col("PCP").isNotNull())
    panels = claims.groupBy("Year", "PCP").agg(F.count_distinct("MemberID").alias("panel"))
    seen = (
        claims.where(F.col("ProviderID").isNotNull())
        .groupBy("Year", "PCP", "ProviderID")
        .agg(F.count(F.lit(1)).alias("claim_lines"), F.count_distinct("MemberID").alias("members"))
    )
    return seen.join(panels, ["Year", "PCP"]).select(
        "Year", "PCP", "ProviderID", "claim_lines", "members", (F.col("members") / F.col("panel")).alias("panel_share")
    )


def provider_procedure_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service year, provider and procedure that it billed: its lines, the
    lines to be expected if it billed as all providers do in the same
    specialties and places of service, and their ratio.

    Lines are counted once per provider, specialty, place and procedure; the
    usual shares and each provider's mix of places are sums of these counts.
    NULL is a value like any other in specialty, place and procedure.
    """
    place = ["Specialty", "PlaceSvc"]
    lines = F.sum("lines")
    counted = (
        inputs.raw(spark, data_dir, "claims")
        .where(F.col("ProviderID").isNotNull())
        .groupBy("Year", "ProviderID", *place, "ProcedureGroup")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    billed = counted.groupBy("Year", "ProviderID", "ProcedureGroup").agg(lines.alias("claim_lines"))
    mix = counted.groupBy("Year", "ProviderID", *place).agg(lines.alias("there"))
    # These rows no longer name a provider, so a window holds one per procedure.
    everyone = F.sum("lines").over(Window.partitionBy("Year", *place))
    usual = counted.groupBy("Year", *place, "ProcedureGroup").agg(lines.alias("lines"))
    shares = usual.withColumn("share", F.col("lines") / everyone)
    same = "p.Year = s.Year and p.ProcedureGroup <=> s.ProcedureGroup and p.Specialty <=> s.Specialty and p.PlaceSvc <=> s.PlaceSvc"
    return (
        billed.join(mix, ["Year", "ProviderID"])
        .alias("p")
        .join(shares.alias("s"), F.expr(same))
        .groupBy("p.Year", "ProviderID", "p.ProcedureGroup", "claim_lines")
        .agg(F.sum(F.col("there") * F.col("share")).alias("expected_lines"))
        .withColumn("ratio", F.col("claim_lines") / F.col("expected_lines"))
    )


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.

PROVIDER_YEAR_TREND_SQL = """WITH steps AS (SELECT * FROM (VALUES ('Y1', 'Y2'), ('Y2', 'Y3')) t(from_year, to_year)),
y AS (SELECT ProviderID, Year, count(*) AS n, count(DISTINCT MemberID) AS m FROM claims WHERE ProviderID IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT ProviderID FROM y)
SELECT p.ProviderID, from_year, to_year, coalesce(a.n, 0) AS lines_from, coalesce(b.n, 0) AS lines_to,
       coalesce(b.n, 0) - coalesce(a.n, 0) AS lines_change, coalesce(a.m, 0) AS members_from,
       coalesce(b.m, 0) AS members_to, coalesce(b.m, 0) - coalesce(a.m, 0) AS members_change
FROM p CROSS JOIN steps LEFT JOIN y a ON a.ProviderID = p.ProviderID AND a.Year = from_year
LEFT JOIN y b ON b.ProviderID = p.ProviderID AND b.Year = to_year WHERE a.n > 0 OR b.n > 0"""

PCP_PROVIDER_REFERRALS_SQL = """WITH panels AS (
  SELECT Year, PCP, count(DISTINCT MemberID) AS panel FROM claims WHERE PCP IS NOT NULL GROUP BY ALL)
SELECT Year, PCP, ProviderID, count(*) AS claim_lines, count(DISTINCT MemberID) AS members,
       count(DISTINCT MemberID) / any_value(panel) AS panel_share
FROM claims JOIN panels USING (Year, PCP) WHERE ProviderID IS NOT NULL GROUP BY Year, PCP, ProviderID"""

PROVIDER_PROCEDURE_EXCESS_SQL = """WITH c AS (SELECT * FROM claims WHERE ProviderID IS NOT NULL),
shares AS (
  SELECT Year, Specialty, PlaceSvc, ProcedureGroup, count(*) / sum(count(*)) OVER (PARTITION BY Year, Specialty, PlaceSvc) AS share
  FROM c GROUP BY Year, Specialty, PlaceSvc, ProcedureGroup),
expected AS (
  SELECT c.Year, ProviderID, s.ProcedureGroup, sum(share) AS expected_lines
  FROM c JOIN shares s ON c.Year = s.Year AND c.Specialty IS NOT DISTINCT FROM s.Specialty
    AND c.PlaceSvc IS NOT DISTINCT FROM s.PlaceSvc GROUP BY ALL),
billed AS (SELECT Year, ProviderID, ProcedureGroup, count(*) AS claim_lines FROM c GROUP BY ALL)
SELECT b.Year, b.ProviderID, b.ProcedureGroup, claim_lines, expected_lines, claim_lines / expected_lines AS ratio
FROM billed b JOIN expected e ON b.Year = e.Year AND b.ProviderID = e.ProviderID
  AND b.ProcedureGroup IS NOT DISTINCT FROM e.ProcedureGroup"""
