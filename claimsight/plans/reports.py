"""Descriptive reports over claims, members, monthly counts and outcomes.

All of them are group-bys whose aggregates combine on the map side, so a hot
key (the catch-all member, a dominant code or provider) is reduced on every
map task before its shuffle. Distinct-member counts use Spark's exact
two-level distinct aggregation, which first groups by (key, member) and so
also spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.text import charlson_score, stay_days, top_coded
from claimsight.operators.codes import describe_codes
from claimsight.operators.matrix import training_rows
from claimsight.operators.ranking import broadcast_if_small, top_k
from claimsight.plans import inputs, sqlparts
from claimsight.specs import (
    CHARLSON_BANDS,
    DRUG_COUNT_CAP,
    LAB_COUNT_CAP,
    LOS_BANDS,
    PAY_DELAY_CAP,
    SERVICE_YEARS,
)

# --------------------------------------------------------------------------
# Code dictionaries


def _code_summary(spark, data_dir, code_col, dictionary):
    claims = inputs.raw(spark, data_dir, "claims")
    summary = claims.groupBy("Year", code_col).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_distinct("MemberID").alias("members"),
    )
    labelled = describe_codes(summary, code_col, inputs.raw(spark, data_dir, dictionary))
    return labelled.select("Year", code_col, "claim_lines", "members", "Description")


def condition_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines and distinct members per year and condition code as
    delivered, with the code's dictionary description."""
    return _code_summary(spark, data_dir, "PrimaryConditionGroup", "condition_codes")


def procedure_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines and distinct members per year and procedure code as
    delivered, with the code's dictionary description."""
    return _code_summary(spark, data_dir, "ProcedureGroup", "procedure_codes")


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition and procedure codes used in claims with no exact dictionary
    entry, with their claim lines and distinct members."""
    claims = inputs.raw(spark, data_dir, "claims")
    parts = []
    for code_type, code_col, dictionary in (
        ("condition", "PrimaryConditionGroup", "condition_codes"),
        ("procedure", "ProcedureGroup", "procedure_codes"),
    ):
        known = inputs.raw(spark, data_dir, dictionary).select(F.col(code_col).alias("code"))
        used = claims.select("MemberID", F.col(code_col).alias("code")).filter(F.col("code").isNotNull())
        unknown = used.join(broadcast_if_small(known), "code", "left_anti")
        parts.append(
            unknown.groupBy("code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("MemberID").alias("members"))
            .select(F.lit(code_type).alias("code_type"), "code", "rows", "members")
        )
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------
# Providers, vendors, physicians


def provider_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and year: lines, distinct members, pay-delay mean and
    maximum, and inpatient lines."""
    claims = inputs.raw(spark, data_dir, "claims").filter(F.col("ProviderID").isNotNull())
    delay = top_coded("PayDelay", PAY_DELAY_CAP)
    return claims.groupBy("ProviderID", "Year").agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_distinct("MemberID").alias("members"),
        F.avg(delay).cast("double").alias("PayDelay_ave"),
        F.max(delay).alias("PayDelay_max"),
        F.count_if(F.col("PlaceSvc") == "Inpatient Hospital").alias("inpatient_lines"),
    )


def vendor_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing vendor and year: lines, distinct members and providers."""
    claims = inputs.raw(spark, data_dir, "claims").filter(F.col("Vendor").isNotNull())
    return claims.groupBy("Vendor", "Year").agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_distinct("MemberID").alias("members"),
        F.count_distinct("ProviderID").alias("providers"),
    )


def pcp_panel_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary-care physician and year: distinct members, lines, and lines
    per member."""
    claims = inputs.raw(spark, data_dir, "claims").filter(F.col("PCP").isNotNull())
    return (
        claims.groupBy("PCP", "Year")
        .agg(F.count_distinct("MemberID").alias("members"), F.count(F.lit(1)).alias("claim_lines"))
        .withColumn("lines_per_member", F.try_divide(F.col("claim_lines"), F.col("members")))
    )


def specialty_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines and distinct members per year, specialty and place."""
    claims = inputs.raw(spark, data_dir, "claims")
    return claims.groupBy("Year", "Specialty", "PlaceSvc").agg(
        F.count(F.lit(1)).alias("claim_lines"), F.count_distinct("MemberID").alias("members")
    )


# --------------------------------------------------------------------------
# Distributions


def _with_year_share(df: DataFrame, year: str, count: str, share: str) -> DataFrame:
    """Share of each row's count in its year. The input is already aggregated
    to a bounded number of values per year, so the year window is small."""
    return df.withColumn(share, F.try_divide(F.col(count), F.sum(count).over(Window.partitionBy(year))))


def pay_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines per year and decoded pay delay (NULL its own group) with
    their share of the year's lines."""
    claims = inputs.raw(spark, data_dir, "claims")
    counts = claims.groupBy("Year", top_coded("PayDelay", PAY_DELAY_CAP).alias("PayDelayI")).agg(
        F.count(F.lit(1)).alias("claim_lines")
    )
    return _with_year_share(counts, "Year", "claim_lines", "share")


def length_of_stay_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines per year and delivered stay band with the decoded days and
    the suppressed lines."""
    claims = inputs.raw(spark, data_dir, "claims")
    return (
        claims.groupBy("Year", "LengthOfStay")
        .agg(
            F.count(F.lit(1)).alias("claim_lines"),
            F.count_if(F.col("SupLOS") == "1").alias("suppressed_lines"),
        )
        .select("Year", "LengthOfStay", "claim_lines", stay_days("LengthOfStay").alias("LengthOfStayI"), "suppressed_lines")
    )


def _member_year_lines(spark, data_dir) -> DataFrame:
    return inputs.raw(spark, data_dir, "claims").groupBy("MemberID", "Year").agg(
        F.count(F.lit(1)).alias("no_Claims")
    )


def claims_per_member_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many member-years have each number of claim lines, per year."""
    return _member_year_lines(spark, data_dir).groupBy("Year", "no_Claims").agg(
        F.count(F.lit(1)).alias("member_years")
    )


def member_demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per delivered age band and sex."""
    return inputs.raw(spark, data_dir, "members").groupBy("AgeAtFirstClaim", "Sex").agg(
        F.count(F.lit(1)).alias("members")
    )


# --------------------------------------------------------------------------
# Rankings


def top_members_by_claims(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` members with most claim lines per year, ties by smaller id."""
    ranked = top_k(
        _member_year_lines(spark, data_dir),
        ["Year"],
        [F.col("no_Claims").desc(), F.col("MemberID").asc()],
        k,
        "claims_rank",
    )
    return ranked.select("Year", "claims_rank", "MemberID", "no_Claims")


def top_providers_by_members(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` providers seeing most distinct members per year; ties by more
    lines, then provider id."""
    claims = inputs.raw(spark, data_dir, "claims").filter(F.col("ProviderID").isNotNull())
    per_provider = claims.groupBy("Year", "ProviderID").agg(
        F.count_distinct("MemberID").alias("members"), F.count(F.lit(1)).alias("claim_lines")
    )
    ranked = top_k(
        per_provider,
        ["Year"],
        [F.col("members").desc(), F.col("claim_lines").desc(), F.col("ProviderID").asc()],
        k,
        "provider_rank",
    )
    return ranked.select("Year", "provider_rank", "ProviderID", "members", "claim_lines")


# --------------------------------------------------------------------------
# Member histories


def _member_year_pivot(spark, data_dir) -> DataFrame:
    """One row per claiming member with line counts per service year."""
    claims = inputs.raw(spark, data_dir, "claims")
    year = F.col("Year")
    aggs = [F.count_if(year == y).alias(f"claims_{y.lower()}") for y in SERVICE_YEARS]
    aggs.append(F.min(F.when(year.isin(*SERVICE_YEARS), year)).alias("first_year"))
    return claims.groupBy("MemberID").agg(*aggs)


def member_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines per service year, active years and first active year."""
    p = _member_year_pivot(spark, data_dir)
    active = sum((F.col(f"claims_{y.lower()}") > 0).cast("int") for y in SERVICE_YEARS)
    return p.select(
        "MemberID",
        *[f"claims_{y.lower()}" for y in SERVICE_YEARS],
        active.cast("int").alias("years_with_claims"),
        "first_year",
    )


def year_over_year_claims_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's claim lines in consecutive years and the change."""
    p = _member_year_pivot(spark, data_dir)
    pairs = []
    for a, b in zip(SERVICE_YEARS, SERVICE_YEARS[1:]):
        ca, cb = F.col(f"claims_{a.lower()}"), F.col(f"claims_{b.lower()}")
        pairs.append(
            p.filter((ca > 0) | (cb > 0)).select(
                "MemberID",
                F.lit(a).alias("from_year"),
                F.lit(b).alias("to_year"),
                ca.alias("claims_from"),
                cb.alias("claims_to"),
                (cb - ca).alias("change"),
            )
        )
    return pairs[0].unionByName(pairs[1])


def condition_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-years holding each pair of different condition codes in a year.

    Lines are first reduced to distinct (member, year, code) rows, so a
    member-year contributes at most one row per distinct code however many
    lines it has; pairs are then formed inside each member-year and counted
    with map-side partial aggregation, so only per-task pair counts are
    shuffled.
    """
    codes = (
        inputs.raw(spark, data_dir, "claims")
        .filter(F.col("PrimaryConditionGroup").isNotNull())
        .select("MemberID", "Year", F.col("PrimaryConditionGroup").alias("code"))
        .distinct()
    )
    a = codes.select("MemberID", "Year", F.col("code").alias("code_a"))
    b = codes.select("MemberID", "Year", F.col("code").alias("code_b"))
    pairs = a.join(b, ["MemberID", "Year"]).filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("Year", "code_a", "code_b").agg(F.count(F.lit(1)).alias("member_years"))


def drug_lab_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prescription and lab rows side by side per member, year and
    month band, months with only one of them included."""
    keys = ["MemberID", "Year", "DSFS"]
    drugs = inputs.staged_drug_counts(spark, data_dir, staged=False).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("drug_rows"), F.max("DrugCountI").alias("drug_max")
    )
    labs = inputs.staged_lab_counts(spark, data_dir, staged=False).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lab_rows"), F.max("LabCountI").alias("lab_max")
    )
    both = drugs.join(labs, keys, "full_outer")
    return both.select(
        *keys,
        F.coalesce("drug_rows", F.lit(0)).alias("drug_rows"),
        F.coalesce("lab_rows", F.lit(0)).alias("lab_rows"),
        "drug_max",
        "lab_max",
    )


# --------------------------------------------------------------------------
# Outcomes


def _labelled(spark, data_dir) -> DataFrame:
    return training_rows(inputs.spine(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per feature year and hospital days, with their share."""
    counts = _labelled(spark, data_dir).groupBy("YEAR_mm", "DaysInHospital").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _with_year_share(counts, "YEAR_mm", "rows", "share")


def claims_truncated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped-claims share and mean next-year days with and without capping."""
    ct, days = F.col("ClaimsTruncated"), F.col("DaysInHospital")
    return _labelled(spark, data_dir).groupBy("YEAR_mm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ct == 1).alias("truncated_rows"),
        F.avg(F.when(ct == 1, days)).cast("double").alias("days_mean_truncated"),
        F.avg(F.when(ct == 0, days)).cast("double").alias("days_mean_other"),
    )


def hospital_days_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year days per feature year, delivered age band and sex."""
    members = inputs.raw(spark, data_dir, "members").select(
        F.col("MemberID").alias("MemberID_mm"), "AgeAtFirstClaim", "Sex"
    )
    days = F.col("DaysInHospital")
    return (
        _labelled(spark, data_dir)
        .join(members, ["MemberID_mm"], "left")
        .groupBy("YEAR_mm", "AgeAtFirstClaim", "Sex")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(days).alias("labelled"),
            F.avg(days).cast("double").alias("days_mean"),
            F.try_divide(F.count_if(days > 0), F.count(days)).alias("hospitalised_share"),
        )
    )


def hospital_days_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-year days of labelled member-years per condition code they
    had claims for (each code counted once per member-year)."""
    codes = (
        inputs.raw(spark, data_dir, "claims")
        .select(F.col("MemberID").alias("MemberID_mm"), F.col("Year").alias("YEAR_mm"), "PrimaryConditionGroup")
        .distinct()
    )
    days = F.col("DaysInHospital")
    return (
        _labelled(spark, data_dir)
        .join(codes, ["MemberID_mm", "YEAR_mm"])
        .groupBy("YEAR_mm", "PrimaryConditionGroup")
        .agg(F.count(F.lit(1)).alias("member_years"), F.avg(days).cast("double").alias("days_mean"))
    )


def comorbidity_next_year_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-year days per feature year and highest comorbidity score."""
    top_score = (
        inputs.raw(spark, data_dir, "claims")
        .groupBy(F.col("MemberID").alias("MemberID_mm"), F.col("Year").alias("YEAR_mm"))
        .agg(F.max(charlson_score("CharlsonIndex")).alias("CharlsonIndexI_max"))
    )
    days = F.col("DaysInHospital")
    return (
        _labelled(spark, data_dir)
        .join(top_score, ["MemberID_mm", "YEAR_mm"], "left")
        .groupBy("YEAR_mm", "CharlsonIndexI_max")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(days).cast("double").alias("days_mean"))
    )


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.

_PAY_DELAY = sqlparts.top_coded("PayDelay", PAY_DELAY_CAP)
_SPINE = sqlparts.spine_cte()


def _code_summary_sql(code_col: str, dictionary: str) -> str:
    return f"""SELECT c.Year, c.{code_col}, count(*) AS claim_lines, count(DISTINCT c.MemberID) AS members,
       any_value(d.Description) AS Description
FROM claims c LEFT JOIN {dictionary} d ON c.{code_col} = d.{code_col}
GROUP BY c.Year, c.{code_col}"""


CONDITION_CLAIM_SUMMARY_SQL = _code_summary_sql("PrimaryConditionGroup", "condition_codes")
PROCEDURE_CLAIM_SUMMARY_SQL = _code_summary_sql("ProcedureGroup", "procedure_codes")

UNKNOWN_CODE_REPORT_SQL = """
SELECT 'condition' AS code_type, PrimaryConditionGroup AS code, count(*) AS "rows", count(DISTINCT MemberID) AS members
FROM claims WHERE PrimaryConditionGroup IS NOT NULL
  AND PrimaryConditionGroup NOT IN (SELECT PrimaryConditionGroup FROM condition_codes)
GROUP BY PrimaryConditionGroup
UNION ALL
SELECT 'procedure', ProcedureGroup, count(*), count(DISTINCT MemberID)
FROM claims WHERE ProcedureGroup IS NOT NULL
  AND ProcedureGroup NOT IN (SELECT ProcedureGroup FROM procedure_codes)
GROUP BY ProcedureGroup"""

PROVIDER_YEAR_SUMMARY_SQL = f"""SELECT ProviderID, Year, count(*) AS claim_lines, count(DISTINCT MemberID) AS members,
       CAST(avg({_PAY_DELAY}) AS DOUBLE) AS PayDelay_ave, max({_PAY_DELAY}) AS PayDelay_max,
       count(*) FILTER (WHERE PlaceSvc = 'Inpatient Hospital') AS inpatient_lines
FROM claims WHERE ProviderID IS NOT NULL GROUP BY ProviderID, Year"""

VENDOR_YEAR_SUMMARY_SQL = """SELECT Vendor, Year, count(*) AS claim_lines, count(DISTINCT MemberID) AS members,
       count(DISTINCT ProviderID) AS providers
FROM claims WHERE Vendor IS NOT NULL GROUP BY Vendor, Year"""

PCP_PANEL_SIZES_SQL = """SELECT PCP, Year, count(DISTINCT MemberID) AS members, count(*) AS claim_lines,
       count(*) / count(DISTINCT MemberID) AS lines_per_member
FROM claims WHERE PCP IS NOT NULL GROUP BY PCP, Year"""

SPECIALTY_PLACE_COUNTS_SQL = """SELECT Year, Specialty, PlaceSvc, count(*) AS claim_lines, count(DISTINCT MemberID) AS members
FROM claims GROUP BY Year, Specialty, PlaceSvc"""

PAY_DELAY_DISTRIBUTION_SQL = f"""WITH t AS (SELECT Year, {_PAY_DELAY} AS PayDelayI FROM claims)
SELECT Year, PayDelayI, count(*) AS claim_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY Year) AS share
FROM t GROUP BY Year, PayDelayI"""

LENGTH_OF_STAY_BAND_COUNTS_SQL = f"""SELECT Year, LengthOfStay, count(*) AS claim_lines,
       {sqlparts.bands('LengthOfStay', LOS_BANDS)} AS LengthOfStayI,
       count(*) FILTER (WHERE SupLOS = '1') AS suppressed_lines
FROM claims GROUP BY Year, LengthOfStay"""

CLAIMS_PER_MEMBER_YEAR_HISTOGRAM_SQL = """WITH t AS (SELECT MemberID, Year, count(*) AS no_Claims FROM claims GROUP BY MemberID, Year)
SELECT Year, no_Claims, count(*) AS member_years FROM t GROUP BY Year, no_Claims"""

MEMBER_DEMOGRAPHIC_COUNTS_SQL = """SELECT AgeAtFirstClaim, Sex, count(*) AS members FROM members GROUP BY AgeAtFirstClaim, Sex"""

TOP_MEMBERS_BY_CLAIMS_SQL = """WITH t AS (SELECT MemberID, Year, count(*) AS no_Claims FROM claims GROUP BY MemberID, Year),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Year ORDER BY no_Claims DESC, MemberID) AS INTEGER) AS claims_rank FROM t)
SELECT Year, claims_rank, MemberID, no_Claims FROM r WHERE claims_rank <= 100"""

TOP_PROVIDERS_BY_MEMBERS_SQL = """WITH t AS (
  SELECT Year, ProviderID, count(DISTINCT MemberID) AS members, count(*) AS claim_lines
  FROM claims WHERE ProviderID IS NOT NULL GROUP BY Year, ProviderID),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Year ORDER BY members DESC, claim_lines DESC, ProviderID) AS INTEGER) AS provider_rank FROM t)
SELECT Year, provider_rank, ProviderID, members, claim_lines FROM r WHERE provider_rank <= 50"""

CONDITION_PAIR_COOCCURRENCE_SQL = """WITH c AS (
  SELECT DISTINCT MemberID, Year, PrimaryConditionGroup AS code FROM claims WHERE PrimaryConditionGroup IS NOT NULL)
SELECT a.Year, a.code AS code_a, b.code AS code_b, count(*) AS member_years
FROM c a JOIN c b ON a.MemberID = b.MemberID AND a.Year = b.Year AND a.code < b.code
GROUP BY a.Year, a.code, b.code"""

MEMBER_CLAIM_HISTORY_SQL = """WITH t AS (
  SELECT MemberID, count(*) FILTER (WHERE Year = 'Y1') AS claims_y1, count(*) FILTER (WHERE Year = 'Y2') AS claims_y2,
         count(*) FILTER (WHERE Year = 'Y3') AS claims_y3,
         min(Year) FILTER (WHERE Year IN ('Y1', 'Y2', 'Y3')) AS first_year
  FROM claims GROUP BY MemberID)
SELECT MemberID, claims_y1, claims_y2, claims_y3,
       CAST((claims_y1 > 0)::INTEGER + (claims_y2 > 0)::INTEGER + (claims_y3 > 0)::INTEGER AS INTEGER) AS years_with_claims,
       first_year
FROM t"""

YEAR_OVER_YEAR_CLAIMS_CHANGE_SQL = """WITH t AS (
  SELECT MemberID, count(*) FILTER (WHERE Year = 'Y1') AS y1, count(*) FILTER (WHERE Year = 'Y2') AS y2,
         count(*) FILTER (WHERE Year = 'Y3') AS y3
  FROM claims GROUP BY MemberID)
SELECT MemberID, 'Y1' AS from_year, 'Y2' AS to_year, y1 AS claims_from, y2 AS claims_to, y2 - y1 AS change
FROM t WHERE y1 > 0 OR y2 > 0
UNION ALL
SELECT MemberID, 'Y2', 'Y3', y2, y3, y3 - y2 FROM t WHERE y2 > 0 OR y3 > 0"""

DRUG_LAB_MONTH_OVERLAP_SQL = f"""WITH d AS (
  SELECT MemberID, Year, DSFS, count(*) AS drug_rows, max({sqlparts.top_coded('DrugCount', DRUG_COUNT_CAP)}) AS drug_max
  FROM drug_count GROUP BY MemberID, Year, DSFS),
l AS (
  SELECT MemberID, Year, DSFS, count(*) AS lab_rows, max({sqlparts.top_coded('LabCount', LAB_COUNT_CAP)}) AS lab_max
  FROM lab_count GROUP BY MemberID, Year, DSFS)
SELECT coalesce(d.MemberID, l.MemberID) AS MemberID, coalesce(d.Year, l.Year) AS Year, coalesce(d.DSFS, l.DSFS) AS DSFS,
       coalesce(d.drug_rows, 0) AS drug_rows, coalesce(l.lab_rows, 0) AS lab_rows, d.drug_max, l.lab_max
FROM d FULL OUTER JOIN l ON d.MemberID = l.MemberID AND d.Year = l.Year AND d.DSFS = l.DSFS"""

LABEL_DISTRIBUTION_SQL = f"""WITH {_SPINE}
SELECT YEAR_mm, DaysInHospital, count(*) AS "rows", count(*) / sum(count(*)) OVER (PARTITION BY YEAR_mm) AS share
FROM spine WHERE trainset = 1 GROUP BY YEAR_mm, DaysInHospital"""

CLAIMS_TRUNCATED_RATES_SQL = f"""WITH {_SPINE}
SELECT YEAR_mm, count(*) AS "rows", count(*) FILTER (WHERE ClaimsTruncated = 1) AS truncated_rows,
       CAST(avg(DaysInHospital) FILTER (WHERE ClaimsTruncated = 1) AS DOUBLE) AS days_mean_truncated,
       CAST(avg(DaysInHospital) FILTER (WHERE ClaimsTruncated = 0) AS DOUBLE) AS days_mean_other
FROM spine WHERE trainset = 1 GROUP BY YEAR_mm"""

HOSPITAL_DAYS_BY_DEMOGRAPHICS_SQL = f"""WITH {_SPINE}
SELECT s.YEAR_mm, m.AgeAtFirstClaim, m.Sex, count(*) AS "rows", count(s.DaysInHospital) AS labelled,
       CAST(avg(s.DaysInHospital) AS DOUBLE) AS days_mean,
       count(*) FILTER (WHERE s.DaysInHospital > 0) / count(s.DaysInHospital) AS hospitalised_share
FROM spine s LEFT JOIN members m ON s.MemberID_mm = m.MemberID
WHERE s.trainset = 1 GROUP BY s.YEAR_mm, m.AgeAtFirstClaim, m.Sex"""

HOSPITAL_DAYS_BY_CONDITION_SQL = f"""WITH {_SPINE},
c AS (SELECT DISTINCT MemberID, Year, PrimaryConditionGroup FROM claims)
SELECT s.YEAR_mm, c.PrimaryConditionGroup, count(*) AS member_years, CAST(avg(s.DaysInHospital) AS DOUBLE) AS days_mean
FROM spine s JOIN c ON s.MemberID_mm = c.MemberID AND s.YEAR_mm = c.Year
WHERE s.trainset = 1 GROUP BY s.YEAR_mm, c.PrimaryConditionGroup"""

COMORBIDITY_NEXT_YEAR_DAYS_SQL = f"""WITH {_SPINE},
c AS (SELECT MemberID, Year, max({sqlparts.bands('CharlsonIndex', CHARLSON_BANDS)}) AS CharlsonIndexI_max
      FROM claims GROUP BY MemberID, Year)
SELECT s.YEAR_mm, c.CharlsonIndexI_max, count(*) AS "rows", CAST(avg(s.DaysInHospital) AS DOUBLE) AS days_mean
FROM spine s LEFT JOIN c ON s.MemberID_mm = c.MemberID AND s.YEAR_mm = c.Year
WHERE s.trainset = 1 GROUP BY s.YEAR_mm, c.CharlsonIndexI_max"""
