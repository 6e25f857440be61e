"""Jobs for care managers: one record per member, how conditions progress, and
where prescriptions were interrupted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.text import dsfs_months
from claimsight.operators.codes import describe_codes
from claimsight.operators.counts import drug_features, lab_features
from claimsight.plans import inputs, sqlparts
from claimsight.specs import DRUG_COUNT_CAP, DSFS_BANDS, LAB_COUNT_CAP, SERVICE_YEARS

KEYS = ["MemberID", "Year"]
INPATIENT = "Inpatient Hospital"

CONDITIONS = "array<struct<code: string, description: string, claim_lines: bigint>>"
# What the sources know of a member-year. Each source fills its own columns.
YEAR_PARTS = {
    "claim_lines": "bigint",
    "conditions": CONDITIONS,
    "drugCount_max": "int",
    "labCount_max": "int",
    "DaysInHospital": "smallint",
}
YEARS = f"array<struct<Year: string, {', '.join(f'{name}: {type_}' for name, type_ in YEAR_PARTS.items())}>>"


def _part(df: DataFrame) -> DataFrame:
    """Rows of one source with every column that a member-year can have."""
    missing = {c: F.lit(None).cast(t) for c, t in YEAR_PARTS.items() if c not in df.columns}
    return df.withColumns(missing).select(*KEYS, *[F.col(c).cast(t).alias(c) for c, t in YEAR_PARTS.items()])


def yearly_conditions(claims: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Claim lines per member-year, and among them those of each condition with
    its description, in code order.

    Lines are counted per member, year and code first. A member with very many
    lines is down to one row per code before its list is put together.
    """
    coded = claims.groupBy(*KEYS, "PrimaryConditionGroup").agg(F.count(F.lit(1)).alias("claim_lines"))
    code = F.col("PrimaryConditionGroup")
    entry = F.when(code.isNotNull(), F.struct(code.alias("code"), F.col("Description").alias("description"), "claim_lines"))
    return (
        describe_codes(coded, "PrimaryConditionGroup", dictionary)
        .groupBy(*KEYS)
        .agg(F.sum("claim_lines").alias("claim_lines"), F.array_sort(F.collect_list(entry)).alias("conditions"))
    )


def member_care_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member known to any table: MemberID, AgeAtFirstClaim, Sex,
    and ``years``, one entry per service year with claim lines, conditions,
    highest monthly prescription and lab counts, and next-year hospital days.

    All sources are reduced to member-years before they meet, so they are
    stacked and grouped rather than joined. Repeated outcomes are copies.
    """
    spine = inputs.spine(spark, data_dir).select(
        F.col("MemberID_mm").alias("MemberID"), F.col("YEAR_mm").alias("Year"), "DaysInHospital"
    )
    sources = [
        yearly_conditions(inputs.raw(spark, data_dir, "claims"), inputs.raw(spark, data_dir, "condition_codes")),
        drug_features(inputs.staged_drug_counts(spark, data_dir, staged=False)),
        lab_features(inputs.staged_lab_counts(spark, data_dir, staged=False)),
        spine,
    ]
    rows = reduce(DataFrame.unionByName, [_part(df) for df in sources])
    # One source at most has a value; an outcome's copies all have the same.
    known = {c: F.max(c) for c in YEAR_PARTS}
    known["claim_lines"] = F.coalesce(known["claim_lines"], F.lit(0))
    known["conditions"] = F.coalesce(known["conditions"], F.array().cast(CONDITIONS))
    years = rows.groupBy(*KEYS).agg(*[c.alias(name) for name, c in known.items()])
    by_member = years.groupBy("MemberID").agg(
        F.array_sort(F.collect_list(F.struct("Year", *YEAR_PARTS))).alias("years")
    )
    members = inputs.raw(spark, data_dir, "members")
    return members.join(by_member, "MemberID", "full").select(
        "MemberID", "AgeAtFirstClaim", "Sex", F.coalesce("years", F.array().cast(YEARS)).alias("years")
    )


def condition_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of consecutive service years and pair of conditions: members
    with the first in the first year, those of them with the second in the next
    year, their share, the share among all members seen in both years, and the
    lift, which is the first share over the second.

    A member's lines are reduced to its set of codes per year, so repeated
    lines change nothing and a member with very many lines is one row. Each
    set also gets a NULL that stands for "any": pairs with it count the
    members with one of the codes, and the pair of two counts them all, so all
    numbers come from one pass that adds up on the map side.
    """
    claims = inputs.raw(spark, data_dir, "claims")

    def codes(year: str):
        return F.collect_set(F.when(F.col("Year") == year, F.col("PrimaryConditionGroup"))).alias(year)

    members = claims.groupBy("MemberID").agg(
        *[codes(y) for y in SERVICE_YEARS], F.collect_set("Year").alias("seen")
    )
    pairs = [
        F.when(
            F.array_contains("seen", a) & F.array_contains("seen", b),
            F.struct(F.lit(a).alias("from_year"), F.col(a).alias("before"), F.col(b).alias("after")),
        )
        for a, b in zip(SERVICE_YEARS, SERVICE_YEARS[1:])
    ]
    any_code = F.lit(None).cast("string")
    counted = (
        members.select(F.inline(F.array_compact(F.array(*pairs))))
        .select("from_year", F.explode(F.array_append("before", any_code)).alias("code_from"), "after")
        .select("from_year", "code_from", F.explode(F.array_append("after", any_code)).alias("code_to"))
        .groupBy("from_year", "code_from", "code_to")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # From here on there is one row per pair of codes.
    before = counted.where("code_from is not null and code_to is null").select("from_year", "code_from", F.col("n").alias("members_from"))
    after = counted.where("code_from is null and code_to is not null").select("from_year", "code_to", F.col("n").alias("members_to"))
    everyone = counted.where("code_from is null and code_to is null").select("from_year", F.col("n").alias("members"))
    share, base = F.col("n") / F.col("members_from"), F.col("members_to") / F.col("members")
    return (
        counted.where("code_from is not null and code_to is not null")
        .join(before, ["from_year", "code_from"])
        .join(after, ["from_year", "code_to"])
        .join(everyone, "from_year")
        .select(
            "from_year", "code_from", "code_to", "members_from", F.col("n").alias("members_both"),
            share.alias("share"), base.alias("base_share"), (share / base).alias("lift"),
        )
    )


def prescription_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without prescriptions between two months with some, per member and
    service year: first and last month, their number, and the member's claim
    lines meanwhile, inpatient ones among them.

    Months are those since the member's first claim; rows without one are left
    out. Claims are counted per member, year and month before they meet the gaps.
    """
    month = dsfs_months("DSFS")
    # Neighbours in the sorted months of a year lie around a gap if others fit between.
    months = F.array_sort(F.collect_set(month))
    gaps = (
        inputs.raw(spark, data_dir, "drug_count")
        .groupBy(*KEYS)
        .agg(months.alias("months"))
        .select(*KEYS, "months", F.posexplode("months").alias("place", "before"))
        .withColumn("after", F.get("months", F.col("place") + 1))
        .where("after > before + 1")
        .select(*KEYS, (F.col("before") + 1).alias("first_month"), (F.col("after") - 1).alias("last_month"))
    )
    care = (
        inputs.raw(spark, data_dir, "claims")
        .groupBy(*KEYS, month.alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("PlaceSvc") == INPATIENT).alias("inpatient"))
    )
    meanwhile = F.col("month").between(F.col("first_month"), F.col("last_month"))
    return (
        gaps.join(care, KEYS, "left")
        .groupBy(*KEYS, "first_month", "last_month")
        .agg(*[F.sum(F.when(meanwhile, F.col(c)).otherwise(0)).alias(c) for c in ("lines", "inpatient")])
        .select(
            *KEYS, "first_month", "last_month", (F.col("last_month") - F.col("first_month") + 1).alias("gap_months"),
            F.col("lines").alias("claim_lines"), F.col("inpatient").alias("inpatient_lines"),
        )
    )


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.

_MONTHS = ", ".join(
    sqlparts.month_features_cte(f"{p}_features", f"{p}_count", f"{p.title()}Count", cap, f"{p}Count", f"{p}count_months")
    for p, cap in (("drug", DRUG_COUNT_CAP), ("lab", LAB_COUNT_CAP))
)

MEMBER_CARE_RECORDS_SQL = f"""WITH {sqlparts.spine_cte()}, {_MONTHS},
coded AS (
  SELECT MemberID, Year, PrimaryConditionGroup AS code, count(*) AS claim_lines FROM claims GROUP BY ALL),
lines AS (
  SELECT MemberID, Year, CAST(sum(claim_lines) AS BIGINT) AS claim_lines,
         coalesce(list(struct_pack(code := code, description := Description, claim_lines := claim_lines) ORDER BY code)
                  FILTER (WHERE code IS NOT NULL), []) AS conditions
  FROM coded LEFT JOIN condition_codes ON code = PrimaryConditionGroup GROUP BY MemberID, Year),
labels AS (SELECT MemberID_mm AS MemberID, YEAR_mm AS Year, any_value(DaysInHospital) AS days FROM spine GROUP BY ALL),
keys AS (
  SELECT MemberID, Year FROM lines UNION SELECT MemberID, Year FROM drug_features
  UNION SELECT MemberID, Year FROM lab_features UNION SELECT MemberID, Year FROM labels),
years AS (
  SELECT k.MemberID, list(struct_pack(
    Year := k.Year, claim_lines := coalesce(l.claim_lines, 0), conditions := coalesce(l.conditions, []),
    drugCount_max := d.drugCount_max, labCount_max := b.labCount_max, DaysInHospital := o.days) ORDER BY k.Year) AS years
  FROM keys k LEFT JOIN lines l USING (MemberID, Year) LEFT JOIN drug_features d USING (MemberID, Year)
  LEFT JOIN lab_features b USING (MemberID, Year) LEFT JOIN labels o USING (MemberID, Year) GROUP BY k.MemberID)
SELECT MemberID, AgeAtFirstClaim, Sex, coalesce(years, []) AS years FROM members FULL JOIN years USING (MemberID)"""

CONDITION_PROGRESSION_SQL = """WITH steps AS (SELECT * FROM (VALUES ('Y1', 'Y2'), ('Y2', 'Y3')) t(from_year, to_year)),
seen AS (SELECT DISTINCT MemberID, Year FROM claims),
coded AS (SELECT DISTINCT MemberID, Year, PrimaryConditionGroup AS code FROM claims WHERE PrimaryConditionGroup IS NOT NULL),
population AS (
  SELECT from_year, to_year, a.MemberID FROM steps JOIN seen a ON a.Year = from_year
  JOIN seen b ON b.Year = to_year AND a.MemberID = b.MemberID),
before AS (SELECT p.*, code FROM population p JOIN coded c ON p.MemberID = c.MemberID AND c.Year = from_year),
after AS (SELECT p.*, code FROM population p JOIN coded c ON p.MemberID = c.MemberID AND c.Year = to_year),
n AS (SELECT from_year, count(*) AS members FROM population GROUP BY ALL),
n_before AS (SELECT from_year, code, count(*) AS members FROM before GROUP BY ALL),
n_after AS (SELECT from_year, code, count(*) AS members FROM after GROUP BY ALL),
n_both AS (
  SELECT from_year, b.code AS code_from, a.code AS code_to, count(*) AS members
  FROM before b JOIN after a USING (from_year, MemberID) GROUP BY ALL)
SELECT from_year, code_from, code_to, f.members AS members_from, x.members AS members_both,
       x.members / f.members AS share, t.members / n.members AS base_share,
       (x.members / f.members) / (t.members / n.members) AS lift
FROM n_both x JOIN n_before f USING (from_year) JOIN n_after t USING (from_year) JOIN n USING (from_year)
WHERE f.code = code_from AND t.code = code_to"""


PRESCRIPTION_GAPS_SQL = f"""WITH m AS (
  SELECT DISTINCT MemberID, Year, {sqlparts.bands('DSFS', DSFS_BANDS)} AS month FROM drug_count),
steps AS (
  SELECT MemberID, Year, month, lead(month) OVER (PARTITION BY MemberID, Year ORDER BY month) AS after
  FROM m WHERE month IS NOT NULL),
gaps AS (SELECT MemberID, Year, month + 1 AS first_month, after - 1 AS last_month FROM steps WHERE after > month + 1),
c AS (SELECT MemberID, Year, PlaceSvc, {sqlparts.bands('DSFS', DSFS_BANDS)} AS month FROM claims)
SELECT g.MemberID, g.Year, first_month, last_month, last_month - first_month + 1 AS gap_months,
       count(month) AS claim_lines, count(*) FILTER (WHERE PlaceSvc = '{INPATIENT}') AS inpatient_lines
FROM gaps g LEFT JOIN c ON c.MemberID = g.MemberID AND c.Year = g.Year AND month BETWEEN first_month AND last_month
GROUP BY ALL"""
