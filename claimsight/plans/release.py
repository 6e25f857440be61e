"""Extracts that may leave the house."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.text import charlson_score
from claimsight.operators.matrix import attach_periodic, attach_static, training_rows
from claimsight.plans import inputs, sqlparts
from claimsight.specs import CHARLSON_BANDS

# Fewest member-years that a released combination of traits stands for.
CROWD = 11
# Traits in the order in which they are hidden.
TRAITS = ["main_condition", "CharlsonIndexI_max", "Sex", "AgeAtFirstClaim"]
# Copies of one row that are written out in one go.
COPIES = 10_000


def yearly_health(claims: DataFrame) -> DataFrame:
    """Per member and year the highest comorbidity score, and the condition on
    most lines, ties to the smaller code. Lines are counted per code first, so
    a member with very many lines is a few rows by then."""
    code = F.col("PrimaryConditionGroup")
    return (
        claims.groupBy("MemberID", "Year", code)
        .agg(F.count(F.lit(1)).alias("lines"), F.max(charlson_score("CharlsonIndex")).alias("score"))
        .groupBy("MemberID", "Year")
        .agg(
            F.max("score").alias("CharlsonIndexI_max"),
            F.min(F.when(code.isNotNull(), F.struct(-F.col("lines"), code.alias("code"))))["code"].alias("main_condition"),
        )
    )


def hide_rare(counted: DataFrame, group: list[str], traits: list[str], crowd: int = CROWD) -> DataFrame:
    """``counted`` rows, each standing for ``n`` alike, with traits hidden (NULL)
    until at least ``crowd`` share what is left, and ``hidden``, their number.

    Within each ``group``, ``traits`` are hidden in the given order, and only
    where needed. A combination that is large enough keeps to itself from then
    on, as its rows alone have that many traits hidden. What stays too rare
    with all traits hidden is left out.
    """
    rows = counted.withColumn("hidden", F.lit(0))
    size = F.sum("n").over(Window.partitionBy(*group, *traits, "hidden"))
    for trait in traits:
        rows = rows.withColumn("rare", size < crowd).withColumns(
            {trait: F.when(~F.col("rare"), F.col(trait)), "hidden": F.col("hidden") + F.col("rare").cast("int")}
        )
    return rows.withColumn("size", size).where(F.col("size") >= crowd).drop("rare", "size")


def anonymous_outcome_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital days of each labelled member-year with its age band, sex,
    comorbidity and main condition, such that at least 11 member-years of the
    year share every released combination. No column identifies a member.

    Alike member-years are counted into one row before groups are formed, and
    written out one by one at the end, so no task holds a large group.
    """
    members = inputs.raw(spark, data_dir, "members").select("MemberID", "AgeAtFirstClaim", "Sex")
    labelled = training_rows(inputs.spine(spark, data_dir)).distinct()
    rows = attach_periodic(attach_static(labelled, members), yearly_health(inputs.raw(spark, data_dir, "claims")))
    counted = rows.groupBy("YEAR_mm", *TRAITS, "DaysInHospital").agg(F.count(F.lit(1)).alias("n"))
    n, block = F.col("n"), F.col("block")
    return (
        hide_rare(counted, ["YEAR_mm"], TRAITS)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / COPIES))))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.least(F.lit(COPIES), n - block * COPIES))))
        .select("YEAR_mm", "AgeAtFirstClaim", "Sex", "CharlsonIndexI_max", "main_condition", "hidden", "DaysInHospital")
    )


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the job above returns.


def _levels() -> str:
    """One step per number of hidden traits: those common enough, and the rest."""
    steps = []
    for hidden in range(len(TRAITS) + 1):
        left = ", ".join(["YEAR_mm", *TRAITS[hidden:]])
        shown = ", ".join([f"NULL AS {t}" for t in TRAITS[:hidden]] + TRAITS[hidden:])
        steps.append(
            f"s{hidden} AS (SELECT *, count(*) OVER (PARTITION BY {left}) AS size FROM r{hidden}),\n"
            f"o{hidden} AS (SELECT YEAR_mm, {shown}, {hidden} AS hidden, DaysInHospital FROM s{hidden} WHERE size >= {CROWD}),\n"
            f"r{hidden + 1} AS (SELECT * EXCLUDE (size) FROM s{hidden} WHERE size < {CROWD})"
        )
    return ",\n".join(steps)


ANONYMOUS_OUTCOME_EXTRACT_SQL = f"""WITH {sqlparts.spine_cte()},
coded AS (
  SELECT MemberID, Year, PrimaryConditionGroup AS code, count(*) AS n FROM claims
  WHERE PrimaryConditionGroup IS NOT NULL GROUP BY ALL),
main AS (
  SELECT MemberID, Year, code AS main_condition FROM coded
  QUALIFY row_number() OVER (PARTITION BY MemberID, Year ORDER BY n DESC, code) = 1),
score AS (
  SELECT MemberID, Year, max({sqlparts.bands('CharlsonIndex', CHARLSON_BANDS)}) AS CharlsonIndexI_max FROM claims GROUP BY ALL),
r0 AS (
  SELECT YEAR_mm, AgeAtFirstClaim, Sex, CharlsonIndexI_max, main_condition, DaysInHospital
  FROM (SELECT DISTINCT * FROM spine WHERE trainset = 1) s LEFT JOIN members m ON m.MemberID = MemberID_mm
  LEFT JOIN main c ON c.MemberID = MemberID_mm AND c.Year = YEAR_mm
  LEFT JOIN score h ON h.MemberID = MemberID_mm AND h.Year = YEAR_mm),
{_levels()}
SELECT YEAR_mm, AgeAtFirstClaim, Sex, CharlsonIndexI_max, main_condition, hidden, DaysInHospital FROM (
  {' UNION ALL BY NAME '.join(f'SELECT * FROM o{i}' for i in range(len(TRAITS) + 1))})"""
