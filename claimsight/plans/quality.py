"""Data-quality jobs: validation reports, quarantine, repeats and orphans.

A value is *accepted* when it matches its column's vocabulary or number
format exactly, as delivered: no trimming, no case folding. The column rules
live in :data:`CLAIM_RULES`, one place shared by the report and the
quarantine so the two always agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.text import is_digits
from claimsight.plans import inputs, sqlparts
from claimsight.sources.storage import work_path
from claimsight.specs import (
    AGE_INDICATORS,
    CHARLSON_BANDS,
    CLAIMS_COLUMNS,
    CONDITION_SLOTS,
    DSFS_BANDS,
    LOS_BANDS,
    PAY_DELAY_CAP,
    PLACE_SLOTS,
    PROCEDURE_SLOTS,
    SERVICE_YEARS,
    SEX_INDICATORS,
    SPECIALTY_SLOTS,
)


def _one_of(values) -> callable:
    allowed = [v for v in values if v is not None]
    return lambda c: c.isin(*allowed)


def _pay_delay_ok(c: Column) -> Column:
    below_cap = F.coalesce(c.try_cast("decimal(38,0)") < PAY_DELAY_CAP, F.lit(False))
    return (c == F.lit(f"{PAY_DELAY_CAP}+")) | (is_digits(c) & below_cap)


# Column -> predicate on a non-NULL value that is true when it is accepted.
CLAIM_RULES = {
    "MemberID": lambda c: F.lit(True),
    "ProviderID": is_digits,
    "Vendor": is_digits,
    "PCP": is_digits,
    "Year": _one_of(SERVICE_YEARS),
    "Specialty": _one_of(SPECIALTY_SLOTS),
    "PlaceSvc": _one_of(PLACE_SLOTS),
    "PayDelay": _pay_delay_ok,
    "LengthOfStay": _one_of(LOS_BANDS),
    "DSFS": _one_of(DSFS_BANDS),
    "PrimaryConditionGroup": _one_of(CONDITION_SLOTS),
    "CharlsonIndex": _one_of(CHARLSON_BANDS),
    "ProcedureGroup": _one_of(PROCEDURE_SLOTS),
    "SupLOS": _one_of(["0", "1"]),
}
CHECKED_CLAIM_COLUMNS = [c for c in CLAIMS_COLUMNS if c in CLAIM_RULES]


def _invalid(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~CLAIM_RULES[name](c)


def _column_report(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per checked column: rows, NULLs, invalid values and distinct
    invalid values, from one pass. Each row is unpivoted into one entry per
    column and aggregated by column name; distinct invalid values are counted
    exactly with a two-level (column, value) aggregation."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
                F.col(name).isNull().alias("is_null"),
                pred.alias("is_invalid"),
            )
            for name, pred in checks.items()
        ]
    )
    long = df.select(F.inline(entries))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_null")).alias("nulls"),
        F.count_if(F.col("is_invalid")).alias("invalid"),
        F.count_distinct(F.when(F.col("is_invalid"), F.col("value"))).alias("distinct_invalid"),
    )


def claims_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claims column: rows, NULLs, values outside the accepted vocabulary
    or format, and how many distinct such values."""
    claims = inputs.raw(spark, data_dir, "claims")
    return _column_report(claims, {n: _invalid(n) for n in CHECKED_CLAIM_COLUMNS})


def quarantine_reason() -> Column:
    """Name of the first column holding an invalid value, NULL when none."""
    expr = None
    for name in CHECKED_CLAIM_COLUMNS:
        expr = (F.when if expr is None else expr.when)(_invalid(name), F.lit(name))
    return expr


def claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split claims into accepted lines (written as a clean claims table) and
    quarantined lines with the first failing column (written with their
    reason); returns the quarantined lines read back."""
    screened = inputs.raw(spark, data_dir, "claims").withColumn("reason", quarantine_reason())
    clean_path = work_path(spark, "quality", "claims_accepted", data_dir)
    held_path = work_path(spark, "quality", "claims_quarantined", data_dir)
    screened.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    screened.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(held_path)
    return spark.read.parquet(held_path)


def duplicate_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines identical in all 15 columns (NULL equal to NULL) delivered
    at least twice, with the number of copies."""
    claims = inputs.raw(spark, data_dir, "claims").withColumn("_digest", F.xxhash64(*CLAIMS_COLUMNS))
    # Nearly every line is unique, so whole lines are held for comparison only
    # where a digest repeats.
    repeated = claims.groupBy("_digest").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    return (
        claims.join(repeated, "_digest", "left_semi")
        .groupBy(*CLAIMS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def orphan_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids used by a fact or outcome table with no row in members."""
    members = inputs.raw(spark, data_dir, "members").select("MemberID").distinct()
    parts = []
    for source in ("claims", "drug_count", "lab_count", "days_y2", "days_y3", "days_y4"):
        counts = inputs.raw(spark, data_dir, source).groupBy("MemberID").agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            counts.join(members, "MemberID", "left_anti").select(
                F.lit(source).alias("source"), "MemberID", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def members_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated member ids and age or sex codes outside the accepted values."""
    members = inputs.raw(spark, data_dir, "members")
    ages = [v for _, v in AGE_INDICATORS if v is not None]
    sexes = [v for _, v in SEX_INDICATORS if v is not None]
    demo = _column_report(
        members,
        {
            "AgeAtFirstClaim": F.col("AgeAtFirstClaim").isNotNull() & ~F.col("AgeAtFirstClaim").isin(*ages),
            "Sex": F.col("Sex").isNotNull() & ~F.col("Sex").isin(*sexes),
        },
    )
    per_id = members.groupBy("MemberID").agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("MemberID").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(
            F.sum(F.when(F.col("MemberID").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).alias("invalid"),
        F.count_if(F.col("MemberID").isNotNull() & (F.col("n") > 1)).alias("distinct_invalid"),
    ).select(F.lit("MemberID").alias("column_name"), "rows", "nulls", "invalid", "distinct_invalid")
    return ids.unionByName(demo)


def outcome_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome table: rows, distinct members, repeated rows, members with
    conflicting rows, and malformed flags and day counts."""
    day_values = [str(d) for d in range(16)]
    parts = []
    for source in ("days_y2", "days_y3", "days_y4"):
        t = inputs.raw(spark, data_dir, source)
        ct, days = F.col("ClaimsTruncated"), F.col("DaysInHospital")
        bad_days = days.isNotNull() if source == "days_y4" else (days.isNull() | ~days.isin(*day_values))
        distinct_rows = t.groupBy("MemberID", "ClaimsTruncated", "DaysInHospital").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(ct.isNull() | ~ct.isin("0", "1")).alias("bad_truncated"),
            F.count_if(bad_days).alias("bad_days"),
        )
        per_member = distinct_rows.groupBy("MemberID").agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum("bad_truncated").alias("bad_truncated"),
            F.sum("bad_days").alias("bad_days"),
        )
        parts.append(
            per_member.agg(
                F.sum("rows").alias("rows"),
                F.count("MemberID").alias("distinct_members"),
                (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
                F.count_if(F.col("versions") >= 2).alias("conflicting_members"),
                F.sum("bad_truncated").alias("bad_truncated"),
                F.sum("bad_days").alias("bad_days"),
            ).select(F.lit(source).alias("source"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.


def _accepted_sql(name: str) -> str:
    col = name
    digits = f"regexp_full_match({col}, '[0-9]+')"

    def one_of(values):
        return f"{col} IN ({', '.join(sqlparts.q(v) for v in values if v is not None)})"

    rules = {
        "MemberID": "true",
        "ProviderID": digits,
        "Vendor": digits,
        "PCP": digits,
        "Year": one_of(SERVICE_YEARS),
        "Specialty": one_of(SPECIALTY_SLOTS),
        "PlaceSvc": one_of(PLACE_SLOTS),
        "PayDelay": f"({col} = '{PAY_DELAY_CAP}+' OR ({digits} AND coalesce(TRY_CAST({col} AS DECIMAL(38,0)) < {PAY_DELAY_CAP}, false)))",
        "LengthOfStay": one_of(LOS_BANDS),
        "DSFS": one_of(DSFS_BANDS),
        "PrimaryConditionGroup": one_of(CONDITION_SLOTS),
        "CharlsonIndex": one_of(CHARLSON_BANDS),
        "ProcedureGroup": one_of(PROCEDURE_SLOTS),
        "SupLOS": one_of(["0", "1"]),
    }
    return rules[name]


def _invalid_sql(name: str) -> str:
    return f"({name} IS NOT NULL AND NOT ({_accepted_sql(name)}))"


CLAIMS_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE {n} IS NULL) AS nulls,
       count(*) FILTER (WHERE {_invalid_sql(n)}) AS invalid,
       count(DISTINCT CASE WHEN {_invalid_sql(n)} THEN CAST({n} AS VARCHAR) END) AS distinct_invalid
FROM claims"""
    for n in CHECKED_CLAIM_COLUMNS
)

CLAIMS_QUARANTINE_SQL = f"""WITH r AS (
  SELECT *, CASE {' '.join(f"WHEN {_invalid_sql(n)} THEN '{n}'" for n in CHECKED_CLAIM_COLUMNS)} END AS reason
  FROM claims)
SELECT * FROM r WHERE reason IS NOT NULL"""

DUPLICATE_CLAIM_LINES_SQL = f"""SELECT {', '.join(CLAIMS_COLUMNS)}, count(*) AS copies
FROM claims GROUP BY {', '.join(CLAIMS_COLUMNS)} HAVING count(*) >= 2"""

ORPHAN_MEMBER_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, t.MemberID, count(*) AS "rows"
FROM {t} t LEFT JOIN (SELECT DISTINCT MemberID FROM members) m ON t.MemberID = m.MemberID
WHERE m.MemberID IS NULL GROUP BY t.MemberID"""
    for t in ("claims", "drug_count", "lab_count", "days_y2", "days_y3", "days_y4")
)

_DAY_TEXTS = ", ".join(f"'{d}'" for d in range(16))

OUTCOME_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, count(*) AS "rows", count(DISTINCT MemberID) AS distinct_members,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT MemberID, ClaimsTruncated, DaysInHospital FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT MemberID FROM (SELECT DISTINCT MemberID, ClaimsTruncated, DaysInHospital FROM {t})
                              GROUP BY MemberID HAVING count(*) >= 2)) AS conflicting_members,
       count(*) FILTER (WHERE ClaimsTruncated IS NULL OR ClaimsTruncated NOT IN ('0', '1')) AS bad_truncated,
       count(*) FILTER (WHERE {"DaysInHospital IS NOT NULL" if t == "days_y4" else f"DaysInHospital IS NULL OR DaysInHospital NOT IN ({_DAY_TEXTS})"}) AS bad_days
FROM {t}"""
    for t in ("days_y2", "days_y3", "days_y4")
)

_AGES = ", ".join(sqlparts.q(v) for _, v in AGE_INDICATORS if v is not None)

MEMBERS_VALIDATION_REPORT_SQL = f"""WITH ids AS (SELECT MemberID, count(*) AS n FROM members GROUP BY MemberID)
SELECT 'MemberID' AS column_name, sum(n) AS "rows", coalesce(sum(n) FILTER (WHERE MemberID IS NULL), 0) AS nulls,
       coalesce(sum(n) FILTER (WHERE MemberID IS NOT NULL AND n > 1), 0) AS invalid,
       count(*) FILTER (WHERE MemberID IS NOT NULL AND n > 1) AS distinct_invalid
FROM ids
UNION ALL
SELECT 'AgeAtFirstClaim', count(*), count(*) FILTER (WHERE AgeAtFirstClaim IS NULL),
       count(*) FILTER (WHERE AgeAtFirstClaim NOT IN ({_AGES})),
       count(DISTINCT AgeAtFirstClaim) FILTER (WHERE AgeAtFirstClaim NOT IN ({_AGES}))
FROM members
UNION ALL
SELECT 'Sex', count(*), count(*) FILTER (WHERE Sex IS NULL),
       count(*) FILTER (WHERE Sex NOT IN ('M', 'F')),
       count(DISTINCT Sex) FILTER (WHERE Sex NOT IN ('M', 'F'))
FROM members"""
