"""Feature jobs: staging, member-year features, the label spine and the matrix.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.maps import feature_map
from claimsight.operators.claims import (
    decode_claims,
    member_year_features as claim_member_year_features,
    slot_features,
    summary_features,
)
from claimsight.operators.counts import drug_features, lab_features
from claimsight.operators.matrix import (
    describe_column,
    feature_matrix as assemble_matrix,
    matrix_as_map,
    row_counts,
    sort_rows,
    training_rows,
)
from claimsight.plans import inputs, sqlparts
from claimsight.sources.storage import (
    export_csv,
    export_parquet,
    save_table,
    stage_parquet,
    work_path,
)
from claimsight.specs import (
    CLAIM_FEATURES,
    DEMOGRAPHIC_FEATURES,
    DRUG_COUNT_CAP,
    DRUG_FEATURES,
    LAB_COUNT_CAP,
    LAB_FEATURES,
    MATRIX_FEATURES,
    MODEL_FEATURES,
)

# --------------------------------------------------------------------------
# Staging


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims read by name, key and flag typed, kept as a Parquet copy."""
    return inputs.staged_claims(spark, data_dir)


def stage_drug_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prescription counts typed, top code decoded, kept as a copy."""
    return inputs.staged_drug_counts(spark, data_dir)


def stage_lab_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lab-test counts typed, top code decoded, kept as a copy."""
    return inputs.staged_lab_counts(spark, data_dir)


def stage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three outcome tables typed, tagged with their source table."""
    return inputs.typed_outcomes(spark, data_dir)


# --------------------------------------------------------------------------
# Claims features


def claims_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim line with its banded and top-coded text decoded."""
    return decode_claims(inputs.typed_claims(spark, data_dir))


def claims_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-year claim count, distinct counts and decoded statistics."""
    return summary_features(claims_decoded(spark, data_dir))


def _slot_job(kind):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return slot_features(inputs.typed_claims(spark, data_dir), kind)

    return job


claims_condition_counts = _slot_job("condition")
claims_condition_counts.__doc__ = "Member-year claim lines in each of the 46 condition slots."
claims_specialty_counts = _slot_job("specialty")
claims_specialty_counts.__doc__ = "Member-year claim lines in each of the 13 specialty slots."
claims_procedure_counts = _slot_job("procedure")
claims_procedure_counts.__doc__ = "Member-year claim lines in each of the 18 procedure slots."
claims_place_counts = _slot_job("place")
claims_place_counts.__doc__ = "Member-year claim lines in each of the 9 place-of-service slots."


def claim_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 115 member-year claim features, wide, from the staged claims copy."""
    return claim_member_year_features(inputs.decoded_claims(spark, data_dir, staged=True))


def as_claim_feature_map(wide: DataFrame) -> DataFrame:
    return wide.select("MemberID", "Year", feature_map(CLAIM_FEATURES).alias("features"))


def claims_member_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 115 member-year claim features as a name -> value map."""
    return as_claim_feature_map(claim_features_wide(spark, data_dir))


def drug_member_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-year max, min, mean monthly prescriptions and monthly row count."""
    return drug_features(inputs.staged_drug_counts(spark, data_dir))


def lab_member_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-year max, min, mean monthly lab tests and monthly row count."""
    return lab_features(inputs.staged_lab_counts(spark, data_dir))


def member_demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot age band and sex per member."""
    return inputs.demographics(spark, data_dir)


def label_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome tables stacked, each moved back to the service year it labels."""
    return inputs.spine(spark, data_dir)


def save_member_year_features_table(
    spark: SparkSession, data_dir: str, table: str = "member_year_claim_features"
) -> DataFrame:
    """Member-year claim features saved as a catalog table, read back."""
    df = claims_member_year_features(spark, data_dir)
    return save_table(df, table, work_path(spark, "tables", table, data_dir))


# --------------------------------------------------------------------------
# The feature matrix


def matrix_wide(spark: SparkSession, data_dir: str, staged: bool = True) -> DataFrame:
    """The 143-column matrix from the raw tables, not yet persisted. Reports
    that read it once do without staged copies of the facts."""
    return assemble_matrix(
        inputs.spine(spark, data_dir),
        inputs.demographics(spark, data_dir),
        claim_member_year_features(inputs.decoded_claims(spark, data_dir, staged)),
        drug_features(inputs.staged_drug_counts(spark, data_dir, staged)),
        lab_features(inputs.staged_lab_counts(spark, data_dir, staged)),
    )


def persisted_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix written once to the shared folder and read back, so the
    exports and every later action reuse it instead of re-running the joins."""
    path = work_path(spark, "matrix", "feature_matrix", data_dir)
    return stage_parquet(matrix_wide(spark, data_dir), path)


def export_training_rows(spark: SparkSession, data_dir: str, wide: DataFrame) -> DataFrame:
    """Write the labelled rows as a headed CSV and as Parquet (143 columns each,
    replacing earlier exports) and return the Parquet export read back."""
    rows = training_rows(wide)
    export_csv(rows, work_path(spark, "exports", "training_rows_csv", data_dir), header=True)
    return export_parquet(rows, work_path(spark, "exports", "training_rows_parquet", data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: stage the facts, build the matrix, export the training rows
    and return every matrix row with its 138 features as a map."""
    wide = persisted_matrix(spark, data_dir)
    export_training_rows(spark, data_dir, wide)
    return matrix_as_map(wide)


def training_rows_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled matrix rows as exported (CSV and Parquet), read back."""
    exported = export_training_rows(spark, data_dir, persisted_matrix(spark, data_dir))
    return matrix_as_map(exported)


def training_rows_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows sorted by feature year then member, written in that order
    and read back in that order."""
    rows = sort_rows(training_rows(persisted_matrix(spark, data_dir)), ["YEAR_mm", "MemberID_mm"])
    path = work_path(spark, "exports", "training_rows_ordered", data_dir)
    rows.write.mode("overwrite").parquet(path)
    # The sort range-partitions the rows, and each task writes one file named
    # by its partition number, so file name and row position within the file
    # give back the written order.
    back = spark.read.parquet(path).orderBy(
        F.col("_metadata.file_name"), F.col("_metadata.row_index")
    )
    return matrix_as_map(back)


def matrix_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix rows in total, for training and for scoring. The matrix has one
    row per spine row, so counting reads the outcome tables only."""
    return row_counts(inputs.spine(spark, data_dir))


def training_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the training label."""
    return describe_column(training_rows(inputs.spine(spark, data_dir)), "DaysInHospital")


def member_year_claims_next_year_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine rows with the member-year's claim count and pay-delay statistics."""
    summary = claims_summary_features(spark, data_dir).select(
        F.col("MemberID").alias("MemberID_mm"),
        F.col("Year").alias("YEAR_mm"),
        "no_Claims", "PayDelay_max", "PayDelay_min", "PayDelay_ave", "PayDelay_stdev",
    )
    return (
        inputs.spine(spark, data_dir)
        .select("MemberID_mm", "YEAR_mm", "DaysInHospital")
        .join(summary, ["MemberID_mm", "YEAR_mm"], "left")
    )


def feature_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count, minimum, maximum and mean of each of the 139 model features,
    all from one aggregation pass over the matrix."""
    wide = matrix_wide(spark, data_dir, staged=False)
    total = F.count(F.lit(1))
    stats = []
    for name in MODEL_FEATURES:
        c = F.col(name)
        stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(c).alias("non_null"),
                (total - F.count(c)).alias("nulls"),
                F.min(c).cast("double").alias("min_value"),
                F.max(c).cast("double").alias("max_value"),
                F.avg(c).cast("double").alias("mean_value"),
            )
        )
    return wide.agg(F.array(*stats).alias("p")).select(F.inline("p"))


def member_year_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature year and model feature: rows, NULLs, NULL share and mean,
    to spot shift between the training years and the scoring year. One
    aggregation per year over the matrix, unpivoted afterwards."""
    wide = matrix_wide(spark, data_dir, staged=False)
    total = F.count(F.lit(1))
    stats = [
        F.struct(
            F.lit(name).alias("feature"),
            total.alias("rows"),
            (total - F.count(name)).alias("nulls"),
            F.try_divide(total - F.count(name), total).alias("null_share"),
            F.avg(F.col(name).cast("double")).alias("mean_value"),
        )
        for name in MODEL_FEATURES
    ]
    return wide.groupBy("YEAR_mm").agg(F.array(*stats).alias("p")).select("YEAR_mm", F.inline("p"))


def label_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature year: spine rows and how many find a member, claims, drug
    and lab rows for their member and year."""

    def keys(df, member="MemberID", year="Year", flag="f"):
        cols = [F.col(member).alias("MemberID_mm")]
        if year:
            cols.append(F.col(year).alias("YEAR_mm"))
        return df.select(*cols).distinct().withColumn(flag, F.lit(True))

    claims = inputs.typed_claims(spark, data_dir)
    drugs = inputs.raw(spark, data_dir, "drug_count")
    labs = inputs.raw(spark, data_dir, "lab_count")
    members = inputs.raw(spark, data_dir, "members")
    cov = (
        inputs.spine(spark, data_dir)
        .select("MemberID_mm", "YEAR_mm")
        .join(keys(claims, flag="has_claims"), ["MemberID_mm", "YEAR_mm"], "left")
        .join(keys(drugs, flag="has_drugs"), ["MemberID_mm", "YEAR_mm"], "left")
        .join(keys(labs, flag="has_labs"), ["MemberID_mm", "YEAR_mm"], "left")
        .join(keys(members, year=None, flag="has_member"), ["MemberID_mm"], "left")
    )
    flag = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_member", "has_claims", "has_drugs", "has_labs")}
    return cov.groupBy("YEAR_mm").agg(
        F.count(F.lit(1)).alias("spine_rows"),
        F.count_if(flag["has_member"]).alias("with_member"),
        F.count_if(flag["has_claims"]).alias("with_claims"),
        F.count_if(flag["has_drugs"]).alias("with_drugs"),
        F.count_if(flag["has_labs"]).alias("with_labs"),
        F.count_if(flag["has_member"] & flag["has_claims"] & flag["has_drugs"] & flag["has_labs"]).alias("with_all"),
    )


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.

_DECODED = sqlparts.decoded_claims_cte()
_DRUGS = sqlparts.month_features_cte(
    "drug_features", "drug_count", "DrugCount", DRUG_COUNT_CAP, "drugCount", "drugcount_months"
)
_LABS = sqlparts.month_features_cte(
    "lab_features", "lab_count", "LabCount", LAB_COUNT_CAP, "labCount", "labcount_months"
)

CLAIMS_DECODED_SQL = f"WITH {_DECODED} SELECT * FROM decoded"

CLAIMS_SUMMARY_FEATURES_SQL = f"""WITH {_DECODED}
SELECT MemberID, Year,
  {sqlparts.summary_aggregates()}
FROM decoded GROUP BY MemberID, Year"""


def _slot_sql(kind: str) -> str:
    return f"""SELECT MemberID, Year,
  {sqlparts.slot_aggregates(kind)}
FROM claims GROUP BY MemberID, Year"""


CLAIMS_CONDITION_COUNTS_SQL = _slot_sql("condition")
CLAIMS_SPECIALTY_COUNTS_SQL = _slot_sql("specialty")
CLAIMS_PROCEDURE_COUNTS_SQL = _slot_sql("procedure")
CLAIMS_PLACE_COUNTS_SQL = _slot_sql("place")

CLAIMS_MEMBER_YEAR_FEATURES_SQL = f"""WITH {_DECODED}, {sqlparts.claim_features_cte()}
SELECT MemberID, Year, {sqlparts.feature_map(CLAIM_FEATURES)} AS features FROM claim_features"""

DRUG_MEMBER_YEAR_FEATURES_SQL = f"WITH {_DRUGS} SELECT * FROM drug_features"
LAB_MEMBER_YEAR_FEATURES_SQL = f"WITH {_LABS} SELECT * FROM lab_features"

MEMBER_DEMOGRAPHIC_FEATURES_SQL = sqlparts.demographics_select()

LABEL_SPINE_SQL = f"WITH {sqlparts.spine_cte()} SELECT * FROM spine"

STAGE_CLAIMS_SQL = f"""SELECT MemberID, ProviderID, Vendor, PCP, Year, Specialty, PlaceSvc, PayDelay,
  LengthOfStay, DSFS, PrimaryConditionGroup, CharlsonIndex, ProcedureGroup,
  CAST({sqlparts.int_text('SupLOS', 'SMALLINT')} AS SMALLINT) AS SupLOS, received_at
FROM claims"""

STAGE_DRUG_COUNT_SQL = f"""SELECT MemberID, Year, DSFS, DrugCount,
  {sqlparts.top_coded('DrugCount', DRUG_COUNT_CAP)} AS DrugCountI FROM drug_count"""

STAGE_LAB_COUNT_SQL = f"""SELECT MemberID, Year, DSFS, LabCount,
  {sqlparts.top_coded('LabCount', LAB_COUNT_CAP)} AS LabCountI FROM lab_count"""

STAGE_OUTCOMES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, MemberID,
  CAST({sqlparts.int_text('ClaimsTruncated', 'SMALLINT')} AS SMALLINT) AS ClaimsTruncated,
  CAST({sqlparts.int_text('DaysInHospital', 'SMALLINT')} AS SMALLINT) AS DaysInHospital FROM {t}"""
    for t in ("days_y2", "days_y3", "days_y4")
)

_MATRIX = f"""WITH {_DECODED}, {sqlparts.claim_features_cte()}, {_DRUGS}, {_LABS}, {sqlparts.spine_cte()},
demographics AS ({sqlparts.demographics_select()}),
matrix AS (
  SELECT s.*, {', '.join(f'm.{n}' for n in DEMOGRAPHIC_FEATURES)},
         {', '.join(f'c.{n}' for n in CLAIM_FEATURES)},
         {', '.join(f'd.{n}' for n in DRUG_FEATURES)},
         {', '.join(f'l.{n}' for n in LAB_FEATURES)},
         CAST(l.labCount_max IS NULL AS INTEGER) AS labNULL,
         CAST(d.drugCount_max IS NULL AS INTEGER) AS drugNULL
  FROM spine s
  LEFT JOIN demographics m ON s.MemberID_mm = m.MemberID
  LEFT JOIN claim_features c ON s.MemberID_mm = c.MemberID AND s.YEAR_mm = c.Year
  LEFT JOIN drug_features d ON s.MemberID_mm = d.MemberID AND s.YEAR_mm = d.Year
  LEFT JOIN lab_features l ON s.MemberID_mm = l.MemberID AND s.YEAR_mm = l.Year
)"""

FEATURE_MATRIX_SQL = f"""{_MATRIX}
SELECT MemberID_mm, YEAR_mm, ClaimsTruncated, DaysInHospital, trainset,
       {sqlparts.feature_map(MATRIX_FEATURES)} AS features
FROM matrix"""

TRAINING_ROWS_EXPORT_SQL = FEATURE_MATRIX_SQL + " WHERE trainset = 1"
TRAINING_ROWS_IN_ORDER_SQL = TRAINING_ROWS_EXPORT_SQL + " ORDER BY YEAR_mm, MemberID_mm"

MATRIX_ROW_COUNTS_SQL = f"""WITH {sqlparts.spine_cte()}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE trainset = 1) AS training_rows,
       count(*) FILTER (WHERE trainset = 0) AS scoring_rows FROM spine"""

TRAINING_LABEL_SUMMARY_SQL = f"""WITH {sqlparts.spine_cte()}
SELECT count(DaysInHospital) AS label_count, CAST(avg(DaysInHospital) AS DOUBLE) AS label_mean,
       CASE WHEN count(DaysInHospital) >= 2 THEN stddev_samp(DaysInHospital) END AS label_stddev,
       CAST(min(DaysInHospital) AS INTEGER) AS label_min, CAST(max(DaysInHospital) AS INTEGER) AS label_max
FROM spine WHERE trainset = 1"""

MEMBER_YEAR_CLAIMS_NEXT_YEAR_DAYS_SQL = f"""WITH {_DECODED}, {sqlparts.spine_cte()},
s AS (SELECT MemberID, Year, {sqlparts.summary_aggregates()} FROM decoded GROUP BY MemberID, Year)
SELECT sp.MemberID_mm, sp.YEAR_mm, sp.DaysInHospital, s.no_Claims, s.PayDelay_max, s.PayDelay_min,
       s.PayDelay_ave, s.PayDelay_stdev
FROM spine sp LEFT JOIN s ON sp.MemberID_mm = s.MemberID AND sp.YEAR_mm = s.Year"""

FEATURE_COLUMN_PROFILE_SQL = f"""{_MATRIX}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count({n}) AS non_null, count(*) - count({n}) AS nulls,
       CAST(min({n}) AS DOUBLE) AS min_value, CAST(max({n}) AS DOUBLE) AS max_value,
       CAST(avg({n}) AS DOUBLE) AS mean_value FROM matrix"""
    for n in MODEL_FEATURES
)

MEMBER_YEAR_FEATURE_DRIFT_SQL = f"""{_MATRIX}
""" + "\nUNION ALL\n".join(
    f"""SELECT YEAR_mm, '{n}' AS feature, count(*) AS "rows", count(*) - count({n}) AS nulls,
       (count(*) - count({n})) / count(*) AS null_share, CAST(avg({n}) AS DOUBLE) AS mean_value
FROM matrix GROUP BY YEAR_mm"""
    for n in MODEL_FEATURES
)

LABEL_FEATURE_COVERAGE_SQL = f"""WITH {sqlparts.spine_cte()},
c AS (SELECT DISTINCT MemberID, Year FROM claims),
d AS (SELECT DISTINCT MemberID, Year FROM drug_count),
l AS (SELECT DISTINCT MemberID, Year FROM lab_count),
m AS (SELECT DISTINCT MemberID FROM members),
f AS (
  SELECT s.YEAR_mm, m.MemberID IS NOT NULL AS hm, c.MemberID IS NOT NULL AS hc,
         d.MemberID IS NOT NULL AS hd, l.MemberID IS NOT NULL AS hl
  FROM spine s
  LEFT JOIN m ON s.MemberID_mm = m.MemberID
  LEFT JOIN c ON s.MemberID_mm = c.MemberID AND s.YEAR_mm = c.Year
  LEFT JOIN d ON s.MemberID_mm = d.MemberID AND s.YEAR_mm = d.Year
  LEFT JOIN l ON s.MemberID_mm = l.MemberID AND s.YEAR_mm = l.Year
)
SELECT YEAR_mm, count(*) AS spine_rows, count(*) FILTER (WHERE hm) AS with_member,
       count(*) FILTER (WHERE hc) AS with_claims, count(*) FILTER (WHERE hd) AS with_drugs,
       count(*) FILTER (WHERE hl) AS with_labs, count(*) FILTER (WHERE hm AND hc AND hd AND hl) AS with_all
FROM f GROUP BY YEAR_mm"""
