"""Feature groups kept as tables that join by member and year as they lie.

Claim, drug and lab features are stored in buckets by member and year, so any
join of them on these keys reads the buckets side by side and moves none of
their wide rows. Demographics are stored by member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.maps import feature_map
from claimsight.operators.claims import member_year_features
from claimsight.operators.counts import drug_features, lab_features
from claimsight.operators.matrix import feature_matrix
from claimsight.plans import inputs, sqlparts
from claimsight.plans.features import _DECODED, _DRUGS, _LABS
from claimsight.sources.storage import save_bucketed, work_path
from claimsight.specs import (
    CLAIM_FEATURES,
    DEMOGRAPHIC_FEATURES,
    DRUG_FEATURES,
    LAB_FEATURES,
    MATRIX_FEATURES,
)

KEYS = ["MemberID", "Year"]

DEMOGRAPHICS = "demographic_features"
PERIODIC = ["claim_features", "drug_features", "lab_features"]


def save_feature_groups(spark: SparkSession, data_dir: str, buckets: int | None = None) -> None:
    """Store the four feature groups as catalog tables, in place of earlier ones."""
    groups = {
        DEMOGRAPHICS: (inputs.demographics(spark, data_dir), ["MemberID"]),
        "claim_features": (member_year_features(inputs.decoded_claims(spark, data_dir, staged=False)), KEYS),
        "drug_features": (drug_features(inputs.staged_drug_counts(spark, data_dir, staged=False)), KEYS),
        "lab_features": (lab_features(inputs.staged_lab_counts(spark, data_dir, staged=False)), KEYS),
    }
    for name, (features, keys) in groups.items():
        save_bucketed(features, name, work_path(spark, "tables", name, data_dir), keys, buckets)


def stored_features(spark: SparkSession) -> DataFrame:
    """Every member-year of the stored tables with the 138 matrix features, wide.

    Only keys and demographics are shuffled, to find out which member-years
    there are; they then meet the tables in their buckets.
    """
    tables = [spark.table(name) for name in PERIODIC]
    # Each table has a key once, so outer joins give every key once.
    active = reduce(lambda a, b: a.join(b, KEYS, "full"), [t.select(*KEYS) for t in tables])
    none = F.lit(None).cast("int")
    spine = active.select(
        F.col("MemberID").alias("MemberID_mm"),
        F.col("Year").alias("YEAR_mm"),
        *[none.alias(c) for c in ("ClaimsTruncated", "DaysInHospital", "trainset")],
    )
    wide = feature_matrix(spine, spark.table(DEMOGRAPHICS), *tables)
    return wide.select(F.col("MemberID_mm").alias("MemberID"), F.col("YEAR_mm").alias("Year"), *MATRIX_FEATURES)


def member_year_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all feature groups and serve every active member-year from them,
    features as a name -> value map."""
    save_feature_groups(spark, data_dir)
    return stored_features(spark).select(*KEYS, feature_map(MATRIX_FEATURES).alias("features"))


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.

MEMBER_YEAR_FEATURE_STORE_SQL = f"""WITH {_DECODED}, {sqlparts.claim_features_cte()}, {_DRUGS}, {_LABS},
demographics AS ({sqlparts.demographics_select()}),
active AS (
  SELECT MemberID, Year FROM claims UNION SELECT MemberID, Year FROM drug_count UNION SELECT MemberID, Year FROM lab_count),
wide AS (
  SELECT a.*, {', '.join(f'm.{n}' for n in DEMOGRAPHIC_FEATURES)}, {', '.join(f'c.{n}' for n in CLAIM_FEATURES)},
         {', '.join(f'd.{n}' for n in DRUG_FEATURES)}, {', '.join(f'l.{n}' for n in LAB_FEATURES)},
         CAST(l.labCount_max IS NULL AS INTEGER) AS labNULL, CAST(d.drugCount_max IS NULL AS INTEGER) AS drugNULL
  FROM active a LEFT JOIN demographics m USING (MemberID) LEFT JOIN claim_features c USING (MemberID, Year)
  LEFT JOIN drug_features d USING (MemberID, Year) LEFT JOIN lab_features l USING (MemberID, Year))
SELECT MemberID, Year, {sqlparts.feature_map(MATRIX_FEATURES)} AS features FROM wide"""
