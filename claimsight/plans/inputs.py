"""Typed inputs shared by the jobs, read from a folder of tables.

The three fact tables (claims, drug counts, lab counts) are staged as typed
Parquet copies in the shared folder and read back from their exact paths, so
later stages read a compact columnar copy and a lost executor recomputes from
it rather than from the delivered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators.claims import decode_claims, type_claims
from claimsight.operators.counts import decode_counts
from claimsight.operators.labels import align_labels, label_spine, type_outcomes
from claimsight.operators.members import demographic_features
from claimsight.sources.storage import matching_paths, stage_parquet, work_path
from claimsight.sources.tables import read_table, table_path
from claimsight.specs import DRUG_COUNT_CAP, LAB_COUNT_CAP, OUTCOME_TABLES


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as delivered, columns taken by name with its declared
    schema: Parquet or, where there is none, headed CSV."""
    parquet = matching_paths(spark, table_path(data_dir, name))
    csv = [] if parquet else matching_paths(spark, table_path(data_dir, name, "csv"))
    return read_table(spark, data_dir, name, "csv" if csv else "parquet")


def typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with SupLOS as smallint, not staged."""
    return type_claims(raw(spark, data_dir, "claims"))


def staged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claims written as a Parquet copy (replacing any earlier one) and
    read back from that exact path."""
    path = work_path(spark, "staged", "claims", table_path(data_dir, "claims"))
    return stage_parquet(typed_claims(spark, data_dir), path)


def decoded_claims(spark: SparkSession, data_dir: str, staged: bool = True) -> DataFrame:
    claims = staged_claims(spark, data_dir) if staged else typed_claims(spark, data_dir)
    return decode_claims(claims)


def _staged_counts(spark, data_dir, name, value_col, cap, staged):
    decoded = decode_counts(raw(spark, data_dir, name), value_col, cap)
    if not staged:
        return decoded
    path = work_path(spark, "staged", name, table_path(data_dir, name))
    return stage_parquet(decoded, path)


def staged_drug_counts(spark: SparkSession, data_dir: str, staged: bool = True) -> DataFrame:
    """Monthly prescription rows with DrugCountI, staged as a typed copy."""
    return _staged_counts(spark, data_dir, "drug_count", "DrugCount", DRUG_COUNT_CAP, staged)


def staged_lab_counts(spark: SparkSession, data_dir: str, staged: bool = True) -> DataFrame:
    """Monthly lab-test rows with LabCountI, staged as a typed copy."""
    return _staged_counts(spark, data_dir, "lab_count", "LabCount", LAB_COUNT_CAP, staged)


def typed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three outcome tables typed, with the table each row came from."""
    parts = [
        type_outcomes(raw(spark, data_dir, name)).select(F.lit(name).alias("source"), "*")
        for name, _, _ in OUTCOME_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label spine: year-2 outcomes on Y1, year-3 on Y2, the scoring list on Y3."""
    return label_spine(
        [
            align_labels(type_outcomes(raw(spark, data_dir, name)), year, trainset)
            for name, year, trainset in OUTCOME_TABLES
        ]
    )


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_features(raw(spark, data_dir, "members"))
