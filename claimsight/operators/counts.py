"""Monthly prescription and lab-test counts: decoding and member-year summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.text import top_coded

KEYS = ["MemberID", "Year"]


def decode_counts(raw: DataFrame, value_col: str, cap: int) -> DataFrame:
    """Rows as delivered plus ``<value_col>I``: '<cap>+' is cap, integer text
    is its value, anything else NULL."""
    return raw.select(
        F.col("MemberID").cast("bigint").alias("MemberID"),
        "Year",
        "DSFS",
        value_col,
        top_coded(value_col, cap).alias(f"{value_col}I"),
    )


def month_features(decoded: DataFrame, value_col: str, prefix: str, months: str) -> DataFrame:
    """Per member-year: numeric max, min and mean of the decoded count and the
    number of monthly rows (repeats, re-deliveries and NULL counts included)."""
    v = F.col(f"{value_col}I")
    return decoded.groupBy(*KEYS).agg(
        F.max(v).alias(f"{prefix}_max"),
        F.min(v).alias(f"{prefix}_min"),
        F.avg(v).cast("double").alias(f"{prefix}_ave"),
        F.count(F.lit(1)).alias(months),
    )


def drug_features(decoded: DataFrame) -> DataFrame:
    return month_features(decoded, "DrugCount", "drugCount", "drugcount_months")


def lab_features(decoded: DataFrame) -> DataFrame:
    return month_features(decoded, "LabCount", "labCount", "labcount_months")
