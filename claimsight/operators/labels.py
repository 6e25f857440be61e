"""Outcome tables and the label spine.

Each outcome table holds the hospital days of the year *after* a service
year, so its rows are stamped with the earlier year: the year-2 outcomes label
year-1 features. The spine decides which (member, year) rows the feature
matrix has; it is a plain ``UNION ALL`` and keeps repeated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.text import int_text


def type_outcomes(raw: DataFrame) -> DataFrame:
    """Member key and the flag and day counts as smallint (junk is NULL)."""
    return raw.select(
        F.col("MemberID").cast("bigint").alias("MemberID"),
        int_text("ClaimsTruncated", "smallint").alias("ClaimsTruncated"),
        int_text("DaysInHospital", "smallint").alias("DaysInHospital"),
    )


def align_labels(outcomes: DataFrame, feature_year: str, trainset: int) -> DataFrame:
    """Stamp typed outcomes with the feature year they label. Scoring rows
    (trainset 0) get a NULL label whatever the table holds."""
    days = F.col("DaysInHospital") if trainset else F.lit(None).cast("smallint")
    return outcomes.select(
        F.col("MemberID").alias("MemberID_mm"),
        F.lit(feature_year).alias("YEAR_mm"),
        F.col("ClaimsTruncated"),
        days.alias("DaysInHospital"),
        F.lit(trainset).cast("int").alias("trainset"),
    )


def label_spine(aligned: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of aligned outcome tables, repeats kept."""
    return reduce(DataFrame.unionByName, aligned)
