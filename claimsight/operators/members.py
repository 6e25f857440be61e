"""Member demographics as one-hot indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.indicators import one_hot
from claimsight.specs import AGE_INDICATORS, SEX_INDICATORS


def demographic_features(members: DataFrame) -> DataFrame:
    """Member key plus ten age-band and three sex indicators (one per value and
    one for NULL). Matching is exact: a variant such as 'f' or ' F' sets none."""
    return members.select(
        F.col("MemberID").cast("bigint").alias("MemberID"),
        *one_hot("AgeAtFirstClaim", AGE_INDICATORS),
        *one_hot("Sex", SEX_INDICATORS),
    )
