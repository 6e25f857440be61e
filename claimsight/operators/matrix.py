"""The member-year feature matrix.

Facts reach the joins already reduced to member-year grain, so every join is
between tables of roughly one row per member and year: no fact-table row is
ever joined. All joins are left outer equi-joins from the spine; Spark's
adaptive execution picks broadcast or sort-merge from the measured size of
each side at run time. Demographics are attached to the narrow spine first;
the three member-year feature tables come out of aggregations
hash-partitioned on (member, year), so joining them on the same keys shuffles
only the spine side, never the wide feature rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.indicators import missing_flag
from claimsight.functions.maps import feature_map
from claimsight.specs import MATRIX_COLUMNS, MATRIX_FEATURES, SPINE_COLUMNS

SPINE_KEYS = ["MemberID_mm", "YEAR_mm"]


def _periodic(features: DataFrame) -> DataFrame:
    return features.withColumnsRenamed({"MemberID": "MemberID_mm", "Year": "YEAR_mm"})


def attach_static(spine: DataFrame, features: DataFrame) -> DataFrame:
    """Time-invariant member features on every year of that member."""
    return spine.join(features.withColumnRenamed("MemberID", "MemberID_mm"), ["MemberID_mm"], "left")


def attach_periodic(spine: DataFrame, features: DataFrame) -> DataFrame:
    """Same-year features; a member-year without facts keeps NULLs."""
    return spine.join(_periodic(features), SPINE_KEYS, "left")


def feature_matrix(
    spine: DataFrame,
    demographics: DataFrame,
    claim_features: DataFrame,
    drug_features: DataFrame,
    lab_features: DataFrame,
) -> DataFrame:
    """The wide 143-column matrix: spine columns, 13 demographic indicators,
    115 claim features, 4 drug and 4 lab features, and the two missing-data
    flags, in that order."""
    # Demographics join on the member alone, so they go onto the narrow spine
    # first; the wide member-year tables then join on (member, year), each
    # already hash-partitioned on those keys by its own aggregation.
    m = attach_static(spine, demographics)
    m = attach_periodic(m, claim_features)
    m = attach_periodic(m, drug_features)
    m = attach_periodic(m, lab_features)
    m = m.withColumns(
        {
            "labNULL": missing_flag("labCount_max", "labNULL"),
            "drugNULL": missing_flag("drugCount_max", "drugNULL"),
        }
    )
    return m.select(*MATRIX_COLUMNS)


def matrix_as_map(wide: DataFrame) -> DataFrame:
    """Spine columns plus the 138 features packed as ``map<string,double>``."""
    return wide.select(*SPINE_COLUMNS, feature_map(MATRIX_FEATURES).alias("features"))


def training_rows(matrix: DataFrame) -> DataFrame:
    """Labelled rows (trainset 1), the matrix's only row filter."""
    return matrix.filter(F.col("trainset") == 1)


def row_counts(matrix: DataFrame) -> DataFrame:
    """Total, training and scoring row counts in one pass."""
    return matrix.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("trainset") == 1).alias("training_rows"),
        F.count_if(F.col("trainset") == 0).alias("scoring_rows"),
    )


def describe_column(df: DataFrame, col: str, prefix: str = "label") -> DataFrame:
    """Typed count, mean, sample deviation (NULL below two values), minimum
    and maximum of a numeric column, in one pass."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias(f"{prefix}_count"),
        F.avg(c).cast("double").alias(f"{prefix}_mean"),
        F.when(F.count(c) >= 2, F.stddev_samp(c)).alias(f"{prefix}_stddev"),
        F.min(c).cast("int").alias(f"{prefix}_min"),
        F.max(c).cast("int").alias(f"{prefix}_max"),
    )


def sort_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending total order on ``keys`` (range-partitioned sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
