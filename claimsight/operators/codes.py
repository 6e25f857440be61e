"""Code dictionaries: labelling codes with their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.operators.ranking import broadcast_if_small


def describe_codes(df: DataFrame, code_col: str, dictionary: DataFrame, description: str = "Description") -> DataFrame:
    """``df`` with the dictionary description of each exactly equal code (NULL
    for a NULL or unknown code). The dictionary is broadcast after a row-count
    check; a dictionary too large for that is joined by shuffle."""
    codes = dictionary.select(F.col(code_col).alias("_code"), F.col(description).alias(description))
    joined = df.join(broadcast_if_small(codes), df[code_col] == F.col("_code"), "left")
    return joined.drop("_code")
