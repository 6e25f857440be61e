"""Column-level building blocks: text decoding, indicators and aggregates."""

from claimsight.functions.aggregates import (
    distinct_count,
    guarded_stddev,
    numeric_summary,
    row_count,
    slot_counts,
    stay_counts,
)
from claimsight.functions.indicators import missing_flag, nan_to_null, one_hot
from claimsight.functions.text import (
    bands,
    charlson_score,
    dsfs_months,
    int_text,
    is_digits,
    stay_days,
    top_coded,
    utc_date,
)

__all__ = [
    "bands", "charlson_score", "distinct_count", "dsfs_months",
    "guarded_stddev", "int_text", "is_digits", "missing_flag", "nan_to_null",
    "numeric_summary", "one_hot", "row_count", "slot_counts", "stay_counts",
    "stay_days", "top_coded", "utc_date",
]
