"""Aggregate column builders for one ``groupBy(...).agg(...)``.

Each returns plain Spark aggregate expressions, so a whole feature family can
be computed in a single aggregation with map-side partial aggregation: a hot
group (one member with a third of all lines) is combined on every map task
before it is shuffled and never gathered into one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rows(rows: Column | None) -> Column:
    return F.count(F.lit(1)) if rows is None else F.count_if(rows)


def row_count(name: str = "no_Claims", rows: Column | None = None) -> Column:
    """Rows per group, repeats included (only rows where ``rows`` holds, when
    given)."""
    return _rows(rows).alias(name)


def distinct_count(c, name: str) -> Column:
    """Exact count of distinct non-NULL values per group."""
    return F.count_distinct(_col(c)).alias(name)


def guarded_stddev(c, rows: Column | None = None) -> Column:
    """Sample standard deviation that is 0 for a one-row group (even when that
    row's value is NULL) and NULL when fewer than two values are present. ``c`` is a
    whole number: its sums are exact, so the result doesn't depend on the order
    in which tasks add up."""
    c = _col(c).cast("bigint")
    n, total = F.count(c), F.sum(c).cast("double")
    squares = F.greatest(F.sum(c * c).cast("double") - F.try_divide(total * total, n), F.lit(0.0))
    return (
        F.when(_rows(rows) == 1, F.lit(0.0))
        .when(F.count(c) >= 2, F.sqrt(F.try_divide(squares, n - 1)))
        .otherwise(F.lit(None).cast("double"))
    )


def numeric_summary(
    c, prefix: str, parts=("max", "min", "ave", "stdev"), rows: Column | None = None
) -> list[Column]:
    """Maximum, minimum, mean, range and guarded deviation of non-NULL values,
    named ``<prefix>_<part>`` in the order given by ``parts``. With ``rows``
    given, only values of rows where it holds take part."""
    c = _col(c)
    if rows is not None:
        c = F.when(rows, c)
    exprs = {
        "max": F.max(c),
        "min": F.min(c),
        "ave": F.avg(c).cast("double"),
        "range": F.max(c) - F.min(c),
        "stdev": guarded_stddev(c, rows),
    }
    return [exprs[p].alias(f"{prefix}_{p}") for p in parts]


def slot_counts(c, prefix: str, slots: list, rows: Column | None = None) -> list[Column]:
    """Fixed-vocabulary pivot: one zero-filled count per slot, ``None`` being
    the NULL slot. Values outside the vocabulary fall in no slot."""
    c = _col(c)
    out = []
    for i, value in enumerate(slots, start=1):
        pred = c.isNull() if value is None else c == F.lit(value)
        if rows is not None:
            pred = rows & pred
        out.append(F.count_if(pred).alias(f"{prefix}{i}"))
    return out


def stay_counts(stay, suppressed, rows: Column | None = None) -> list[Column]:
    """Stays that are unknown (no label, not suppressed), suppressed (no label,
    flag 1) and known (label present, mapped or not)."""
    stay, suppressed = _col(stay), _col(suppressed)
    preds = {
        "LOS_TOT_UNKNOWN": stay.isNull() & (suppressed == 0),
        "LOS_TOT_SUPRESSED": stay.isNull() & (suppressed == 1),
        "LOS_TOT_KNOWN": stay.isNotNull(),
    }
    return [F.count_if(p if rows is None else rows & p).alias(n) for n, p in preds.items()]
