"""Row-level indicator and flag columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_hot(c, indicators: list[tuple[str, str | None]]) -> list[Column]:
    """One 0/1 column per ``(name, value)``; value ``None`` marks NULL. Matching
    is exact, so an unknown value sets no indicator."""
    c = _col(c)
    out = []
    for name, value in indicators:
        pred = c.isNull() if value is None else c.eqNullSafe(F.lit(value))
        out.append(pred.cast("int").alias(name))
    return out


def missing_flag(c, name: str) -> Column:
    """1 when the value is NULL, else 0."""
    return _col(c).isNull().cast("int").alias(name)


def nan_to_null(c) -> Column:
    """Replace NaN with NULL."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))
