"""Column expressions that turn delivered text into numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none of them raises on junk under ANSI mode: text that
does not match the expected form decodes to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsight.specs import DSFS_BANDS, CHARLSON_BANDS, LOS_BANDS

# An optionally signed run of ASCII digits, white space around it allowed.
_INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"
_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c, type_: str = "int") -> Column:
    """Integer value of text that is an integer once surrounding white space is
    ignored; NULL for anything else ('', 'NA', '1.5', '162 +', '-') and for
    values that overflow ``type_``."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(type_))


def top_coded(c, cap: int) -> Column:
    """Decode a top-coded count: the token '<cap>+' is ``cap``, other text is
    read as an integer (see :func:`int_text`)."""
    c = _col(c)
    return F.when(c == F.lit(f"{cap}+"), F.lit(cap)).otherwise(int_text(c))


def bands(c, mapping: dict) -> Column:
    """Map exact band labels to integers; any other text, or NULL, is NULL.
    Labels are compared exactly: no trimming, no case folding."""
    c = _col(c)
    expr = None
    for label, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(label), F.lit(value))
    return expr


def dsfs_months(c) -> Column:
    """Months since first claim, 1-12, from the month band label."""
    return bands(c, DSFS_BANDS)


def charlson_score(c) -> Column:
    """Comorbidity score 0, 2, 4 or 6 from the Charlson band label."""
    return bands(c, CHARLSON_BANDS)


def stay_days(c) -> Column:
    """Length of stay in days from the stay band label; unmapped bands are NULL."""
    return bands(c, LOS_BANDS)


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(_DIGITS)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
