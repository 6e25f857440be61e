"""Claim-line operators: typing, decoding and member-year aggregation.

The member-year aggregate is one ``groupBy(MemberID, Year).agg(...)`` holding
108 of the 115 features. Every aggregate in it (counts, min/max, mean, sample
deviation, conditional counts) combines partially on the map side, so a
catch-all member that owns a third of the lines is reduced on every map task
before the shuffle. The seven distinct counts are exact. For categories, the
counts of the standard values say which of them occur; only identifiers and
other values need a deduplication keyed by (member, year, column, value), in
which even the hot member's values spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.aggregates import (
    numeric_summary,
    row_count,
    slot_counts,
    stay_counts,
)
from claimsight.functions.text import (
    charlson_score,
    dsfs_months,
    int_text,
    stay_days,
    top_coded,
)
from claimsight.specs import (
    CLAIM_FEATURES,
    CLAIMS_COLUMNS,
    DISTINCT_FEATURES,
    PAY_DELAY_CAP,
    SLOT_TABLES,
    SUMMARY_FEATURES,
)

KEYS = ["MemberID", "Year"]


def type_claims(raw: DataFrame) -> DataFrame:
    """The 15 claims columns by name; SupLOS becomes smallint (junk is NULL),
    every text column stays exactly as delivered."""
    cols = []
    for name in CLAIMS_COLUMNS:
        if name == "SupLOS":
            cols.append(int_text("SupLOS", "smallint").alias("SupLOS"))
        elif name == "MemberID":
            cols.append(F.col(name).cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def decode_claims(claims: DataFrame) -> DataFrame:
    """Append integer pay delay, months since first claim, comorbidity score and
    stay length decoded from their delivered text."""
    return claims.withColumns(
        {
            "PayDelayI": top_coded("PayDelay", PAY_DELAY_CAP),
            "dsfsI": dsfs_months("DSFS"),
            "CharlsonIndexI": charlson_score("CharlsonIndex"),
            "LengthOfStayI": stay_days("LengthOfStay"),
        }
    )


def regular_summary_aggregates(rows: Column | None = None) -> list[Column]:
    """The 22 count and statistic features of a member-year (all but the
    distinct counts). With ``rows`` given, only rows where it holds are claim
    lines; other rows carry NULL in every decoded column."""
    return (
        [row_count("no_Claims", rows)]
        + numeric_summary("PayDelayI", "PayDelay", rows=rows)
        + numeric_summary("LengthOfStayI", "LOS", rows=rows)
        + stay_counts("LengthOfStay", "SupLOS", rows)
        + numeric_summary("dsfsI", "dsfs", ("max", "min", "range", "ave", "stdev"), rows)
        + numeric_summary(
            "CharlsonIndexI", "CharlsonIndexI", ("max", "min", "ave", "range", "stdev"), rows
        )
    )


def regular_aggregates(rows: Column | None = None) -> list[Column]:
    """The 108 member-year features that are not distinct counts."""
    aggs = regular_summary_aggregates(rows)
    for kind in ("condition", "specialty", "procedure", "place"):
        aggs += slot_aggregates(kind, rows)
    return aggs


def distinct_values(claims: DataFrame) -> DataFrame:
    """One (member, year, column id, value) row per non-NULL value of each of
    the seven distinct-count columns, repeats not yet removed."""
    parts = [
        claims.select(*KEYS, F.lit(i).alias("_f"), F.col(src).alias("_v"))
        for i, (_, src) in enumerate(DISTINCT_FEATURES)
    ]
    return reduce(DataFrame.unionAll, parts).filter(F.col("_v").isNotNull())


def distinct_count_aggregates() -> list[Column]:
    """Counts of deduplicated (member, year, column id, value) rows per column."""
    return [F.count_if(F.col("_f") == i).alias(name) for i, (name, _) in enumerate(DISTINCT_FEATURES)]


def distinct_counts(claims: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per member-year of the seven identifier
    and category columns.

    Each column becomes a narrow (member, year, column id, value) projection;
    the union is deduplicated (map-side first, so a hot member's repeated
    values never travel) and the surviving rows are counted per column. This
    avoids expanding every line once per distinct column, and a member-year
    with no value in a column simply has no row for it.
    """
    return distinct_values(claims).distinct().groupBy(*KEYS).agg(*distinct_count_aggregates())


def _category_slots() -> dict[str, tuple[str, list]]:
    """Category column -> (slot prefix, slots)."""
    return {column: (prefix, slots) for column, prefix, slots in SLOT_TABLES.values()}


def values_without_slot(claims: DataFrame) -> DataFrame:
    """The rows of ``distinct_values`` whose value no slot counts: identifiers,
    and category values outside their vocabulary. The latter are rare and come
    from one look at all category columns."""
    slots = _category_slots()
    identifiers, others = [], []
    for i, (_, src) in enumerate(DISTINCT_FEATURES):
        if src in slots:
            known = [v for v in slots[src][1] if v is not None]
            others.append(F.when(~F.col(src).isin(known), F.struct(F.lit(i).alias("_f"), F.col(src).alias("_v"))))
        else:
            identifiers.append(claims.select(*KEYS, F.lit(i).alias("_f"), F.col(src).alias("_v")))
    unusual = claims.where(F.coalesce(*others).isNotNull())
    values = unusual.select(*KEYS, F.inline(F.array_compact(F.array(*others))))
    return reduce(DataFrame.unionAll, [*identifiers, values]).filter(F.col("_v").isNotNull())


def _with_distinct_counts(aggregated: DataFrame, counts: DataFrame, columns: list[str], slots: bool = False) -> DataFrame:
    """Join distinct ``counts`` to a member-year aggregate. Both sides come out
    of aggregations hash-partitioned on (member, year), so the join adds no
    shuffle; a member-year absent from ``counts`` has 0 in every count. With
    ``slots``, each category also counts its slots in use."""
    out = {}
    for name, src in DISTINCT_FEATURES:
        out[name] = F.coalesce(F.col(name), F.lit(0).cast("bigint"))
        if slots:
            out[name] += slots_in_use(src)
    joined = aggregated.join(counts, KEYS, "left")
    return joined.select(*KEYS, *[out[c].alias(c) if c in out else F.col(c) for c in columns])


def slots_in_use(column: str) -> Column:
    """How many of a category column's values have a slot that counted lines;
    0 for a column without slots."""
    prefix, values = _category_slots().get(column, ("", []))
    used = [(F.col(f"{prefix}{i}") > 0).cast("bigint") for i, v in enumerate(values, 1) if v is not None]
    return reduce(Column.__add__, used, F.lit(0).cast("bigint"))


def slot_aggregates(kind: str, rows: Column | None = None) -> list[Column]:
    """Fixed-vocabulary counts for one of condition, specialty, procedure, place."""
    column, prefix, slots = SLOT_TABLES[kind]
    return slot_counts(column, prefix, slots, rows)


def summary_features(decoded: DataFrame) -> DataFrame:
    """Member-year claim count, distinct counts and decoded-value statistics."""
    aggregated = decoded.groupBy(*KEYS).agg(*regular_summary_aggregates())
    return _with_distinct_counts(aggregated, distinct_counts(decoded), SUMMARY_FEATURES)


def slot_features(claims: DataFrame, kind: str) -> DataFrame:
    """Member-year counts in each fixed slot of one category vocabulary."""
    return claims.groupBy(*KEYS).agg(*slot_aggregates(kind))


def member_year_features(decoded: DataFrame) -> DataFrame:
    """All 115 member-year claim features, wide, in their published order:
    one aggregation for the 108 counts and statistics, joined to counts of the
    distinct values that it has no slot for."""
    aggregated = decoded.groupBy(*KEYS).agg(*regular_aggregates())
    counts = values_without_slot(decoded).distinct().groupBy(*KEYS).agg(*distinct_count_aggregates())
    return _with_distinct_counts(aggregated, counts, CLAIM_FEATURES, slots=True)


def incremental_member_year_features(decoded: DataFrame) -> DataFrame:
    """The 115 features as one aggregation that also runs on a stream.

    Claim lines (flagged ``_line``) are unioned with their deduplicated
    distinct values (decoded columns NULL), and a single ``groupBy`` computes
    the 108 line features over the flagged rows and counts the value rows.
    Category values with a slot are counted from the slots, so only identifiers
    and unusual values have to be remembered one by one. On a stream, Spark
    keeps the deduplication and the aggregation in its checkpointed state store:
    each new value is looked up by key, and each member-year's state is one row,
    so the work per batch follows the batch, not the history.
    """
    line_cols = [c for c in decoded.columns]
    lines = decoded.select(
        *line_cols,
        F.lit(True).alias("_line"),
        F.lit(None).cast("int").alias("_f"),
        F.lit(None).cast("string").alias("_v"),
    )
    values = values_without_slot(decoded).dropDuplicates([*KEYS, "_f", "_v"])
    padded = values.select(
        *[
            F.col(c) if c in KEYS else F.lit(None).cast(decoded.schema[c].dataType).alias(c)
            for c in line_cols
        ],
        F.lit(False).alias("_line"),
        "_f",
        "_v",
    )
    rows = lines.unionByName(padded)
    aggregated = rows.groupBy(*KEYS).agg(
        *regular_aggregates(F.col("_line")), *distinct_count_aggregates()
    )
    distinct = {name: F.col(name) + slots_in_use(src) for name, src in DISTINCT_FEATURES}
    return aggregated.select(*KEYS, *[distinct.get(c, F.col(c)).alias(c) for c in CLAIM_FEATURES])
