"""Claims that arrive late or in later deliveries.

A service year's books normally close on 1 April of the following calendar
year; lines received from then on are *late*. Instants are compared as UTC
microseconds since the epoch, so the session time zone never matters.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.maps import feature_map
from claimsight.operators.claims import (
    decode_claims,
    member_year_features,
    regular_aggregates,
)
from claimsight.operators.merge import merge_keyed, read_keyed
from claimsight.plans import inputs, sqlparts
from claimsight.sources.storage import fresh_path
from claimsight.specs import CLAIM_FEATURES, DISTINCT_FEATURES, SERVICE_YEAR_CALENDAR

KEYS = ["MemberID", "Year"]
DISTINCT_NAMES = [name for name, _ in DISTINCT_FEATURES]


def _utc_micros(year: int, month: int, day: int) -> int:
    return int(datetime(year, month, day, tzinfo=timezone.utc).timestamp()) * 1_000_000


def books_close(year: Column) -> Column:
    """UTC microseconds at which a service year's books close (1 April of the
    next calendar year); NULL for an unknown year."""
    expr = None
    for label, cal in SERVICE_YEAR_CALENDAR.items():
        micros = F.lit(_utc_micros(cal + 1, 4, 1))
        expr = (F.when if expr is None else expr.when)(year == label, micros)
    return expr


def is_late(received: str = "received_at", year: str = "Year") -> Column:
    return F.coalesce(F.unix_micros(F.col(received)) >= books_close(F.col(year)), F.lit(False))


def late_claims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service year: lines, late lines, late share and members with late lines."""
    claims = inputs.raw(spark, data_dir, "claims").withColumn("late", is_late())
    return claims.groupBy("Year").agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_if("late").alias("late_lines"),
        F.try_divide(F.count_if("late"), F.count(F.lit(1))).alias("late_share"),
        F.count_distinct(F.when(F.col("late"), F.col("MemberID"))).alias("member_years_late"),
    )


def _comparable(c: Column, type_: T.DataType) -> Column:
    """Doubles rounded to 9 significant digits; other values as they are."""
    if isinstance(type_, (T.DoubleType, T.FloatType)):
        return F.when(c.isNotNull(), F.format_string("%.8e", c))
    return c


def late_claims_feature_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service year: member-years, member-years whose features change once
    late lines are added, and member-years that exist only through late lines.

    Both feature builds come from one pass: each of the 108 line features is
    aggregated once over all lines and once over the on-time lines only, and
    each deduplicated distinct value remembers whether any of its lines was
    on time, which gives both sets of distinct counts.
    """
    claims = decode_claims(inputs.staged_claims(spark, data_dir)).withColumn("_on_time", ~is_late())
    on_time = F.col("_on_time")
    regular = [n for n in CLAIM_FEATURES if n not in DISTINCT_NAMES]
    full_aggs = regular_aggregates()
    early_aggs = [a.alias(f"_b_{n}") for a, n in zip(regular_aggregates(on_time), regular)]
    lines = claims.groupBy(*KEYS).agg(*full_aggs, *early_aggs)
    values = _values_with_timing(claims)
    dcounts = values.groupBy(*KEYS).agg(
        *[F.count_if(F.col("_f") == i).alias(n) for i, n in enumerate(DISTINCT_NAMES)],
        *[F.count_if((F.col("_f") == i) & F.col("_early")).alias(f"_b_{n}") for i, n in enumerate(DISTINCT_NAMES)],
    )
    both = lines.join(dcounts, KEYS, "left")
    zero = F.lit(0).cast("bigint")
    types = {f.name: f.dataType for f in lines.schema.fields}
    differs = None
    for n in CLAIM_FEATURES:
        if n in DISTINCT_NAMES:
            a, b = F.coalesce(F.col(n), zero), F.coalesce(F.col(f"_b_{n}"), zero)
        else:
            a, b = _comparable(F.col(n), types[n]), _comparable(F.col(f"_b_{n}"), types[n])
        d = ~a.eqNullSafe(b)
        differs = d if differs is None else (differs | d)
    present = F.col("_b_no_Claims") > 0
    return both.groupBy("Year").agg(
        F.count(F.lit(1)).alias("member_years"),
        F.count_if(present & differs).alias("restated"),
        F.count_if(~present).alias("only_late"),
    )


def _values_with_timing(claims: DataFrame) -> DataFrame:
    """Distinct (member, year, column id, value) rows, each flagged when at
    least one of its lines arrived on time."""
    parts = [
        claims.select(*KEYS, F.lit(i).alias("_f"), F.col(src).alias("_v"), F.col("_on_time"))
        for i, (_, src) in enumerate(DISTINCT_FEATURES)
    ]
    rows = reduce(DataFrame.unionAll, parts).filter(F.col("_v").isNotNull())
    return rows.groupBy(*KEYS, "_f", "_v").agg(F.max(F.col("_on_time").cast("int")).cast("boolean").alias("_early"))


# First instant of the later delivery.
LATER_DELIVERY_FROM = _utc_micros(2026, 1, 1)


def member_year_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed member-year feature table from the initial delivery,
    then merge the later delivery: every member-year with later lines is
    recomputed over all its lines and replaced, new member-years inserted,
    the rest left untouched. Returns the table after the merge.

    Lines are reduced to member-years before the ones with later lines are
    picked, so a member with very many lines never meets in one task.
    """
    claims = decode_claims(inputs.staged_claims(spark, data_dir))
    later_rows = F.unix_micros(F.col("received_at")) >= F.lit(LATER_DELIVERY_FROM)

    def as_map(lines: DataFrame) -> DataFrame:
        return member_year_features(lines).select(
            *KEYS, feature_map(CLAIM_FEATURES).alias("features")
        )

    table = fresh_path(spark, "tables", "member_year_features_keyed")
    merge_keyed(as_map(claims.filter(~later_rows)), table)
    touched = claims.filter(later_rows).select(*KEYS).distinct()
    merge_keyed(as_map(claims).join(touched, KEYS, "left_semi"), table)
    return read_keyed(spark, table, KEYS)


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the jobs above return.

_CLOSE = "CASE Year " + " ".join(
    f"WHEN '{label}' THEN TIMESTAMPTZ '{cal + 1}-04-01 00:00:00+00'"
    for label, cal in SERVICE_YEAR_CALENDAR.items()
) + " END"
LATE_SQL = f"coalesce(received_at >= {_CLOSE}, false)"

LATE_CLAIMS_BY_YEAR_SQL = f"""SELECT Year, count(*) AS claim_lines, count(*) FILTER (WHERE {LATE_SQL}) AS late_lines,
       count(*) FILTER (WHERE {LATE_SQL}) / count(*) AS late_share,
       count(DISTINCT MemberID) FILTER (WHERE {LATE_SQL}) AS member_years_late
FROM claims GROUP BY Year"""


def _restatement_sql() -> str:
    decoded = sqlparts.decoded_claims_cte()
    full = sqlparts.claim_features_cte().replace("claim_features AS", "full_f AS", 1)
    on_time = sqlparts.claim_features_cte("on_time_lines").replace("claim_features AS", "on_time_f AS", 1)
    doubles = {n for n in CLAIM_FEATURES if n.endswith(("_ave", "_stdev"))}

    def cmp(n):
        if n in doubles:
            return f"printf('%.8e', a.{n}) IS DISTINCT FROM printf('%.8e', b.{n})"
        return f"a.{n} IS DISTINCT FROM b.{n}"

    differs = " OR ".join(cmp(n) for n in CLAIM_FEATURES)
    return f"""WITH {decoded},
on_time_lines AS (SELECT * FROM decoded WHERE NOT {LATE_SQL}),
{full}, {on_time}
SELECT a.Year, count(*) AS member_years,
       count(*) FILTER (WHERE b.MemberID IS NOT NULL AND ({differs})) AS restated,
       count(*) FILTER (WHERE b.MemberID IS NULL) AS only_late
FROM full_f a LEFT JOIN on_time_f b ON a.MemberID = b.MemberID AND a.Year = b.Year
GROUP BY a.Year"""


LATE_CLAIMS_FEATURE_RESTATEMENT_SQL = _restatement_sql()
