"""SQL text fragments used to state job results in plain SQL.

They build the reference SQL kept beside each job from the same vocabularies
and band maps the jobs use, in a dialect both DuckDB and Spark SQL accept.
"""

from __future__ import annotations

from claimsight.specs import (
    AGE_INDICATORS,
    CHARLSON_BANDS,
    DISTINCT_FEATURES,
    DSFS_BANDS,
    LOS_BANDS,
    PAY_DELAY_CAP,
    SEX_INDICATORS,
    SLOT_TABLES,
)

INTEGER_TEXT = r"'\s*[+-]?[0-9]+\s*'"


def q(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def int_text(col: str, type_: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({col}, {INTEGER_TEXT}) THEN TRY_CAST({col} AS {type_}) END"


def top_coded(col: str, cap: int) -> str:
    return f"CASE WHEN {col} = {q(f'{cap}+')} THEN {cap} ELSE {int_text(col)} END"


def bands(col: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {q(k)} THEN {v}" for k, v in mapping.items())
    return f"CASE {col} {whens} END"


def decoded_claims_cte(source: str = "claims") -> str:
    return f"""decoded AS (
  SELECT MemberID, ProviderID, Vendor, PCP, Year, Specialty, PlaceSvc, PayDelay,
         LengthOfStay, DSFS, PrimaryConditionGroup, CharlsonIndex, ProcedureGroup,
         CAST({int_text('SupLOS', 'SMALLINT')} AS SMALLINT) AS SupLOS, received_at,
         {top_coded('PayDelay', PAY_DELAY_CAP)} AS PayDelayI,
         {bands('DSFS', DSFS_BANDS)} AS dsfsI,
         {bands('CharlsonIndex', CHARLSON_BANDS)} AS CharlsonIndexI,
         {bands('LengthOfStay', LOS_BANDS)} AS LengthOfStayI
  FROM {source}
)"""


def _stdev(col: str) -> str:
    return (
        f"CASE WHEN count(*) = 1 THEN 0.0 WHEN count({col}) >= 2 "
        f"THEN stddev_samp({col}) END"
    )


def summary_aggregates() -> str:
    parts = ["count(*) AS no_Claims"]
    parts += [f"count(DISTINCT {src}) AS {name}" for name, src in DISTINCT_FEATURES]
    for col, prefix in (("PayDelayI", "PayDelay"), ("LengthOfStayI", "LOS")):
        parts += [
            f"max({col}) AS {prefix}_max",
            f"min({col}) AS {prefix}_min",
            f"CAST(avg({col}) AS DOUBLE) AS {prefix}_ave",
            f"{_stdev(col)} AS {prefix}_stdev",
        ]
        if prefix == "LOS":
            parts += [
                "count(*) FILTER (WHERE LengthOfStay IS NULL AND SupLOS = 0) AS LOS_TOT_UNKNOWN",
                "count(*) FILTER (WHERE LengthOfStay IS NULL AND SupLOS = 1) AS LOS_TOT_SUPRESSED",
                "count(*) FILTER (WHERE LengthOfStay IS NOT NULL) AS LOS_TOT_KNOWN",
            ]
    parts += [
        "max(dsfsI) AS dsfs_max",
        "min(dsfsI) AS dsfs_min",
        "max(dsfsI) - min(dsfsI) AS dsfs_range",
        "CAST(avg(dsfsI) AS DOUBLE) AS dsfs_ave",
        f"{_stdev('dsfsI')} AS dsfs_stdev",
        "max(CharlsonIndexI) AS CharlsonIndexI_max",
        "min(CharlsonIndexI) AS CharlsonIndexI_min",
        "CAST(avg(CharlsonIndexI) AS DOUBLE) AS CharlsonIndexI_ave",
        "max(CharlsonIndexI) - min(CharlsonIndexI) AS CharlsonIndexI_range",
        f"{_stdev('CharlsonIndexI')} AS CharlsonIndexI_stdev",
    ]
    return ",\n  ".join(parts)


def slot_aggregates(kind: str) -> str:
    col, prefix, slots = SLOT_TABLES[kind]
    parts = []
    for i, v in enumerate(slots, start=1):
        cond = f"{col} IS NULL" if v is None else f"{col} = {q(v)}"
        parts.append(f"count(*) FILTER (WHERE {cond}) AS {prefix}{i}")
    return ",\n  ".join(parts)


def claim_features_cte(source: str = "decoded") -> str:
    aggs = [summary_aggregates()] + [slot_aggregates(k) for k in ("condition", "specialty", "procedure", "place")]
    return f"""claim_features AS (
  SELECT MemberID, Year,
  {(',' + chr(10) + '  ').join(aggs)}
  FROM {source}
  GROUP BY MemberID, Year
)"""


def feature_map(names: list[str], fill: float | None = None) -> str:
    values = []
    for n in names:
        v = f"CAST({n} AS DOUBLE)"
        if fill is not None:
            v = f"coalesce({v}, {fill})"
        values.append(v)
    keys = ", ".join(q(n) for n in names)
    return f"MAP([{keys}], [{', '.join(values)}])"


def demographics_select(source: str = "members") -> str:
    cols = []
    for name, v in AGE_INDICATORS:
        cond = "AgeAtFirstClaim IS NULL" if v is None else f"AgeAtFirstClaim = {q(v)}"
        cols.append(f"CAST(coalesce({cond}, false) AS INTEGER) AS {name}")
    for name, v in SEX_INDICATORS:
        cond = "Sex IS NULL" if v is None else f"Sex = {q(v)}"
        cols.append(f"CAST(coalesce({cond}, false) AS INTEGER) AS {name}")
    return f"SELECT MemberID, {', '.join(cols)} FROM {source}"


def spine_cte() -> str:
    ct = f"CAST({int_text('ClaimsTruncated', 'SMALLINT')} AS SMALLINT)"
    days = f"CAST({int_text('DaysInHospital', 'SMALLINT')} AS SMALLINT)"
    return f"""spine AS (
  SELECT MemberID AS MemberID_mm, 'Y1' AS YEAR_mm, {ct} AS ClaimsTruncated, {days} AS DaysInHospital, 1 AS trainset FROM days_y2
  UNION ALL
  SELECT MemberID, 'Y2', {ct}, {days}, 1 FROM days_y3
  UNION ALL
  SELECT MemberID, 'Y3', {ct}, CAST(NULL AS SMALLINT), 0 FROM days_y4
)"""


def month_features_cte(name: str, table: str, value_col: str, cap: int, prefix: str, months: str) -> str:
    v = top_coded(value_col, cap)
    return f"""{name} AS (
  SELECT MemberID, Year, max({v}) AS {prefix}_max, min({v}) AS {prefix}_min,
         CAST(avg({v}) AS DOUBLE) AS {prefix}_ave, count(*) AS {months}
  FROM {table} GROUP BY MemberID, Year
)"""


