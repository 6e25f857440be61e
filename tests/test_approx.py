"""Approximate jobs against exact brute-force answers within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsight.functions.text import top_coded
from claimsight.plans import approx, inputs

from comparing import data_dir

ODD = data_dir("odd")


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 1.0)


def test_distinct_providers_and_vendors(spark):
    got = approx.approx_distinct_providers_member_year(spark, ODD)
    exact = inputs.raw(spark, ODD, "claims").groupBy("MemberID", "Year").agg(
        F.count_distinct("ProviderID").alias("p"), F.count_distinct("Vendor").alias("v")
    )
    rows = got.join(exact, ["MemberID", "Year"], "full").collect()
    assert len(rows) == exact.count() == got.count()
    assert all(_within(r["approx_providers"], r["p"]) and _within(r["approx_vendors"], r["v"]) for r in rows)


def test_members_by_specialty(spark):
    got = {(r["Year"], r["Specialty"]): r["approx_members"] for r in approx.approx_members_by_specialty(spark, ODD).collect()}
    claims = inputs.raw(spark, ODD, "claims")
    exact = claims.groupBy("Year", "Specialty").agg(F.count_distinct("MemberID").alias("m")).collect()
    standard = {k for k in got}
    for r in exact:
        key = (r["Year"], r["Specialty"])
        if key in standard:
            assert _within(got[key], r["m"])
    assert all(s is not None and s == s.strip() for _, s in got)


def test_pay_delay_quantiles(spark):
    rows = approx.approx_pay_delay_quantiles(spark, ODD).collect()
    claims = inputs.raw(spark, ODD, "claims").select("Year", top_coded("PayDelay", 162).alias("d"))
    for r in rows:
        values = sorted(x["d"] for x in claims.filter((F.col("Year") == r["Year"]) & F.col("d").isNotNull()).collect())
        n = len(values)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i for i, v in enumerate(values) if v == est]
            exact = values[min(n - 1, int(q * n))]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks) or abs(est - exact) <= 0.1 * abs(exact)


def test_heavy_providers(spark):
    got = {(r["Year"], r["ProviderID"]): r["est_lines"] for r in approx.approx_heavy_provider_lines(spark, ODD).collect()}
    claims = inputs.raw(spark, ODD, "claims").filter(F.col("ProviderID").isNotNull())
    totals = dict(claims.groupBy("Year").count().collect())
    for r in claims.groupBy("Year", "ProviderID").count().collect():
        n, key = totals[r["Year"]], (r["Year"], r["ProviderID"])
        if r["count"] >= 0.005 * n:
            assert key in got
        if r["count"] < 0.004 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - r["count"]) <= 0.001 * n
