"""How many claim lines of a service year are still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.text import utc_date
from claimsight.plans import inputs
from claimsight.specs import SERVICE_YEAR_CALENDAR

VALUATION_DATE = dt.date(2027, 1, 1)
AGES = 36


def unreported_claims_estimate(
    spark: SparkSession, data_dir: str, valuation: dt.date = VALUATION_DATE, ages: int = AGES
) -> DataFrame:
    """Per service year and age in months: the lines received by then, and what
    was to be expected on the first of a month ``valuation``.

    Age 1 is the year's first January. An age that had passed by then keeps its
    count. From there on, each month adds lines in the proportion in which the
    years that were already that old grew in the same month (chain ladder).
    Lines are counted per year and month of receipt first; all that follows
    has one row per year and age.
    """
    received = utc_date("received_at")
    years = spark.createDataFrame(
        [(y, start, 12 * (valuation.year - start) + valuation.month - 1) for y, start in SERVICE_YEAR_CALENDAR.items()],
        "Year string, start int, known_to int",
    )
    monthly = (
        inputs.raw(spark, data_dir, "claims")
        .groupBy("Year", (12 * F.year(received) + F.month(received)).alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(F.broadcast(years.select("Year", "start")), "Year")
        # Lines received before their year began are there from the first month.
        .groupBy("Year", F.greatest(F.lit(1), F.col("month") - 12 * F.col("start")).alias("age_months"))
        .agg(F.sum("lines").alias("lines"))
    )
    grid = years.select("Year", "known_to", F.explode(F.sequence(F.lit(1), F.lit(ages))).alias("age_months"))
    so_far = Window.partitionBy("Year").orderBy("age_months")
    of_year, of_age = Window.partitionBy("Year"), Window.partitionBy("age_months")
    known = F.col("age_months") <= F.col("known_to")
    counted = (
        grid.join(monthly, ["Year", "age_months"], "left")
        .withColumn("actual_lines", F.coalesce(F.sum("lines").over(so_far), F.lit(0)))
        .withColumn("before", F.lag("actual_lines").over(so_far))
        .withColumn("known", known)
    )
    grown = F.sum(F.when(F.col("known"), F.col("actual_lines"))).over(of_age)
    from_lines = F.sum(F.when(F.col("known"), F.col("before"))).over(of_age)
    growth = F.when(from_lines > 0, grown / from_lines).otherwise(1.0)
    last_known = F.coalesce(F.max(F.when(F.col("known"), F.col("actual_lines"))).over(of_year), F.lit(0))
    since = F.product(F.when(F.col("known"), 1.0).otherwise(F.col("growth"))).over(so_far)
    return counted.withColumn("growth", growth).select(
        "Year", "age_months", "known",
        F.when(F.col("known"), F.col("actual_lines")).otherwise(last_known * since).cast("double").alias("estimated_lines"),
        "actual_lines",
    )


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what the job above returns.

_YEARS = ", ".join(
    f"('{y}', {start}, {12 * (VALUATION_DATE.year - start) + VALUATION_DATE.month - 1})"
    for y, start in SERVICE_YEAR_CALENDAR.items()
)

UNREPORTED_CLAIMS_ESTIMATE_SQL = f"""WITH RECURSIVE years AS (SELECT * FROM (VALUES {_YEARS}) t(Year, start, known_to)),
aged AS (
  SELECT Year, 12 * (year(timezone('UTC', received_at)) - start) + month(timezone('UTC', received_at)) AS age
  FROM claims JOIN years USING (Year)),
c AS (
  SELECT y.Year, y.known_to, a, (SELECT count(*) FROM aged WHERE aged.Year = y.Year AND age <= a) AS n
  FROM years y CROSS JOIN range(1, {AGES + 1}) r(a)),
f AS (
  SELECT x.a, CASE WHEN sum(x.n) > 0 THEN sum(z.n) / sum(x.n) ELSE 1 END AS f
  FROM c x JOIN c z ON x.Year = z.Year AND z.a = x.a + 1 AND z.a <= z.known_to GROUP BY x.a),
e AS (
  SELECT Year, a, CAST(n AS DOUBLE) AS estimate FROM c WHERE a = 1
  UNION ALL
  SELECT c.Year, c.a, CASE WHEN c.a <= c.known_to THEN c.n ELSE e.estimate * coalesce(f.f, 1) END
  FROM e JOIN c ON c.Year = e.Year AND c.a = e.a + 1 LEFT JOIN f ON f.a = e.a)
SELECT Year, CAST(a AS INTEGER) AS age_months, a <= known_to AS known, estimate AS estimated_lines, n AS actual_lines
FROM c JOIN e USING (Year, a)"""
