"""Which features are distributed differently in the year to be scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.plans.features import _MATRIX, matrix_wide
from claimsight.specs import MODEL_FEATURES

# A sketch of this size errs by less than 0.002 of all ranks. Its quantiles are
# read at so many evenly spread ranks, which adds half a step at most.
SKETCH_SIZE = 4000
STEPS = 1000


def distribution_shift(rows: DataFrame, features: list[str], side: str) -> DataFrame:
    """Per feature its non-NULL values where ``side`` is 1 and where it is 0,
    and the largest difference, over all numbers x, between the shares of the
    two sides' values that are at most x.

    One pass builds a mergeable quantile sketch per feature and side. All that
    follows works on STEPS quantiles of each, however many rows there are.
    """
    values = {name: F.col(name).cast("double") for name in features}
    sketched = rows.groupBy(side).agg(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.count(c).alias("n"),
                    F.when(F.count(c) > 0, F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE))).alias("sketch"),
                )
                for name, c in values.items()
            ]
        ).alias("found")
    )
    is_one = F.col(side) == 1
    ranks = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    sides = sketched.select(side, F.inline("found"))
    counts = sides.groupBy("column_name").agg(
        F.sum(F.when(is_one, F.col("n")).otherwise(0)).alias("ones"),
        F.sum(F.when(is_one, 0).otherwise(F.col("n"))).alias("zeros"),
    )
    quantiles = sides.where("n > 0").select(
        "column_name",
        F.when(is_one, 1).otherwise(-1).alias("step"),
        F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("x"),
    )
    up_to_x = Window.partitionBy("column_name").orderBy("x")
    gaps = (
        quantiles.groupBy("column_name", "x").agg(F.sum("step").alias("step"))
        .select("column_name", F.abs(F.sum("step").over(up_to_x)).alias("gap"))
        .groupBy("column_name").agg((F.max("gap") / STEPS).alias("shift"))
    )
    both = (F.col("ones") > 0) & (F.col("zeros") > 0)
    return counts.join(gaps, "column_name", "left").select(
        "column_name", "ones", "zeros", F.when(both, F.col("shift")).alias("shift")
    )


def feature_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each model feature between the training years and the year to
    be scored."""
    shift = distribution_shift(matrix_wide(spark, data_dir, staged=False), MODEL_FEATURES, "trainset")
    return shift.withColumnsRenamed({"ones": "training_values", "zeros": "scoring_values"})


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating the exact result; the sketches may
# err by up to 0.01 in ``shift``.

FEATURE_DISTRIBUTION_SHIFT_SQL = f"""{_MATRIX},
v AS (UNPIVOT (SELECT trainset, {', '.join(f'CAST({n} AS DOUBLE) AS {n}' for n in MODEL_FEATURES)} FROM matrix)
      ON COLUMNS(* EXCLUDE trainset) INTO NAME column_name VALUE x),
t AS (SELECT column_name, count(*) FILTER (WHERE trainset = 1) AS ones, count(*) FILTER (WHERE trainset = 0) AS zeros
      FROM v GROUP BY ALL),
x AS (SELECT column_name, x, count(*) FILTER (WHERE trainset = 1) AS one, count(*) FILTER (WHERE trainset = 0) AS zero
      FROM v GROUP BY ALL),
g AS (SELECT column_name, abs(sum(one) OVER w / ones - sum(zero) OVER w / zeros) AS gap
      FROM x JOIN t USING (column_name) WINDOW w AS (PARTITION BY column_name ORDER BY x)),
names AS (SELECT unnest([{', '.join(f"'{n}'" for n in MODEL_FEATURES)}]) AS column_name)
SELECT column_name, coalesce(any_value(ones), 0) AS training_values, coalesce(any_value(zeros), 0) AS scoring_values,
       CASE WHEN any_value(ones) > 0 AND any_value(zeros) > 0 THEN max(gap) END AS shift
FROM names LEFT JOIN t USING (column_name) LEFT JOIN g USING (column_name) GROUP BY column_name"""
