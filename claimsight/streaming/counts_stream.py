"""Monthly prescription and lab-test counts arriving as two streams.

Both streams are typed, decoded and unioned into one stream tagged by source,
and one stateful streaming aggregation per (member, year) keeps the drug and
lab summaries. Every aggregate (max, min, mean, conditional counts) is one
Spark keeps in its checkpointed state store, so restarts neither lose nor
double-count rows. In update mode each batch emits the changed member-years,
which replace their rows in a keyed result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.text import top_coded
from claimsight.operators.merge import read_keyed
from claimsight.plans import sqlparts
from claimsight.sources.storage import work_path
from claimsight.specs import DRUG_COUNT_CAP, DRUG_COUNT_SCHEMA, LAB_COUNT_CAP, LAB_COUNT_SCHEMA
from claimsight.streaming.sinks import run_upserts, table_stream_path

KEYS = ["MemberID", "Year"]
RESULT_COLUMNS = [
    "MemberID", "Year",
    "drugCount_max", "drugCount_min", "drugCount_ave", "drugcount_months",
    "labCount_max", "labCount_min", "labCount_ave", "labcount_months",
]


def counts_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def monthly_summaries(drugs: DataFrame, labs: DataFrame) -> DataFrame:
    """Union of the two streams reduced to member-year drug and lab summaries."""
    d = drugs.select(
        "MemberID", "Year",
        F.lit("drug").alias("source"),
        top_coded("DrugCount", DRUG_COUNT_CAP).alias("drug"),
        F.lit(None).cast("int").alias("lab"),
    )
    lab = labs.select(
        "MemberID", "Year",
        F.lit("lab").alias("source"),
        F.lit(None).cast("int").alias("drug"),
        top_coded("LabCount", LAB_COUNT_CAP).alias("lab"),
    )
    src = F.col("source")
    return d.unionByName(lab).groupBy(*KEYS).agg(
        F.max("drug").alias("drugCount_max"),
        F.min("drug").alias("drugCount_min"),
        F.avg("drug").cast("double").alias("drugCount_ave"),
        F.count_if(src == "drug").alias("_drug_rows"),
        F.max("lab").alias("labCount_max"),
        F.min("lab").alias("labCount_min"),
        F.avg("lab").cast("double").alias("labCount_ave"),
        F.count_if(src == "lab").alias("_lab_rows"),
    )


def finish(summaries: DataFrame) -> DataFrame:
    """Row counts are NULL, not 0, for a table with no rows for the pair."""
    return summaries.select(
        *KEYS,
        "drugCount_max", "drugCount_min", "drugCount_ave",
        F.when(F.col("_drug_rows") > 0, F.col("_drug_rows")).alias("drugcount_months"),
        "labCount_max", "labCount_min", "labCount_ave",
        F.when(F.col("_lab_rows") > 0, F.col("_lab_rows")).alias("labcount_months"),
    )


def stream_monthly_counts(drugs: DataFrame, labs: DataFrame, out_dir: str) -> str:
    """Run the two count streams until the available input is consumed;
    returns the keyed result table's path."""
    table = f"{out_dir}/table"
    run_upserts(finish(monthly_summaries(drugs, labs)), table, f"{out_dir}/checkpoint")
    return table


def monthly_counts_stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-year drug and lab summaries from the two monthly count streams."""
    out_dir = work_path(spark, "streams", "monthly_counts", data_dir)
    drugs = counts_source(spark, table_stream_path(spark, data_dir, "drug_count"), DRUG_COUNT_SCHEMA)
    labs = counts_source(spark, table_stream_path(spark, data_dir, "lab_count"), LAB_COUNT_SCHEMA)
    table = stream_monthly_counts(drugs, labs, out_dir)
    return read_keyed(spark, table, KEYS).select(*RESULT_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL over the raw tables: the final state of the stream.

MONTHLY_COUNTS_STREAM_FEATURES_SQL = f"""WITH {sqlparts.month_features_cte(
    "d", "drug_count", "DrugCount", DRUG_COUNT_CAP, "drugCount", "drugcount_months")},
{sqlparts.month_features_cte("l", "lab_count", "LabCount", LAB_COUNT_CAP, "labCount", "labcount_months")}
SELECT coalesce(d.MemberID, l.MemberID) AS MemberID, coalesce(d.Year, l.Year) AS Year,
       d.drugCount_max, d.drugCount_min, d.drugCount_ave, d.drugcount_months,
       l.labCount_max, l.labCount_min, l.labCount_ave, l.labcount_months
FROM d FULL OUTER JOIN l ON d.MemberID = l.MemberID AND d.Year = l.Year"""
