"""Deliveries of headed CSV files, loaded into typed tables and reconciled.

Each load writes one Parquet table per delivered file to a new folder, in the
layout that every job reads, and ends with a count of what each column holds.
A load counts once that has been written: one that stops half way is never
picked up, and the next load takes its place. Earlier loads stay readable for
jobs that still run on them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.sources.storage import matching_paths, work_path
from claimsight.sources.tables import read_table, table_path
from claimsight.specs import SCHEMAS

COUNTS = "column_counts"


def column_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column, text compared
    exactly.

    One pass over the table: each row gives one value per column, equal values
    meet on the map side, and what is left is counted by column.
    """

    def text(field: T.StructField):
        # Two instants can look alike in a zone that changes its clocks.
        c = F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
        return F.struct(F.lit(field.name).alias("column_name"), c.cast("string").alias("value"))

    values = df.select(F.inline(F.array(*[text(f) for f in df.schema.fields])))
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    # A table without rows still has its columns.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    none = F.lit(0).cast("bigint")
    return names.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        *[F.coalesce(c, none).alias(c) for c in ("rows", "nulls", "distinct_values")],
    )


def _loads(spark: SparkSession, csv_dir: str) -> str:
    return work_path(spark, "loaded", "delivery", csv_dir)


def loaded_folder(spark: SparkSession, csv_dir: str) -> str | None:
    """Folder of the newest finished load of ``csv_dir``, which any job takes
    as its ``data_dir``; None if there is none."""
    done = matching_paths(spark, f"{_loads(spark, csv_dir)}/*/{COUNTS}.parquet/_SUCCESS")
    return max(done).rsplit("/", 2)[0] if done else None


def load_csv_delivery(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the nine tables from headed CSV and return the counts of every
    column: table_name, column_name, rows, nulls, distinct_values.

    Columns are taken by name. Member ids become numbers and received_at an
    instant, in UTC where the text names no zone; all other columns stay text
    exactly as delivered. An empty field is NULL.
    """
    last = loaded_folder(spark, csv_dir)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 0
    folder = f"{_loads(spark, csv_dir)}/{number:012d}-{uuid.uuid4().hex}"
    counts = []
    for name, schema in SCHEMAS.items():
        path = table_path(folder, name)
        read_table(spark, csv_dir, name, "csv").write.parquet(path)
        counts.append(column_counts(spark.read.schema(schema).parquet(path), name))
    path = table_path(folder, COUNTS)
    # The tables are counted in tasks of their own; only the counts meet in one.
    reduce(DataFrame.unionByName, counts).repartition(1).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Reference SQL over the raw tables, stating what a load of them returns.


def _counts_sql(table: str, field: T.StructField) -> str:
    value = f"nullif({field.name}, '')" if isinstance(field.dataType, T.StringType) else field.name
    return f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS "rows",
       count(*) - count({value}) AS nulls, count(DISTINCT {value}) AS distinct_values FROM {table}"""


LOAD_CSV_DELIVERY_SQL = "\nUNION ALL\n".join(
    _counts_sql(table, field) for table, schema in SCHEMAS.items() for field in schema.fields
)
