"""Readers that take columns by name with a declared schema.

Parquet is read with the declared schema, which Spark resolves by column name:
extra columns are never read (column pruning reaches the scan) and a missing
column reads as NULL. Headered CSV is read as text and each declared column is
then picked by name and converted, so the physical column order never matters.

A quoted CSV field may hold commas, line breaks and doubled quotes. Where a
record ends can then only be told from the start of its file, so one task reads
a file: a large table should come as a folder of files. Where records end in
CR LF, a CR LF inside a field reads as LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.text import int_text
from claimsight.specs import SCHEMAS


# How fields are quoted and spaces kept, in files read and written alike.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# An instant that names its zone.
_ZONED = r"(?i)(z|utc|[+-][0-9]{2}:?[0-9]{2})$"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder holding one file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _instant(text: Column) -> Column:
    """Text as an instant, in UTC unless it names a zone; else NULL."""
    zone = F.when(text.rlike(_ZONED), "").when(text.contains(":"), "Z").otherwise(" 00:00:00Z")
    return F.concat(text, zone).try_cast("timestamp")


def _convert(name: str, type_: T.DataType):
    c = F.col(name)
    if isinstance(type_, T.StringType):
        return c.alias(name)
    if isinstance(type_, (T.LongType, T.IntegerType, T.ShortType)):
        return int_text(c, type_.simpleString()).alias(name)
    if isinstance(type_, T.TimestampType):
        return _instant(c.cast("string")).alias(name)
    return c.try_cast(type_).alias(name)


def cast_columns(df: DataFrame, types: dict[str, T.DataType | str]) -> DataFrame:
    """Convert the named columns in place; text that does not parse becomes
    NULL (integers only from integer text), never an error."""
    converted = {}
    for name, type_ in types.items():
        t = T._parse_datatype_string(type_) if isinstance(type_, str) else type_
        converted[name] = _convert(name, t)
    return df.withColumns(converted)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet file or folder, columns resolved by name against ``schema``."""
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV: every field read as text (an empty field is NULL), then
    each declared column taken by its header name and converted."""
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .options(**CSV_FORMAT)
        .csv(path)
    )
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(_convert(src, f.dataType).alias(f.name))
    return raw.select(*cols)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Table ``name`` from ``data_dir`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")
