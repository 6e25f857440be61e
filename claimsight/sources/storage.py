"""Writes to shared storage: staged copies, exports and catalog tables.

Every job that writes takes its folder from ``spark.checkpoint.dir``, the
shared location the cluster names for lineage cuts, so executors on any host
can read what another wrote. Exports overwrite, so a rerun after a failure
replaces partial output instead of adding to it; staged copies are new folders.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimsight.sources.tables import CSV_FORMAT


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder: ``spark.checkpoint.dir`` (or the
    checkpoint folder set on the context), else a folder inside the catalog's
    warehouse, which is shared storage by the same token."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return path.rstrip("/")


def work_path(spark: SparkSession, kind: str, name: str, source: str | None = None) -> str:
    """A stable path under the shared folder for output ``name`` of ``kind``.
    When ``source`` is given its digest is part of the path, so copies of
    different inputs never overwrite each other."""
    suffix = ""
    if source is not None:
        suffix = "-" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/claimsight/{kind}/{name}{suffix}"


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A path under the shared folder that no other call returns, so a write to
    it never replaces files that an unread result still needs."""
    return f"{work_path(spark, kind, name)}-{uuid.uuid4().hex}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern, on any file system that
    Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet copy of ``df`` to a new folder under ``path`` and
    continue from it.

    Reading back that exact folder cuts the lineage, so a lost executor later
    recomputes from the copy rather than the raw source. Earlier copies stay,
    so results that haven't been read yet keep their files.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet export and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(
    df: DataFrame, path: str, header: bool = True, single_file: bool = False
) -> DataFrame:
    """Overwrite a CSV export and return it read back with ``df``'s schema.

    ``single_file`` coalesces to one part file; it runs the last stage as one
    task, so it is meant for small extracts only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .options(**CSV_FORMAT)
        .csv(path)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .option("header", header)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .options(**CSV_FORMAT)
        .csv(path)
    )


def save_bucketed(df: DataFrame, name: str, path: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Catalog table ``name`` at ``path`` with its rows dealt to buckets by
    ``keys``, one sorted file each, read back from the catalog.

    Tables with the same keys and number of buckets join and group on these
    keys without a shuffle. The number defaults to the session's shuffle
    partitions. An earlier table of that name is replaced.

    Don't group or deduplicate a union of such tables as it is: Spark 4.1 then
    leaves out the shuffle that this needs, and equal keys stay apart. Join
    them instead.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(buckets, *keys)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .saveAsTable(name)
    )
    return spark.table(name)


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` (stored at ``path`` when given)
    and return the table read back from the catalog."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
