"""Joins to small tables, per-group top-k and distributed global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task.
BROADCAST_MAX_ROWS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows;
    otherwise ``df`` unchanged, so the join falls back to a shuffle join. The
    check fetches at most ``max_rows + 1`` rows, and a small table is
    broadcast from the rows fetched, so it is not computed twice."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return df


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with their 1-based rank.

    Spark inserts a partial per-group limit before the shuffle for a
    ``row_number() <= k`` filter, so each map task sends at most ``k`` rows per
    group and a group's final task sorts at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_name: str, staging_path: str) -> DataFrame:
    """Dense 1..n row positions in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted, each row keeps its partition id
    and position within the partition, and the sorted copy is written to
    ``staging_path`` so that both passes below read identical partitions. The
    per-partition row counts (one row per partition) give each partition's
    offset.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    sorted_df.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    counts = staged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    # One row per partition, so broadcasting it is bounded by the partition count.
    ranked = staged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(
        rank_name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_offset", "_first")
