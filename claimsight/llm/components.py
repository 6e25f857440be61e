"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.sources.storage import fresh_path


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(directed: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node ``a`` to the smallest of them and ``a``:
    those larger than ``a``, or all (``directed`` then only leads downwards)."""
    lowest = directed.groupBy("a").agg(F.min("b").alias("low"))
    tied = directed.join(lowest, "a").withColumn("low", F.least("a", "low"))
    if larger:
        return tied.where("b > a").select(F.col("low").alias("a"), "b").distinct()
    return (
        tied.select("low", "b")
        .unionAll(lowest.select(F.col("low"), F.col("a").alias("b")))
        .where("low < b")
        .select(F.col("low").alias("a"), "b")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every node of ``edges`` (columns a and b);
    component_id is the smallest id that can be reached.

    Each pass first ties every node's larger neighbours, then its smaller
    ones, to the smallest neighbour, and writes the new edges to the shared
    folder. Passes grow with the logarithm of the graph's size. When the edges
    no longer change, each component is a star around its smallest id.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = fresh_path(spark, "components", "edges")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = None
    while (seen := state(now)) != before:
        before = seen
        large = _stars(_both_ways(now), larger=True)
        now = written(_stars(large.select(F.col("b").alias("a"), F.col("a").alias("b")), larger=False))
    nodes = now.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
    return nodes.unionAll(now.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct())
