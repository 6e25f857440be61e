"""Exact duplicates found through an extendible-hash index of distinct texts.

The index has one entry per distinct text: a 64-bit key of the text, its
digest, the smallest document id that holds it and how many documents do. A
directory maps the leading bits of the keys to buckets: it starts with one
bucket and doubles wherever a bucket holds more entries than it may, so every
bucket is a range of keys that one task writes and looks after. Different
texts with one key form a chain inside their bucket.

Entries come from grouping on the key and the text itself, so Spark compares
the bytes, and copies meet as soon as they are in one task: a text that a
third of all documents share costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.sources.storage import fresh_path

# White space that is not already one single space.
UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# The directory never looks at more leading bits than this, which bounds it to
# 65,536 entries; a bucket that is still too full then keeps all its entries.
DIRECTORY_BITS = 16
BUCKET_ENTRIES = 1_000_000


def even_text(text: str):
    """Column ``text`` with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), UNEVEN_BLANKS, " ")


def split_buckets(load: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> dict[int, int]:
    """Bucket of every ``bits``-bit key prefix, given the entries under each.

    Buckets are numbered by their first prefix. Starting from one bucket for
    all keys, a bucket with more than ``capacity`` entries splits on its next
    bit until it fits or no bit is left.
    """
    before = [0]
    for prefix in range(1 << bits):
        before.append(before[-1] + load.get(prefix, 0))
    directory, open_buckets = {}, [(0, 1 << bits)]
    while open_buckets:
        first, end = open_buckets.pop()
        if before[end] - before[first] > capacity and end - first > 1:
            half = (first + end) // 2
            open_buckets += [(first, half), (half, end)]
        else:
            directory.update(dict.fromkeys(range(first, end), first))
    return directory


def _prefix(key: str):
    return F.shiftrightunsigned(F.col(key), 64 - DIRECTORY_BITS).cast("int")


def build_index(docs: DataFrame, text: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of ``docs`` (doc_id and ``text``), written to the shared
    folder and read back: bucket, key, chain (position among texts that share
    the key), text_sha256, keep_id, group_size."""
    spark = docs.sparkSession
    entries = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", even_text(text).alias("content"))
        .groupBy(F.xxhash64("content").alias("key"), "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    path = fresh_path(spark, "exact", "entries")
    entries.write.parquet(path)
    entries = spark.read.parquet(path)
    load = {r[0]: r[1] for r in entries.groupBy(_prefix("key")).count().collect()}
    directory = spark.createDataFrame(
        list(split_buckets(load, capacity).items()), "prefix int, bucket int"
    )
    chain = Window.partitionBy("bucket", "key").orderBy("keep_id")
    index = (
        entries.withColumn("prefix", _prefix("key"))
        .join(F.broadcast(directory), "prefix")
        .repartition("bucket")
        .withColumn("chain", F.row_number().over(chain))
        .select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size")
    )
    path = fresh_path(spark, "exact", "index")
    index.write.parquet(path)
    return spark.read.parquet(path)


def look_up(docs: DataFrame, index: DataFrame, text: str = "text") -> DataFrame:
    """Each document with its group in ``index``: doc_id, keep_id, group_size,
    kept, text_sha256. A document that the index lacks stands alone."""
    content = even_text(text)
    own = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64(content).alias("key"), F.sha2(content, 256).alias("text_sha256")
    )
    groups = index.where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    return own.join(groups, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document with the document that stays for its text.

    Texts are equal when their bytes are equal after each run of white space
    became one space. A null text is an empty one, so all of these form one
    group. Rows without a doc_id get no row. Rows that repeat a doc_id each
    get one and count each in group_size. An empty table gives an empty
    result. Other columns of ``docs`` are not read.
    """
    return look_up(docs, build_index(docs, text), text)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text a smaller doc_id also has.
    Rows without a doc_id stay."""
    found = exact_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
