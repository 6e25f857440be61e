"""Lines that many documents share, kept in one document only.

The lines seen so far live in sorted runs: tables of line digests, sorted and
dealt to buckets by digest, each line with the number of documents that hold
it and the newest of them. Documents come in batches, the newest first. A
batch's lines are merged with each run; those whose fate a run has settled
already are left out, and the others become a run of their own. When a level
has enough runs they are merged into one on the next level, so there are never
many to look through. Runs have the same buckets, so neither merging nor
comparing moves their rows between machines.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.sources.storage import fresh_path, save_bucketed

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5

BATCHES = 4
RUNS_PER_LEVEL = 2

# Lines that make up at least this share of all are joined from a copy on every
# machine. There can't be more than its inverse of them.
FREQUENT_SHARE = 0.001

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without blanks at its ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def line_digest(line: Column) -> Column:
    """128-bit digest of a line's key; null if the key is too short to count."""
    key = line_key(line)
    return F.when(F.length(key) >= LEAST_CHARACTERS, F.unhex(F.md5(key)))


class LineRuns:
    """Levelled sorted runs of (line, docs, newest)."""

    def __init__(self, spark: SparkSession, least_documents: int = LEAST_DOCUMENTS):
        self.spark = spark
        self.least = least_documents
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        save_bucketed(rows, name, fresh_path(self.spark, "lines", "run"), ["line"])
        return name

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def _merged(self, names: list[str]) -> DataFrame:
        def merge(a: DataFrame, b: DataFrame) -> DataFrame:
            b = b.select("line", F.col("docs").alias("_docs"), F.col("newest").alias("_newest"))
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("_docs", F.lit(0))
            newest = F.greatest("newest", "_newest")
            return a.join(b.hint("merge"), "line", "full").select("line", docs.alias("docs"), newest.alias("newest"))

        return reduce(merge, [self.spark.table(name) for name in names])

    def add(self, sightings: DataFrame) -> None:
        """Take in a batch of (line, doc_id) rows. A document's rows must all
        come in one batch; rows that repeat count once."""
        new = sightings.groupBy("line").agg(
            F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("newest")
        )
        for name in (name for level in self.levels for name in level):
            known = self.spark.table(name).where(F.col("docs") >= self.least)
            known = known.select("line", F.col("newest").alias("_newest"))
            settled = (new["line"] == known["line"]) & (known["_newest"] >= new["newest"])
            new = new.join(known.hint("merge"), settled, "left_anti")
        self._place(self._write(new), 0)

    def _place(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(name)
        if len(runs) == RUNS_PER_LEVEL:
            merged = self._write(self._merged(runs))
            self._drop(runs)
            self.levels[level] = []
            self._place(merged, level + 1)

    def shared(self) -> DataFrame:
        """(line, docs, newest) of the lines found in enough documents, written
        to the shared folder. The runs are given up."""
        names = [name for level in self.levels for name in level]
        path = fresh_path(self.spark, "lines", "shared")
        self._merged(names).where(F.col("docs") >= self.least).write.parquet(path)
        self._drop(names)
        self.levels = []
        return self.spark.read.parquet(path)


def _batches(sightings: DataFrame, batches: int) -> list[DataFrame]:
    """Rows by ranges of doc_id of about equal size, the largest ids first."""
    shares = [i / batches for i in range(1, batches)]
    bounds = sightings.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
    bounds = sorted(set(bounds), reverse=True)
    highest, parts = F.lit(True), []
    for bound in bounds:
        parts.append(sightings.where(highest & (F.col("doc_id") > bound)))
        highest = F.col("doc_id") <= bound
    return [*parts, sightings.where(highest)]


def lost_lines(sightings: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, lost): the digests of the lines that each document loses."""
    least = FREQUENT_SHARE * sightings.count()
    frequent = F.broadcast(shared.where(F.col("docs") >= least))
    others = shared.where(F.col("docs") < least)
    rest = sightings.join(frequent.select("line"), "line", "left_anti")
    found = [s.join(t, "line").where(F.col("doc_id") != F.col("newest")) for s, t in ((sightings, frequent), (rest, others))]
    return found[0].unionByName(found[1]).groupBy("doc_id").agg(F.collect_set("line").alias("lost"))


def keep_shared_lines_once(docs: DataFrame, text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Per document n_lines, n_dropped and ``kept``, the text without lines
    that other documents hold too.

    Lines are equal when they are so without blanks at their ends and with A-Z
    as a-z. A line of at least LEAST_CHARACTERS that LEAST_DOCUMENTS documents
    hold stays only in the one with the largest doc_id, there as often as it
    occurs. A null or empty text is one empty line. Rows without a doc_id get
    no row; rows that repeat one each get their own but are one document. An
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("_text")
    )
    digests = F.array_distinct(F.array_compact(F.transform(lines_of(F.col("_text")), line_digest)))
    path = fresh_path(spark, "lines", "sightings")
    rows.select("doc_id", F.explode(digests).alias("line")).write.parquet(path)
    sightings = spark.read.parquet(path)
    runs = LineRuns(spark)
    for batch in _batches(sightings, batches):
        runs.add(batch)
    lost = lost_lines(sightings, runs.shared())
    lines = lines_of(F.col("_text"))
    stays = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("lost", line_digest(x)), F.lit(False)))
    return (
        rows.join(lost, "doc_id", "left")
        .withColumn("_kept", F.when(F.col("lost").isNull(), lines).otherwise(stays))
        .select(
            "doc_id",
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size("_kept")).cast("long").alias("n_dropped"),
            F.array_join("_kept", "\n").alias("kept"),
        )
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    found = keep_shared_lines_once(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
