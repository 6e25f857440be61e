"""Near duplicates by b-bit MinHash.

A document's set holds its distinct word shingles as 64-bit hashes. The least
values of 128 hash functions over the set give 32 bands of four; documents
that agree in a band are candidates. Of each least value only the low four
bits are kept, packed into 64 bytes: equal groups of four bits, less those
that agree by chance, estimate the similarity, and candidates far below the
threshold end there. All others are compared on their full sets.

Work follows the number of documents, not of pairs:

* Documents with one and the same set are one class from the start, so copies
  cost nothing further.
* In each band, every class is first compared with the smallest and the largest
  id only. That joins most groups at once.
* Where a band's members still lie in different components, those outside the
  largest one are compared with all members, in tasks that hold two blocks of
  members each and return no more links than members, since a link inside a
  component adds nothing.

At a similarity of exactly 0.8 the bands miss a pair with a probability of
(1 - 0.8^4)^32, about 5 in 100 million; above it, less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.batches import groups
from claimsight.llm.components import components
from claimsight.llm.words import mix, word_blocks
from claimsight.sources.storage import fresh_path

HASHES = 128
BAND_ROWS = 4
KEPT_BITS = 4
PERCENT = 80
# Candidates with a lower estimate aren't compared: five standard deviations
# of the estimate below the threshold.
LOWEST_ESTIMATE = 0.6
# Members of a band that one task compares with as many others.
BLOCK_MEMBERS = 512

_NIBBLE = np.uint64(0x1111111111111111)


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    odd = draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd, draw.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``words``-word shingles as sorted hashes. A
    text with fewer words has its whole sequence as one; one without words has
    none."""
    for block in word_blocks(column):
        h = block.hashes
        rolled = h.copy()
        for k in range(1, words):
            rolled = mix(rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[k:]) if len(h) > k else rolled[:0]
        for start, end in zip(block.offsets[:-1], block.offsets[1:]):
            if end - start >= words:
                yield np.unique(rolled[start : end - words + 1])
            elif end > start:
                whole = np.array([end - start], np.uint64)
                for k in range(start, end):
                    whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + h[k : k + 1])
                yield whole
            else:
                yield h[:0]


def least_values(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    factor, shift = _functions()
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(least, (high[at : at + 4096, None] * factor + shift).min(axis=0), out=least)
    return least


def packed_bits(least: np.ndarray) -> bytes:
    """The low four bits of each least value, two to a byte."""
    low = (least & np.uint32(15)).astype(np.uint8)
    return (low[::2] | (low[1::2] << 4)).tobytes()


def estimates(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature to others, corrected for
    bits that agree by chance."""
    x = own ^ others
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differ = np.bitwise_count(x & _NIBBLE).sum(axis=-1, dtype=np.int64)
    chance = 0.5**KEPT_BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def alike(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets share ``percent`` of their union, exactly."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    both = int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _describe(words: int):
    """Per document the size and digest of its set, its bands and its packed bits."""
    salts = np.arange(HASHES // BAND_ROWS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, bits = [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                if not len(s):
                    digests.append(None), bands.append(None), bits.append(None)
                    continue
                spread = mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                digests.append(np.array([s.sum(), spread.sum(), len(s)], np.uint64).tobytes())
                least = least_values(s)
                band = salts
                for column in least.reshape(-1, BAND_ROWS).T:
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(band.view(np.int64))
                bits.append(packed_bits(least))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "bits"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"]
            )

    return run


def _confirm(percent: int):
    """Keeps the pairs whose full sets are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("left", "right")
            ]
            good = [alike(x, y, percent) for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def link_members(apart: dict, others: dict, percent: int) -> list[tuple[int, int]]:
    """Pairs of components that a link from the members ``apart`` to ``others``
    joins, as few as needed. Both hold lists of equal length: component_id, bits
    and shingles."""
    root = {p: p for p in [*apart["component_id"], *others["component_id"]]}

    def find(p):
        while root[p] != p:
            root[p] = p = root[root[p]]
        return p

    bits = np.array([np.frombuffer(x, np.uint64) for x in others["bits"]])
    sets = [np.frombuffer(x, np.uint64) for x in others["shingles"]]
    links = []
    for part, own_bits, shingles in zip(*(apart[k] for k in ("component_id", "bits", "shingles"))):
        near = np.flatnonzero(estimates(np.frombuffer(own_bits, np.uint64), bits) >= LOWEST_ESTIMATE)
        shingles = np.frombuffer(shingles, np.uint64)
        for j in near:
            other = others["component_id"][j]
            p, q = find(part), find(other)
            if p != q and alike(shingles, sets[j], percent):
                root[p] = q
                links.append((part, other))
    return links


def _link_blocks(percent: int):
    """Rows arrive sorted by task; the members of one task are held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches, "task"):
            apart = rows["apart"]
            found = link_members(
                rows.filter(apart).to_pydict(), rows.filter(pc.invert(apart)).to_pydict(), percent
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT, text: str = "text") -> DataFrame:
    """Every document with its group of near duplicates: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to), kept (whether that
    is the document itself).

    Words are runs without ASCII white space, A-Z lower-cased. Two documents
    are linked when their shingle sets share ``percent`` of their union.
    A document without words, or with a null text, is linked with nothing.
    Rows without a doc_id get no row. Rows that repeat a doc_id count as one
    document and each get a row. An empty table gives an empty result. Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, "near", name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    source = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    described = written(
        source.mapInArrow(
            _describe(words), "doc_id long, n_shingles long, digest binary, bands array<long>, bits binary"
        ),
        "described",
    )
    # One row per distinct set, named by its smallest document.
    classes = written(
        described.where("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "bands", "bits")).alias("x"))
        .select(F.col("x.doc_id").alias("id"), "digest", "x.bands", "x.bits"),
        "classes",
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = written(
        members.groupBy("band")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n"),
             F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("membership"))
        .where("n > 1"),
        "bands",
    )
    # Bands with the same members need one comparison only.
    shared = shared.groupBy("low", "high", "n", "membership").agg(F.min("band").alias("band"))
    in_bands = written(members.join(shared.drop("membership"), "band"), "members")
    pairs = (
        in_bands.where("id != low").select(F.col("low").alias("a"), F.col("id").alias("b"))
        .unionAll(in_bands.where("id != low and id != high").select(F.col("id").alias("a"), F.col("high").alias("b")))
        .distinct()
    )
    # Full sets of the classes that have any candidate; these are too many to
    # broadcast on a large table, so the join is the same at every size.
    wanted = in_bands.select("id").distinct()
    sets = written(
        source.join(wanted.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_sets(words), "id long, shingles binary")
        .join(classes.select("id", "bits"), "id"),
        "sets",
    )
    near = pairs.join(
        sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"), F.col("bits").alias("left_bits")), "a"
    ).join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"), F.col("bits").alias("right_bits")), "b"
    )
    links = written(near.select("a", "b", "left", "right").mapInArrow(_confirm(percent), "a long, b long"), "links")
    found = written(components(links), "components")

    # In bands whose members aren't in one component yet, compare those outside
    # the band's largest component with all members, a block with a block.
    placed = in_bands.where("n > 2").select("id", "band", "n").join(found, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
    largest = (
        placed.groupBy("band", "n", "component_id").count()
        .groupBy("band", "n").agg(F.max(F.struct("count", "component_id")).alias("x"))
        .where("x.count < n")
        .select(
            "band", F.col("x.component_id").alias("main"),
            F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int").alias("blocks"),
            F.ceil((F.col("n") - F.col("x.count")) / BLOCK_MEMBERS).cast("int").alias("apart_blocks"),
        )
    )
    unfinished = placed.drop("n").join(largest, "band")

    def sent(rows: DataFrame, apart: bool, own: str, partners: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        pair = (block, F.col("partner")) if apart else (F.col("partner"), block)
        return rows.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col(partners) - 1))
        ).select("id", "component_id", F.lit(apart).alias("apart"), F.xxhash64("band", *pair).alias("task"))

    meetings = sent(
        unfinished.where("component_id != main"), True, "apart_blocks", "blocks"
    ).unionAll(sent(unfinished, False, "blocks", "apart_blocks"))
    more = (
        meetings.join(sets, "id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_link_blocks(percent), "a long, b long")
    )
    # These links lead from component to component, so only those are searched.
    joined = components(written(more, "joins")).select(
        F.col("id").alias("component_id"), F.col("component_id").alias("joined_id")
    )
    # The smallest document of a class stands for all with its set.
    by_class = (
        classes.select("id", "digest").join(found, "id", "left")
        .select("digest", F.coalesce("component_id", "id").alias("component_id"))
        .join(joined, "component_id", "left")
        .select("digest", F.coalesce("joined_id", "component_id").alias("component_id"))
    )
    return described.select("doc_id", "n_shingles", "digest").join(by_class, "digest", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest doc_id. Rows without a doc_id stay."""
    found = near_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
