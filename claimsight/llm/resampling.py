"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted, one over documents known
to be good (the target), one over all documents (raw). A document's log ratio
of the two, per n-gram, says how much likelier good text makes it than any text.
Sums over whole texts would grow with their length and leave nothing to chance.

Labelled documents tell where good text begins on that scale and how sharply,
which turns a log ratio into the chance that the document is good: its weight.
Adding Gumbel noise to the logarithms of the weights and taking the k largest
draws k documents in proportion to their weights, without replacement. Good
documents weigh about the same, so a small sample is a fair one of them all, not
the k most typical; others are drawn as rarely as their weight says.

An n-gram is four bytes in a row, which sees symbols and capitals that don't
belong, or a word with the one before it, told apart only by whether both are
the same, which sees words said over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.words import byte_blocks, mix, word_blocks
from claimsight.operators.ranking import global_rank
from claimsight.sources.storage import fresh_path

GRAM_BYTES = 4
BUCKETS = 1 << 16
# Two more counts: words that repeat the word before them, and words that don't.
SLOTS = BUCKETS + 2

# At most this many labelled documents are learned from. Those labelled good
# make up the target.
LABELLED_DOCUMENTS = 50_000
# The chance that a label is wrong, as far as the labels themselves can't tell.
DOUBT = 1e-6


def gram_slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, slot of every byte n-gram, offsets of the
    texts in them, and per text the number of words that do and don't repeat)."""
    words = word_blocks(column, fold_case=False)
    for (first, data, at), block in zip(byte_blocks(column), words):
        grams = data.astype(np.uint64)
        for k in range(1, GRAM_BYTES):
            grams = grams[:-1] * np.uint64(257) + data[k:] if len(grams) > 1 else grams[:0]
        slots = (mix(grams) >> np.uint64(48)).astype(np.int64)
        starts = np.minimum(at[:-1], len(slots))
        ends = np.maximum(starts, at[1:] - GRAM_BYTES + 1)
        same = np.concatenate([[0], np.cumsum(block.hashes[1:] == block.hashes[:-1]), [0]])
        low, high = block.offsets[:-1], np.maximum(block.offsets[1:] - 1, block.offsets[:-1])
        pairs = high - low
        repeats = np.where(pairs > 0, same[np.minimum(high, len(same) - 1)] - same[np.minimum(low, len(same) - 1)], 0)
        yield first, slots, np.stack([starts, ends]), np.stack([repeats, pairs - repeats])


def _count(targets: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        for batch in batches:
            good = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), targets)
            for first, slots, spans, words in gram_slots(batch.column("text")):
                inside = np.zeros(len(slots) + 1, np.int64)
                np.add.at(inside, spans[0], 1)
                np.add.at(inside, spans[1], -1)
                inside = np.cumsum(inside)[:-1] > 0
                raw[:BUCKETS] += np.bincount(slots[inside], minlength=BUCKETS)
                raw[BUCKETS:] += words.sum(axis=1)
                for i in np.flatnonzero(good[first : first + words.shape[1]]):
                    target[:BUCKETS] += np.bincount(slots[spans[0, i] : spans[1, i]], minlength=BUCKETS)
                    target[BUCKETS:] += words[:, i]
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["slot", "raw", "target"]
        )

    return run


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, slots, spans, words in gram_slots(batch.column("text")):
                sums = np.concatenate([[0.0], np.cumsum(ratios[slots])])
                total = sums[spans[1]] - sums[spans[0]] + ratios[BUCKETS:] @ words
                grams = spans[1] - spans[0] + words.sum(axis=0)
                scores[first : first + words.shape[1]] = total / np.maximum(grams, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores)], ["doc_id", "log_ratio"]
            )

    return run


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target share over raw share per slot, each with one count added;
    byte n-grams and word pairs are two distributions. 0 without a target."""
    out = np.zeros(SLOTS)
    if not target.any():
        return out
    for part in (slice(0, BUCKETS), slice(BUCKETS, SLOTS)):
        t, r = target[part] + 1.0, raw[part] + 1.0
        out[part] = np.log(t / t.sum()) - np.log(r / r.sum())
    return out


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def dividing_ratio(log_ratio: np.ndarray, good: np.ndarray) -> float:
    """The log ratio from which documents count as good with the fewest errors
    on labelled ones; the lowest if several do."""
    if not len(good):
        return float("-inf")
    order = np.argsort(log_ratio, kind="stable")
    log_ratio, good = log_ratio[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    first = np.concatenate([[True], log_ratio[1:] > log_ratio[:-1], [True]])
    best = np.flatnonzero(first)[np.argmin(errors[first])]
    if 0 < best < len(good):
        # Documents that weren't learned from score a little lower than those
        # that were, so the line runs midway.
        return float(log_ratio[best - 1 : best + 1].mean())
    return float("-inf") if best == 0 else float("inf")


def steepness(log_ratio: np.ndarray, good: np.ndarray, line: float) -> float:
    """How fast the log odds of good text rise with the log ratio, counted from
    ``line``: the logistic fit to labelled documents. Labels are trusted but for
    ``DOUBT``, so a clean division has a finite slope too. 0 where only one class
    is known."""
    if not np.isfinite(line):
        return 0.0
    beyond, target = log_ratio - line, np.where(good, 1 - DOUBT, DOUBT)
    low, high = 0.0, 1e6
    for _ in range(60):
        slope = (low + high) / 2
        chance = 1 / (1 + np.exp(-np.clip(slope * beyond, -500, 500)))
        low, high = (low, slope) if beyond @ (chance - target) > 0 else (slope, high)
    return low


def importance(
    docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS
) -> tuple[DataFrame, float, float]:
    """(doc_id, log_ratio) of every document, the log ratio that best divides
    good documents from others, and how sharply it does.

    ``labels`` has doc_id and quality, 1 for good and 0 for others. Beyond
    ``most`` of them a fixed pseudo-random choice is taken. Without any, all
    ratios are 0 and every document counts as good.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    )
    targets = np.array(sorted(r[0] for r in chosen if r[1] == 1), np.int64)
    counts = (
        _texts(docs).mapInArrow(_count(targets), "slot long, raw long, target long")
        .groupBy("slot").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy(np.int64)
    )
    raw, target = np.zeros(SLOTS), np.zeros(SLOTS)
    raw[counts[:, 0]], target[counts[:, 0]] = counts[:, 1], counts[:, 2]
    path = fresh_path(spark, "quality", "scores")
    _texts(docs).mapInArrow(_score(log_ratios(raw, target)), "doc_id long, log_ratio double").write.parquet(path)
    scores = spark.read.parquet(path)
    known = spark.createDataFrame([(r[0], r[1] == 1) for r in chosen], "doc_id long, good boolean")
    seen = scores.join(F.broadcast(known), "doc_id").select("log_ratio", "good").toPandas()
    log_ratio, good = seen["log_ratio"].to_numpy(float), seen["good"].to_numpy(bool)
    line = dividing_ratio(log_ratio, good)
    return scores, line, steepness(log_ratio, good, line)


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 17) -> DataFrame:
    """A sample of ``k`` documents drawn by importance: doc_id, log_ratio (per
    n-gram), rank.

    By default k is the number of documents on the good side of the log ratio
    that best divides the labelled ones, so clean text stays and the rest goes,
    but for a few: where others near that line are drawn, good documents with
    the least noise give way, wherever they lie above it.
    The noise of a document depends on ``seed`` and its doc_id alone; equal
    keys rank by doc_id. A null or empty text has log ratio 0. Rows without a
    doc_id are never drawn; rows that repeat one count each. An empty table
    gives an empty sample. Other columns of ``docs`` are not read.
    """
    scores, line, slope = importance(docs, labels)
    if k is None:
        k = scores.where(F.col("log_ratio") >= line).count()
    odds = F.lit(slope) * (F.col("log_ratio") - line) if slope else F.lit(0.0)
    # The logarithm of 1 / (1 + exp(-odds)), also where the exponential overflows.
    weight = F.least(odds, F.lit(0.0)) - F.log1p(F.exp(-F.abs(odds)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(2.0**53)
    keyed = scores.withColumn("key", weight - F.log(-F.log(uniform)))
    path = fresh_path(docs.sparkSession, "quality", "ranked")
    ranked = global_rank(keyed, [F.desc("key"), F.asc("doc_id")], "rank", path)
    return ranked.where(F.col("rank") <= k).select("doc_id", "log_ratio", "rank")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is drawn."""
    drawn = resample(docs, labels).select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def documents_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that stay when all are resampled towards good text."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
