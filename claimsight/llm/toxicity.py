"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A document has one score, a weighted sum over the words it holds. Each grade
above the lowest has a threshold, the thresholds ascend, and the chance that a
document's grade is above k is the logistic function of its score less
threshold k. All thresholds share the weights, so rare high grades learn from
the common low ones. The sum of these chances is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.words import PUNCTUATION, word_blocks

# At most this many labelled documents are learned from.
LABELLED_DOCUMENTS = 20_000
# A word gets a weight if its share among toxic texts is this many standard
# deviations above that among others.
LEAST_DEVIATIONS = 5.0
# Expected severity from which a document counts as toxic.
TOXIC_SEVERITY = 0.5


def distinct_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and distinct words of each text; punctuation parts words."""
    for block in word_blocks(column, PUNCTUATION):
        for i, (start, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
            yield block.first + i, np.unique(block.hashes[start:end])


def _words_of(ids: np.ndarray):
    """The distinct words of the documents in ``ids``, a row each. Documents
    with the same words have the same ``content``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).filter(
                pa.array(np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), ids))
            ).combine_chunks()
            if not rows.num_rows:
                continue
            found = [w for _, w in distinct_words(rows["text"].combine_chunks())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(rows["doc_id"].to_numpy(), [len(w) for w in found])),
                 pa.array(np.repeat([w.sum(dtype=np.uint64) for w in found], [len(w) for w in found]).view(np.int64)),
                 pa.array(np.concatenate(found).view(np.int64))],
                ["doc_id", "content", "word"],
            )

    return run


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, m: int, grade: np.ndarray, grades: int, steps: int = 400, ridge: float = 1e-4
):
    """Weights of ``m`` features and ascending thresholds for rows with grades 0
    to ``grades`` - 1, by gradient descent on the mean negative log likelihood.
    Row ``rows[i]`` has feature ``features[i]``; all others are 0."""
    n = len(grade)
    weights, first, gaps = np.zeros(m), np.array([1.0]), np.zeros(max(grades - 2, 0))
    moment = np.zeros(m + grades - 1)
    scale = np.zeros_like(moment)
    levels = np.arange(grades - 1)
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        above = 1 / (1 + np.exp(np.clip(thresholds - np.bincount(rows, weights[features], n)[:, None], -30, 30)))
        edged = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        chance = np.maximum(edged[np.arange(n), grade] - edged[np.arange(n), grade + 1], 1e-12)
        slope = above * (1 - above)
        # Raising threshold k makes grade k likelier and grade k + 1 less so.
        pull = slope * ((levels == grade[:, None]).astype(float) - (levels + 1 == grade[:, None])) / chance[:, None]
        by_threshold = -pull.sum(axis=0) / n
        by_weight = np.bincount(features, pull.sum(axis=1)[rows], m) / n + ridge * weights
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([by_weight, tails[:1], tails[1:] * np.exp(gaps)])
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights, first, gaps = weights - move[:m], first - move[m : m + 1], gaps - move[m + 1 :]
    return weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def expected_severity(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))).sum(axis=1)


def telling_words(words: DataFrame) -> np.ndarray:
    """Words held by a far larger share of toxic texts than of others. ``words``
    has a row per document and word with its label ``toxic``; documents with
    the same ``content`` count as one."""
    texts = words.groupBy("content").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (n or 0 for n in texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    a, b = F.col("a") / max(toxic, 1), F.col("b") / max(clean, 1)
    share = (F.col("a") + F.col("b")) / max(toxic + clean, 1)
    spread = F.sqrt(share * (1 - share) * (1 / max(toxic, 1) + 1 / max(clean, 1)))
    rows = (
        words.groupBy("content", "word").agg(F.max("toxic").alias("toxic"))
        .groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .where("a >= 3").withColumn("deviations", (a - b) / F.greatest(spread, F.lit(1e-12)))
        .where(F.col("deviations") >= LEAST_DEVIATIONS).select("word").collect()
    )
    return np.array(sorted(r[0] for r in rows), np.int64)


def fit_severity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> tuple:
    """(words, weights, thresholds) learned from ``labels`` (doc_id, toxic 0/1).

    The labels only say whether a document is toxic. Toxic documents are
    therefore graded by how many telling words they hold: grade 1 up to the
    median of them, grade 2 above. Beyond ``most`` labelled documents a fixed
    pseudo-random choice is taken.
    """
    spark = docs.sparkSession
    rows = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    )
    ids = np.array([r[0] for r in rows], np.int64)
    toxic = np.array([r[1] for r in rows], np.int64)
    known = F.broadcast(spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, toxic int"))
    held = _texts(docs).mapInArrow(_words_of(ids), "doc_id long, content long, word long")
    words = telling_words(held.join(known, "doc_id"))
    if not len(words):
        return words, np.zeros(0), np.array([np.inf])
    telling = F.broadcast(spark.createDataFrame([(int(w),) for w in words], "word long"))
    cells = held.join(telling, "word").select("doc_id", "word").distinct().toPandas()
    order = np.argsort(ids)
    row = order[np.searchsorted(ids[order], cells["doc_id"])]
    held_words = np.bincount(row, minlength=len(ids))
    grade = toxic + (toxic & (held_words > np.median(held_words[toxic == 1])))
    return words, *fit_ordinal(row, np.searchsorted(words, cells["word"]), len(words), grade, max(int(grade.max()) + 1, 2))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def severity(docs: DataFrame, model: tuple) -> DataFrame:
    """(doc_id, severity) of every document: its expected grade, from 0 for
    clean up to the highest grade.

    A null or empty text scores as one without any telling word. Rows without
    a doc_id get no row; rows that repeat one each get a row. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    words, weights, thresholds = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for block in word_blocks(batch.column("text"), PUNCTUATION):
                if not len(words) or not len(block.hashes):
                    continue
                hashes = block.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                hits = np.flatnonzero(words[at] == hashes)
                rows = np.searchsorted(block.offsets, hits, "right") - 1
                pairs = np.unique(np.stack([rows, at[hits]]), axis=1)
                np.add.at(score, block.first + pairs[0], weights[pairs[1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(expected_severity(score, thresholds))], ["doc_id", "severity"]
            )

    return _texts(docs).mapInArrow(run, "doc_id long, severity double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxic ones among all documents, with their expected severity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return severity(docs, model).where(F.col("severity") >= TOXIC_SEVERITY)
