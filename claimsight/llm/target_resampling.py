"""A fixed share of the documents, drawn towards the wording of a target.

Runs of one to three words are hashed into a fixed number of buckets. A bucket
gains when the target uses it more than all documents do, and a document
weighs as much as its runs gain together. Noise from its id makes taking the
highest scores a draw without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch names two
scores that it should lie between, exact counts outside them confirm that or
move them apart, and only the documents in between are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators.ranking import global_rank
from claimsight.sources.storage import fresh_path

BUCKETS = 10_000
LEAST_WORDS = 20
SHARE_PERCENT = 5
SEED = 42

# A sketch of this size errs by about 0.7 % of all ranks; the bracket first
# reaches three times as far to each side.
SKETCH_SIZE = 400
FIRST_MARGIN = 0.02

# Letters and digits stay, A-Z as a-z, and so do all bytes beyond ASCII; any
# other byte parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def feature_hashes(text: str | None) -> tuple[int, list[list[int]]]:
    """The number of words, and the crc32 of each word, of each two in a row
    and of each three in a row, joined by a space."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    # A crc goes on from that of the text before, so each word is hashed once
    # per length of run.
    following = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, following, one))
    return len(words), [one, two, list(map(crc32, following[1:], two))]


def _buckets(hashes: list[list[int]]) -> np.ndarray:
    size = sum(map(len, hashes))
    return np.fromiter(chain.from_iterable(hashes), np.int64, size) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts += np.bincount(_buckets(feature_hashes(text.as_py())[1]), minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; repeats count."""
    counted = texts.select(F.col(text).alias("text")).mapInArrow(_count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of target share over raw share per bucket, each
    bucket with one count added, rounded down."""
    s_all, t_all = int(raw.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
            for s, t in zip(raw.tolist(), target.tolist())
        ],
        np.int64,
    )


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column("text")):
                n_words, hashes = feature_hashes(text.as_py())
                buckets = _buckets(hashes)
                rows[:, i] = n_words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return run


def weigh(docs: DataFrame, target: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target))
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: str = "doc_id", seed: int = SEED):
    """Thousandths of Gumbel noise that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def cutoff_score(scores: DataFrame, k: int, n: int, margin: float = FIRST_MARGIN) -> int:
    """The ``k``-th highest score of ``n`` rows of doc_id and score.

    The sketch may err: should the rows outside the bracket show that the
    cutoff isn't in it, the bracket grows until it is.
    """
    sketch = scores.agg(F.kll_sketch_agg_bigint("score", F.lit(SKETCH_SIZE)).alias("sketch"))
    while True:
        ends = [max(0.0, 1 - k / n - margin), min(1.0, 1 - k / n + margin)]
        low, high = sketch.select(*[F.kll_sketch_get_quantile_bigint("sketch", F.lit(e)) for e in ends]).first()
        low, high = None if ends[0] == 0 else low, None if ends[1] == 1 else high
        above = F.lit(False) if high is None else F.col("score") > high
        inside = ~above if low is None else ~above & (F.col("score") >= low)
        higher, within = scores.agg(F.count_if(above), F.count_if(inside)).first()
        if higher < k <= higher + within:
            break
        margin *= 4
    path = fresh_path(scores.sparkSession, "resampling", "bracket")
    ranked = global_rank(scores.where(inside), [F.desc("score"), F.asc("doc_id")], "place", path)
    return ranked.where(F.col("place") == k - higher).first()["score"]


def draw_towards(
    docs: DataFrame, target: DataFrame, text: str = "text", percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Every document with n_features, weight, score and, if it is drawn, its
    rank from 1, the highest score first and ties to the smaller doc_id.

    ``target`` holds texts in a column ``text``. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, rounded down. A
    null or empty text has no features, weighs 0 and is never drawn. Without
    target texts all buckets are compared with a target that uses each alike.
    Rows without a doc_id count towards the wording of all documents but get no
    row; rows that repeat one each count and get their own. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "resampling", "scores")
    weigh(docs, target, text).withColumn("score", F.col("weight") + noise(seed=seed)).write.parquet(path)
    scores = spark.read.parquet(path)
    eligible = F.col("n_words") >= least_words
    n = scores.where(eligible).count()
    k = n * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not k:
        return scores.select(*columns, undrawn)
    cut = cutoff_score(scores.where(eligible).select("doc_id", "score"), k, n)
    reached = eligible & (F.col("score") >= cut)
    order = [F.desc("score"), F.asc("doc_id")]
    ranked = global_rank(scores.where(reached).select(*columns), order, "rank", fresh_path(spark, "resampling", "drawn"))
    drawn = ranked.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return drawn.unionByName(scores.where(~reached).select(*columns, undrawn))


def documents_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, a twentieth of them drawn towards the benchmark's wording."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return draw_towards(spark.read.parquet(f"{data_dir}/documents.parquet"), target)
