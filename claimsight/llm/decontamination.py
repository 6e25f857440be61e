"""Benchmark items that leaked into documents, also reworded.

Latent semantic retrieval finds candidates. Words are hashed to features and
weighted by TF-IDF over all documents. Up to 256 benchmark items of similar
length share a latent space, whose directions are those in which they vary. It has
as many as the items need, so none loses a part of its length, however large the
benchmark is. Documents are cut into
windows that overlap, whose length follows the item's, so that any stretch of up
to twice the item's words lies in one window. A window is a candidate when its
product with the item, taken along these directions, is at least what the item's
lightest words give that suffice for a leak; no leak has less. Most windows hold
so little of the benchmark's vocabulary that they end before.

A candidate is a leak when enough of the item's words appear in such a stretch
in the item's order (the longest common subsequence), those of its answer too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.words import PUNCTUATION, Block, text_words, word_blocks

FEATURES = 1 << 16
# Benchmark items that share a latent space.
SPACE_ITEMS = 256
STEP = 16  # words of text over which a word's occurrences are counted
WINDOW_STEPS = 4
# A leaked item's words are in a stretch of text at most this much longer.
STRETCH = 2
# Words whose latent vectors are held at a time.
WORDS_AT_ONCE = 1 << 14
ITEM_SHARE = 0.7
ANSWER_SHARE = 0.5


def features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def steps_of(block: Block, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The text of every step in a block, and where it starts."""
    counts = np.diff(block.offsets)
    steps = -(-counts // step)
    text = np.repeat(np.arange(len(counts)), steps)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    return text, block.offsets[text] + nth * step


def step_for(words: int) -> int:
    """The power of two by which windows for an item of ``words`` words advance:
    all but one step of a window take in the longest stretch."""
    return 1 << max(-(-STRETCH * words // (WINDOW_STEPS - 1)) - 1, 0).bit_length()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), PUNCTUATION):
            if len(block.hashes):
                yield block


def _rows(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a matrix that aren't all 0, with their number."""
    used = np.flatnonzero(matrix.any(axis=1))
    columns = [pa.array(used), *(pa.array(np.ascontiguousarray(c)) for c in matrix[used].T)]
    yield pa.RecordBatch.from_arrays(columns, ["feature", *(f"c{k}" for k in range(matrix.shape[1]))])


def _summed(texts: DataFrame, run, columns: int) -> np.ndarray:
    """The sum over all tasks of a matrix with a row per feature."""
    names = [f"c{k}" for k in range(columns)]
    parts = texts.mapInArrow(run, "feature long, " + ", ".join(f"{n} double" for n in names))
    rows = parts.groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]).toPandas().to_numpy(float)
    out = np.zeros((FEATURES, columns))
    out[rows[:, 0].astype(int)] = rows[:, 1:]
    return out


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature occurs, and in row 0 the number of steps of text.
    Steps are so short that a word's occurrences count the steps that hold it."""
    found = np.zeros((FEATURES, 2))
    for block in _blocks(batches):
        found[:, 0] += np.bincount(features(block.hashes), minlength=FEATURES)
        found[0, 1] += len(steps_of(block)[1])
    return _rows(found)


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all steps of text."""
    counts = _summed(texts, _frequencies, 2)
    return np.log((counts[0, 1] + 1) / (np.minimum(counts[:, 0], counts[0, 1]) + 1)) + 1


class Space:
    """The latent space of some benchmark items: the right singular vectors of
    their TF-IDF matrix, as many as span all items."""

    def __init__(self, weights: np.ndarray, items: list[Item]):
        texts = [features(item.words) for item in items]
        used = np.unique(np.concatenate(texts))
        matrix = np.zeros((len(items), len(used)))
        for row, f in zip(matrix, texts):
            np.add.at(row, np.searchsorted(used, f), weights[f])
        values, vectors = np.linalg.eigh(matrix @ matrix.T)
        sound = values > 1e-12 * values[-1]
        directions = matrix.T @ (vectors[:, sound] / np.sqrt(values[sound]))
        self.items = items
        self.queries = (matrix @ directions).T.astype(np.float32)
        # What the lightest words that suffice for a leak add to a product, less
        # what rounding may take.
        self.least = np.array([0.999 * np.sort(weights[f] ** 2)[: item.needed].sum() for f, item in zip(texts, items)])
        self.squares = np.zeros(FEATURES, np.float32)
        self.squares[used] = weights[used] ** 2
        # Features that no item has share the last row, of zeros.
        self.row = np.full(FEATURES, len(used), np.int32)
        self.row[used] = np.arange(len(used))
        vectors = weights[used, None] * directions
        self.vectors = np.append(vectors, np.zeros((1, vectors.shape[1])), axis=0).astype(np.float32)

    def near(self, f: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Windows with enough of the items' vocabulary to hold one of them."""
        steps = np.add.reduceat(self.squares[f], starts)
        sums = steps.copy()
        for k in range(1, WINDOW_STEPS):
            sums[:-k] += np.where(text[k:] == text[:-k], steps[k:], 0)
        return np.flatnonzero(sums >= self.least.min())

    def latent(self, f: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The latent vector of each step's words."""
        width, total = int((ends - starts).max()), 0
        for begin in range(0, width, WORDS_AT_ONCE):
            at = starts[:, None] + np.arange(begin, min(begin + WORDS_AT_ONCE, width))
            rows = np.where(at < ends[:, None], self.row[f[np.minimum(at, len(f) - 1)]], len(self.vectors) - 1)
            total = total + self.vectors[rows].sum(axis=1)
        return total

    def candidates(self, f: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Windows, each named by its first step, and items whose product allows
        for a leak. Windows share steps, so vectors are taken of these."""
        near = self.near(f, starts, text)
        at_once = max(WORDS_AT_ONCE // int((ends - starts).max()), 1)
        for first in range(0, len(near), at_once):
            windows = near[first : first + at_once]
            steps = np.minimum(windows[:, None] + np.arange(WINDOW_STEPS), len(text) - 1)
            needed, place = np.unique(steps, return_inverse=True)
            place = place.reshape(steps.shape)
            products = self.latent(f, starts[needed], ends[needed]) @ self.queries
            total = products[place[:, 0]]
            for k in range(1, WINDOW_STEPS):
                inside = (text[steps[:, k]] == text[windows]) & (steps[:, k] == windows + k)
                total += np.where(inside[:, None], products[place[:, k]], 0)
            for window, item in zip(*np.nonzero(total >= self.least)):
                yield int(windows[window]), int(item)


def common_in_order(words: int, matches: list[int]) -> int:
    """Which of an item's ``words`` are on its longest common subsequence with
    a text, as a bit set. ``matches`` has, for each word of the text that the
    item holds, the bit set of its places in the item."""
    full = (1 << words) - 1
    rest = full
    for places in matches:
        both = rest & places
        rest = ((rest + both) | (rest - both)) & full
    return ~rest & full


class Item:
    """A benchmark item's words, and which of them are its answer."""

    def __init__(self, item_id: int, text: str):
        self.item_id = item_id
        self.words = text_words(text, PUNCTUATION)
        # The answer is the last sentence, or the last third of a lone one.
        cut = text.rstrip().rstrip(".!?").rfind(". ") + 1
        before = len(text_words(text[:cut], PUNCTUATION)) if cut else len(self.words) * 2 // 3
        self.answer = len(self.words) - before
        self.needed = math.ceil(ITEM_SHARE * len(self.words) - 1e-9)
        self.places: dict[int, int] = {}
        for k, word in enumerate(self.words):
            self.places[int(word)] = self.places.get(int(word), 0) | 1 << k

    def leaked(self, window: np.ndarray) -> tuple[float, float] | None:
        """The largest shares of the item and of its answer that a stretch of
        the window holds in order, if enough are."""
        places = list(map(self.places.get, window.tolist()))
        if reduce(or_, filter(None, places), 0).bit_count() < self.needed:
            return None
        found = [(at, m) for at, m in enumerate(places) if m]
        best, end, checked = None, 0, 0
        for first, (at, _) in enumerate(found):
            while end < len(found) and found[end][0] < at + STRETCH * len(self.words):
                end += 1
            # A stretch that ends where the one before did holds nothing new.
            if end == checked or end - first < self.needed:
                continue
            checked = end
            matches = [m for _, m in found[first:end]]
            if reduce(or_, matches).bit_count() < self.needed:
                continue
            common = common_in_order(len(self.words), matches)
            answer = (common >> (len(self.words) - self.answer)).bit_count() / max(self.answer, 1)
            if common.bit_count() >= self.needed and answer >= ANSWER_SHARE:
                shares = common.bit_count() / len(self.words), answer
                best = max(best or shares, shares)
        return best


def _search(items: list[tuple[int, str]], weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_step: dict[int, list[Item]] = {}
        for item in (Item(*row) for row in items):
            if len(item.words):
                by_step.setdefault(step_for(len(item.words)), []).append(item)
        spaces = {
            step: [Space(weights, some[at : at + SPACE_ITEMS]) for at in range(0, len(some), SPACE_ITEMS)]
            for step, some in by_step.items()
        }
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for block in word_blocks(batch.column("text"), PUNCTUATION):
                if not len(block.hashes):
                    continue
                f = features(block.hashes)
                for step, some in spaces.items():
                    text, starts = steps_of(block, step)
                    last = block.offsets[text + 1]
                    ends = np.minimum(starts + step, last)
                    for space in some:
                        for at, k in space.candidates(f, starts, ends, text):
                            item, window = space.items[k], slice(starts[at], min(starts[at] + WINDOW_STEPS * step, last[at]))
                            key = (block.first + int(text[at]), item.item_id)
                            if best.get(key) != (1, 1) and (shares := item.leaked(block.hashes[window])):
                                best[key] = max(best.get(key, shares), shares)
            rows = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([r for r, _ in rows], pa.int64())),
                 pa.array([i for _, i in rows], pa.int64()),
                 pa.array([best[r][0] for r in rows], pa.float64()),
                 pa.array([best[r][1] for r in rows], pa.float64())],
                ["doc_id", "item_id", "item_share", "answer_share"],
            )

    return run


def leaks(docs: DataFrame, benchmark: DataFrame, items_at_once: int = 10_000) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, and
    the shares of the item's words and of its answer's found in order.

    ``benchmark`` (item_id, text) is searched for in blocks of ``items_at_once``
    items, which bounds what each task holds. Words are runs of letters, digits
    and bytes beyond ASCII, A-Z lower-cased. Null and empty texts hold nothing
    and, in the benchmark, are in no document. Rows without a doc_id are left
    out; rows that repeat one each count. Other columns are not read.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    weights = word_weights(texts)
    found, block = None, []

    def search(block: list) -> DataFrame:
        return texts.mapInArrow(
            _search(block, weights), "doc_id long, item_id long, item_share double, answer_share double"
        )

    for row in rows.toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == items_at_once:
            found = search(block) if found is None else found.unionAll(search(block))
            block = []
    if block or found is None:
        found = search(block) if found is None else found.unionAll(search(block))
    return found


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
