"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the words and word pairs of the training documents. The model is a
folder of sorted arrays: words by hash, whose places are their ids, and pairs of
ids. Each task maps the files into memory and finds counts by binary search, so
workers on a host share one copy and read only the pages they touch.

Counts travel as packed arrays, one row per task and range of keys. Ranges are
cut so that each holds about as many training tokens; a frequent word's pairs
are spread over several of them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.batches import groups
from claimsight.llm.words import word_blocks
from claimsight.sources.storage import fresh_path

# Stands for the end of a text; no word has this hash.
END = np.uint64(0)
# Tokens that a task handles at a time, and training tokens in a range of keys.
TOKENS_AT_ONCE = 1 << 20
RANGE_TOKENS = 1 << 22
# Word ids in one file of statistics by word, which one task adds up.
IDS_PER_FILE = 1 << 16
BYTES_PER_TOKEN = 6

PACKED = "kind int, at long, keys binary, counts binary"
PAIRS, CONTEXTS, WORDS = range(3)


def local_folder(path: str) -> str:
    """``path`` as the file system names it. Memory-mapping needs a folder that
    every worker has mounted; other storage is refused."""
    scheme, colon, rest = path.partition(":")
    if not colon:
        return path
    if scheme != "file":
        raise ValueError(f"the model folder must be mounted on all workers, and {path} is not a local path")
    return "/" + rest.lstrip("/")


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write each array to a file of its own. A file appears whole, so a task
    that is run again only replaces it by the same one."""
    for key, values in arrays.items():
        new = os.path.join(folder, f".{name}-{key}-{uuid.uuid4().hex}")
        with open(new, "wb") as file:
            np.save(file, values)
        os.replace(new, os.path.join(folder, f"{name}-{key}.npy"))


def _load(folder: str, name: str, key: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}-{key}.npy"), mmap_mode="r")


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _narrow(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _packed(kind: int, at: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each run of equal ``at``."""
    edges = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]])) if len(at) else np.array([0])
    spans = list(zip(edges[:-1], edges[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(spans), pa.int32()), pa.array([int(at[a]) for a, _ in spans], pa.int64()),
         pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary())],
        ["kind", "at", "keys", "counts"],
    )


def _unpacked(rows: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (b"".join(rows[c].to_pylist()) for c in ("keys", "counts"))
    return summed(np.frombuffer(keys, dtype), np.frombuffer(counts, np.uint32).astype(np.int64))


def token_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts, about ``TOKENS_AT_ONCE`` tokens at a time: first row, word
    hashes with ``END`` after each text, and where each text starts."""
    first, hashes, sizes, held = 0, [], [], 0

    def joined():
        ends = np.cumsum(np.concatenate(sizes))
        return first, np.insert(np.concatenate(hashes), ends, END), np.append(0, (ends + np.arange(1, len(ends) + 1))[:-1])

    for block in word_blocks(batch.column("text")):
        hashes.append(block.hashes)
        sizes.append(np.diff(block.offsets))
        held += len(block.hashes)
        if held >= TOKENS_AT_ONCE:
            yield joined()
            first, hashes, sizes, held = first + sum(map(len, sizes)), [], [], 0
    if sizes:
        yield joined()


def _count_words(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for _, tokens, _ in token_blocks(batch):
                own, n = np.unique(tokens, return_counts=True)
                keys, counts = summed(np.append(keys, own), np.append(counts, n))
                if len(keys) > 4 * TOKENS_AT_ONCE:
                    yield _packed(WORDS, word_range(keys, ranges), keys, counts)
                    keys, counts = keys[:0], counts[:0]
        yield _packed(WORDS, word_range(keys, ranges), keys, counts)

    return run


def word_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Equal ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _write_words(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, rows in groups(batches, "at"):
            keys, counts = _unpacked(rows, np.uint64)
            _save(folder, f"words-{at}", keys=keys, counts=counts, before=np.cumsum(counts) - counts)
            yield pa.RecordBatch.from_pydict({"at": [int(at)], "types": [len(keys)], "tokens": [int(counts.sum())]})

    return run


class Vocabulary:
    """Ids and counts of words, from the files of each range of hashes."""

    def __init__(self, folder: str, ranges: int, sizes: dict[int, tuple[int, int]]):
        self.folder, self.ranges, self.sizes = folder, ranges, sizes
        self.types = sum(t for t, _ in sizes.values())
        self.tokens = sum(n for _, n in sizes.values())
        self.first_id, self.before, ids, tokens = {}, {}, 0, 0
        for at in sorted(sizes):
            self.first_id[at], self.before[at] = ids, tokens
            ids, tokens = ids + sizes[at][0], tokens + sizes[at][1]
        self.files: dict[int, tuple] = {}

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sorted hashes: id (-1 for an unknown word), count, and the
        training tokens of all words with smaller ids."""
        ids, counts, before = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        ranges = word_range(hashes, self.ranges)
        edges = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(hashes) else []
        for a, b in zip(edges, [*edges[1:], len(hashes)]):
            at = int(ranges[a])
            if at not in self.sizes:
                continue
            if at not in self.files:
                self.files[at] = tuple(_load(self.folder, f"words-{at}", key) for key in ("keys", "counts", "before"))
            keys, n, sums = self.files[at]
            place = np.minimum(np.searchsorted(keys, hashes[a:b]), len(keys) - 1)
            hit = keys[place] == hashes[a:b]
            ids[a:b] = np.where(hit, place + self.first_id[at], -1)
            counts[a:b] = np.where(hit, n[place], 0)
            before[a:b] = sums[place] + self.before[at]
        return ids, counts, before

    def pairs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each token and the one before it (the end of a text before its
        first): both ids as one key, the range of that key, the counts of the
        token and of the one before."""
        distinct, inverse = np.unique(tokens, return_inverse=True)
        ids, counts, before = (x[inverse] for x in self.find(distinct))
        previous = np.arange(-1, len(tokens) - 1)
        previous[0] = len(tokens) - 1  # a text's last token is an end
        keys = ids[previous] << 32 | (ids & 0xFFFFFFFF)
        share = counts[previous] * (ids / max(self.types, 1))
        return keys, ((before[previous] + share) // RANGE_TOKENS).astype(np.int64), counts, counts[previous]


def _count_pairs(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in token_blocks(batch):
                keys, at, _, _ = vocabulary.pairs(tokens)
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                yield _packed(PAIRS, at[first], keys, counts)

    return run


def _write_pairs(folder: str):
    """Writes each range of pairs and returns, packed by word id, how many pairs
    seen once, twice and more often each word begins, and how many it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, rows in groups(batches, "at"):
            keys, counts = _unpacked(rows, np.int64)
            _save(folder, f"pairs-{at}", keys=keys, counts=_narrow(counts))
            begins, n = summed((keys >> 32) * 3 + np.minimum(counts, 3) - 1, np.ones(len(keys), np.int64))
            yield _packed(CONTEXTS, begins // 3 // IDS_PER_FILE, begins, n)
            ends, n = summed(keys & 0xFFFFFFFF, np.ones(len(keys), np.int64))
            yield _packed(WORDS, ends // IDS_PER_FILE, ends, n)
            few = np.bincount(np.minimum(counts, 5), minlength=6)
            yield _packed(PAIRS, np.full(4, -1), np.arange(1, 5), few[1:5])

    return run


def added_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Kind, file number and dense sums of each task's packed parts. A part is
    added when it arrives, so memory follows the file, not the parts."""
    sizes = {PAIRS: 5, CONTEXTS: 3 * IDS_PER_FILE, WORDS: IDS_PER_FILE}
    current, table = None, None
    for batch in batches:
        for task, keys, counts in zip(*(batch.column(c) for c in ("task", "keys", "counts"))):
            task = task.as_py()
            kind, at = task % 3, task // 3 - 1
            if task != current:
                if table is not None:
                    yield current % 3, current // 3 - 1, table
                current, table = task, np.zeros(sizes[kind], np.int64)
            # The keys of one part are distinct.
            keys = np.frombuffer(keys.as_buffer(), np.int64) - max(at, 0) * sizes[kind]
            table[keys] += np.frombuffer(counts.as_buffer(), np.uint32)
    if table is not None:
        yield current % 3, current // 3 - 1, table


def _write_statistics(folder: str):
    """Writes dense arrays by word id. Returns how many pairs occur 1 to 4
    times (kind PAIRS), and how many words end that many different pairs, with
    the total of such pairs at 0 and of words that end three or more at 5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, at, counts in added_parts(batches):
            if kind == CONTEXTS:
                _save(folder, f"contexts-{at}", begins=counts.astype(np.uint32).reshape(-1, 3))
                continue
            if kind == WORDS:
                _save(folder, f"contexts-{at}", ends=counts.astype(np.uint32))
                few = np.bincount(np.minimum(counts, 5), minlength=6)
                counts = np.array([counts.sum(), *few[1:5], few[3:].sum()])
            yield pa.RecordBatch.from_pydict(
                {"kind": pa.array([kind] * len(counts), pa.int32()), "n": np.arange(len(counts)), "count": counts}
            )

    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more; half a
    count each where a text is too small to tell."""
    if min(n1, n2, n3) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


class Model:
    """The model in ``folder``, for one worker process."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "model.json")) as file:
            about = json.load(file)
        sizes = {int(k): tuple(v) for k, v in about["sizes"].items()}
        self.folder, self.vocabulary = folder, Vocabulary(folder, about["ranges"], sizes)
        self.take = discounts(*about["pairs"])
        total, *few, many = about["endings"]
        self.take_endings = discounts(*few)
        self.pairs_in_all = max(total, 1)
        left = self.take_endings[1:] @ np.array([few[0], few[1], many])
        self.unseen = (left / self.pairs_in_all if total else 1.0) / (self.vocabulary.types + 1)
        self.files: dict[tuple, np.ndarray | None] = {}

    def _file(self, name: str, key: str) -> np.ndarray | None:
        if (name, key) not in self.files:
            exists = os.path.exists(os.path.join(self.folder, f"{name}-{key}.npy"))
            self.files[name, key] = _load(self.folder, name, key) if exists else None
        return self.files[name, key]

    def _pair_counts(self, keys: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys), np.int64)
        edges = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        for a, b in zip(edges, [*edges[1:], len(keys)]):
            held = self._file(f"pairs-{ranges[a]}", "keys")
            if held is not None:
                place = np.minimum(np.searchsorted(held, keys[a:b]), len(held) - 1)
                found = self._file(f"pairs-{ranges[a]}", "counts")[place]
                counts[a:b] = np.where(held[place] == keys[a:b], found, 0)
        return counts

    def _by_id(self, key: str, ids: np.ndarray) -> np.ndarray:
        """Rows of the dense statistics for ids, 0 for an unknown word."""
        out = np.zeros((len(ids), 3) if key == "begins" else len(ids))
        files = np.where(ids >= 0, ids // IDS_PER_FILE, -1)
        for at in np.unique(files[files >= 0]):
            table, own = self._file(f"contexts-{at}", key), files == at
            if table is not None:
                out[own] = table[ids[own] % IDS_PER_FILE]
        return out

    def log_chances(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the one before it, and each
        token's count in training."""
        keys, ranges, counts, before = self.vocabulary.pairs(tokens)
        order = np.lexsort((keys, ranges))
        fresh = np.append(True, keys[order][1:] != keys[order][:-1])
        distinct = order[fresh]
        key = keys[distinct]
        previous, word = key >> 32, np.where(key & 0xFFFFFFFF == 0xFFFFFFFF, -1, key & 0xFFFFFFFF)
        # An unknown word sets all bits of its half of a key.
        previous = np.where(before[distinct] > 0, previous, -1)
        endings = self._by_id("ends", word)
        lower = np.maximum(endings - self.take_endings[np.minimum(endings, 3).astype(int)], 0) / self.pairs_in_all
        lower += self.unseen
        seen = np.where((previous >= 0) & (word >= 0), self._pair_counts(key, ranges[distinct]), 0)
        total = np.maximum(before[distinct], 1)
        own = np.maximum(seen - self.take[np.minimum(seen, 3)], 0) / total
        back = np.where(previous >= 0, self._by_id("begins", previous) @ self.take[1:] / total, 1.0)
        chance = np.empty(len(tokens))
        chance[order] = np.log10(own + back * lower)[np.cumsum(fresh) - 1]
        return chance, counts


@lru_cache(maxsize=1)
def _model(folder: str) -> Model:
    return Model(folder)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def held_out() -> F.Column:
    """Whether a document is kept from training: one in ten, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def train(docs: DataFrame, folder: str) -> None:
    """Count the words and pairs of all texts of ``docs`` into ``folder``, a new
    one that every worker can reach as a local path."""
    folder = local_folder(folder)
    os.makedirs(folder)
    texts = _texts(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // (BYTES_PER_TOKEN * RANGE_TOKENS) + 1

    def merged(rows: DataFrame, by: str, run, schema: str) -> DataFrame:
        return rows.repartition(by).sortWithinPartitions(by).mapInArrow(run, schema)

    words = texts.mapInArrow(_count_words(ranges), PACKED)
    sizes = {
        r.at: (r.types, r.tokens)
        for r in merged(words, "at", _write_words(folder), "at long, types long, tokens long").collect()
    }
    vocabulary = Vocabulary(folder, ranges, sizes)
    if vocabulary.types >= 2**32 - 1:
        raise ValueError("word ids have 32 bits; this text has more different words")
    pairs = texts.mapInArrow(_count_pairs(vocabulary), PACKED)
    tables = merged(pairs, "at", _write_pairs(folder), PACKED)
    tables = tables.withColumn("task", (F.col("at") + 1) * 3 + F.col("kind"))
    found = merged(tables, "task", _write_statistics(folder), "kind int, n long, count long")
    found = {(r.kind, r.n): r.total for r in found.groupBy("kind", "n").agg(F.sum("count").alias("total")).collect()}
    about = {
        "ranges": ranges, "sizes": sizes, "pairs": [found.get((PAIRS, n), 0) for n in range(1, 5)],
        "endings": [found.get((WORDS, n), 0) for n in range(6)],
    }
    with open(os.path.join(folder, "model.json"), "w") as file:
        json.dump(about, file)


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Every document's log10 probability under the model in ``folder``: doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (under
    word counts with 0.1 added to each) and score.

    Tokens are runs without ASCII white space, A-Z lower-cased, and one end per
    text, so a null or empty text has one token. Rows without a doc_id get no
    row; rows that repeat one each get a row. An empty table gives an empty
    result. Other columns of ``docs`` are not read.
    """
    folder = local_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, starts in token_blocks(batch):
                model = _model(folder)
                chances, counts = model.log_chances(tokens)
                trained, types = model.vocabulary.tokens, model.vocabulary.types
                base = np.log10((counts + 0.1) / (trained + 0.1 * (types + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(starts)),
                     pa.array(np.diff(np.append(starts, len(tokens)))),
                     pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(starts), trained)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(chances, starts))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _texts(docs).mapInArrow(run, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model of nine in ten of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_path(spark, "models", "bigrams")
    train(docs.where(~held_out()), folder)
    return score(docs, folder).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
