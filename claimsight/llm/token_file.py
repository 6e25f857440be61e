"""Token ids in compact files, coded by range asymmetric numeral systems.

Documents are tokenised in ascending doc_id order and written as groups of
blocks, a Parquet row per group. The blocks of a group share one static
frequency table. Each is coded on its own by 1,024 interleaved coders, whose
final states are the checkpoint from which decoding starts, and has a checksum
of its ids. So any number of tasks can decode blocks side by side, and each
numpy step codes one token of every coder.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.llm.bpe import encoder, read_tokenizer, texts_of, tokenizer_path
from claimsight.sources.storage import fresh_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

CODERS = 1024
BLOCK_TOKENS = CODERS * 256
GROUP_TOKENS = BLOCK_TOKENS * 16
SCALE_BITS = 20
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)

SCHEMA = (
    "part int, start long, doc_ids array<long>, sizes array<int>, symbols binary, frequencies binary, "
    "blocks array<struct<states: binary, words: binary, crc32: long>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of 2^20, none of them 0."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    shares = np.maximum(counts * total // max(counts.sum(), 1), 1)
    while (over := int(shares.sum()) - total) > 0:
        # Take from the large shares in proportion what the raised ones need.
        spare = shares - 1
        shares -= np.minimum(spare, -(-spare * over // max(int(spare.sum()), 1)))
    if len(shares):
        shares[np.argmax(shares)] += total - int(shares.sum())
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(ranks: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code positions in the frequency table; returns the coders' final states
    and the words that they gave off, in the order in which decoding needs them."""
    shares = shares.astype(np.uint64)
    below = np.cumsum(shares) - shares
    states = np.full(CODERS, _LOWEST)
    words = []
    for at in reversed(range(0, len(ranks), CODERS)):
        row = ranks[at : at + CODERS]
        share, x = shares[row], states[: len(row)]
        full = x >= share << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        times, rest = np.divmod(x, share)
        states[: len(row)] = (times << _SCALE) + rest + below[row]
    return states, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)


def decode_block(states: np.ndarray, words: np.ndarray, count: int, shares: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``count`` table positions that ``encode_block`` coded. ``slots`` maps
    each of the 2^20 parts to the position that owns it."""
    shares = shares.astype(np.uint64)
    below = np.cumsum(shares) - shares
    states, words = states.copy(), words.astype(np.uint64)
    out = np.empty(count, slots.dtype)
    used = 0
    for at in range(0, count, CODERS):
        x = states[: min(CODERS, count - at)]
        part = x & np.uint64((1 << SCALE_BITS) - 1)
        row = slots[part]
        out[at : at + len(x)] = row
        x = shares[row] * (x >> _SCALE) + part - below[row]
        low = np.flatnonzero(x < _LOWEST)
        x[low] = x[low] << _WORD | words[used : used + len(low)]
        used += len(low)
        states[: len(x)] = x
    return out


def _group(part: int, start: int, doc_ids: list[int], texts: list[np.ndarray]) -> dict:
    ids = np.concatenate(texts)
    symbols, shares = frequency_table(ids)
    ranks = np.searchsorted(symbols, ids)
    blocks = []
    for at in range(0, len(ids), BLOCK_TOKENS):
        states, words = encode_block(ranks[at : at + BLOCK_TOKENS], shares)
        crc32 = zlib.crc32(ids[at : at + BLOCK_TOKENS].astype("<u4").tobytes())
        blocks.append({"states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes(), "crc32": crc32})
    return {
        "part": part, "start": start, "doc_ids": doc_ids, "sizes": [len(t) for t in texts],
        "symbols": zlib.compress(symbols.astype("<u4").tobytes()),
        "frequencies": zlib.compress(shares.astype("<u4").tobytes()), "blocks": blocks,
    }


def group_ids(row: dict) -> np.ndarray:
    """All ids of a group; raises ValueError where a checksum differs."""
    symbols, shares = (np.frombuffer(zlib.decompress(row[k]), "<u4") for k in ("symbols", "frequencies"))
    slots = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    left = sum(row["sizes"])
    ids = []
    for block in row["blocks"]:
        count = min(left, BLOCK_TOKENS)
        states, words = np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4")
        ids.append(symbols[decode_block(states, words, count, shares, slots)])
        if zlib.crc32(ids[-1].astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError(f"damaged token block in the group of document {row['doc_ids'][0]}")
        left -= count
    return np.concatenate(ids)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` and write their ids to ``path`` in ascending doc_id
    order, ``end_id`` after each document.

    A null or empty text is ``end_id`` alone. Rows without a doc_id are left
    out; rows that repeat one are documents of their own, next to each other.
    An empty table gives a file without documents. Other columns of ``docs``
    are not read.
    """
    definition = read_tokenizer(tokenizer)
    end = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0

        def group() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_group(part, start, doc_ids, texts)], schema=arrow)

        for batch in batches:
            for first, ids, ends in encoder(definition).encode(batch.column("text")):
                doc_ids += batch.column("doc_id").slice(first, len(ends) - 1).to_pylist()
                own = [np.append(ids[a:b], end) for a, b in zip(ends[:-1], ends[1:])]
                texts += own
                held += sum(map(len, own))
                if held >= GROUP_TOKENS:
                    yield group()
                    start, held, doc_ids, texts = start + held, 0, [], []
        if texts:
            yield group()

    block = pa.struct([("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
    arrow = pa.schema(
        [("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
         ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(block))]
    )
    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), ids."""
    groups = spark.read.schema(SCHEMA).parquet(path)
    # One row per part of the file, so the running sum and the broadcast are small.
    parts = groups.groupBy("part").agg(
        F.min(F.col("doc_ids")[0]).alias("first"),
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens"),
    )
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = group_ids(row)
                ends = np.concatenate([[0], np.cumsum(row["sizes"])])
                own = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"] + row["before"]),
                     pa.array(np.diff(ends)), pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    return groups.join(F.broadcast(parts), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    )


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token file and read back from it."""
    path = fresh_path(spark, "tokens", "documents")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path(TOKENIZER))
    return read_token_file(spark, path).drop("ids")
