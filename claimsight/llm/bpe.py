"""Byte-pair encoding with forced boundaries, and decoding.

A merge can only join bytes that stand side by side inside some token. Where a
text has a pair of bytes that no token of the vocabulary holds, and the
tokenizer parts words there anyway, the text may be cut: the ids of the
fragments, one after the other, are the ids of the text. Most fragments are
single words, so each different one in a block of texts is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.words import BLANKS, byte_blocks

BLOCK_BYTES = 1 << 22
# Different fragments whose ids a worker keeps between blocks.
REMEMBERED = 1 << 18
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON with padding and truncation off. It travels to the
    tasks as text, so only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file) | {"truncation": None, "padding": None}, ensure_ascii=False)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible letter: itself
    where it is visible in Latin-1, else the next free one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def boundary_pairs(tokenizer, suffix: str | None) -> np.ndarray:
    """A table of 256 x 256 pairs of bytes, true where a text may be cut.

    The pair must be inside no token, in neither case, and the tokenizer must
    part words there: between ASCII letters, digits and symbols of different
    kinds, before white space, and after it if white space gives no ids.
    """
    bytes_of = _byte_of_letter()
    held = np.zeros((256, 256), bool)
    for token in tokenizer.get_vocab():
        text = token.removesuffix(suffix) if suffix else token
        data = [bytes_of.get(c) for c in text]
        for a, b in zip(data, data[1:]):
            if a is not None and b is not None:
                held[a, b] = True
    fold = np.arange(256)
    fold[ord("A") : ord("Z") + 1] += 32
    held |= held[fold][:, fold]
    kinds = np.zeros(256, int)
    for b in range(33, 127):
        kinds[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    known = kinds > 0
    cuts = known[:, None] & known & (kinds[:, None] != kinds)
    cuts |= (known | (np.arange(256) >= 128))[:, None] & blank
    if not tokenizer.encode(" \n", add_special_tokens=False).ids:
        cuts |= blank[:, None] & known
        # A first byte of a letter beyond ASCII.
        cuts |= blank[:, None] & (np.arange(256) >= 0xC2)
    return cuts & ~held


class Encoder:
    """Encodes columns of texts as the tokenizers library would, text by text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.cuts = boundary_pairs(self.tokenizer, parts["model"].get("end_of_word_suffix")).reshape(-1)
        self.folds = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.letters = {b: c for c, b in _byte_of_letter().items()}
        self.known: dict[str, bytes] = {}
        # Without a decoder, tokens are joined by spaces.
        self.tokens = None
        if parts.get("decoder") is None:
            size = self.tokenizer.get_vocab_size()
            self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def _plain(self, text: str) -> bool:
        """Whether a fragment is one word of letters that the tokenizer passes
        to its merges as it is or, if it folds case, lower-cased. Beyond
        Latin letters, folding and composing are left to the library."""
        if self.folds:
            return text.isalpha() and max(text) < "\u0130"
        return text.removeprefix(" ").isalpha()

    def _fragment(self, text: str) -> bytes:
        if self._plain(text):
            data = (text.lower() if self.folds else text).encode()
            ids = [t.id for t in self.tokenizer.model.tokenize(data.decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _fragments(self, texts: list[str]) -> list[bytes]:
        """The ids of each fragment; the first ``REMEMBERED`` ones are kept."""
        ids = list(map(self.known.get, texts))
        for k, own in enumerate(ids):
            if own is None:
                ids[k] = own = self._fragment(texts[k])
                if len(self.known) < REMEMBERED and len(texts[k]) < 64:
                    self.known[texts[k]] = own
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """As the library decodes, special tokens included."""
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of texts: first row, all their ids, and where each text's
        ids begin, with the end of the last."""
        for first, data, at in byte_blocks(column, BLOCK_BYTES):
            begins = np.zeros(len(data) + 1, bool)
            pairs = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
            begins[1 : len(data)] = self.cuts[pairs]
            begins[at] = True
            starts = np.flatnonzero(begins)
            fragments = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
            ).dictionary_encode()
            ids = self._fragments(fragments.dictionary.cast(pa.large_string()).to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            flat = np.frombuffer(b"".join(ids), np.uint32)
            of = fragments.indices.to_numpy()
            lengths = sizes[of]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            places = np.repeat((np.cumsum(sizes) - sizes)[of] - ends[:-1], lengths) + np.arange(ends[-1])
            yield first, flat[places], ends[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    return Encoder(definition)


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every document, with the tokenizer file ``tokenizer``
    and no special tokens added.

    Null and empty texts have no ids. Rows without a doc_id get no row; rows
    that repeat one each get a row. An empty table gives an empty result.
    Other columns of ``docs`` are not read.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in encoder(definition).encode(batch.column("text")):
                rows = batch.column("doc_id").slice(first, len(ends) - 1)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([rows, lists], ["doc_id", "ids"])

    return texts_of(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) of every row of ``encoded`` (doc_id, ids), special tokens
    included. Null and empty ids give an empty text."""
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (np.array(x or [], np.uint32) for x in batch.column("ids").to_pylist())
            texts = list(map(encoder(definition).decode, ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to: doc_id,
    n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers),
    decoded_sha256. Rows are treated as in ``encode_documents``."""
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in encoder(definition).encode(batch.column("text")):
                own = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
                texts = map(encoder(definition).decode, own)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(own)), pa.array(np.diff(ends)),
                     pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return texts_of(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the word tokenizer."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip_digests(docs, tokenizer_path(WORD_TOKENIZER))
