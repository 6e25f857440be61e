"""Words of many texts as 64-bit hashes, computed a block of texts at a time.

The functions here run inside Arrow-fed Spark tasks. A block holds the UTF-8
bytes of some whole texts end to end, so each step is one numpy call over all
of them and memory follows the block size, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# A fixed odd multiplier and one fixed random number per byte value.
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class Block:
    """Words of some consecutive texts; text ``i`` has the words
    ``offsets[i]`` to ``offsets[i + 1]``."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that each depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, BLOCK_BYTES), _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES)


@cache
def _tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return inside, values


def byte_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of at most ``limit`` bytes (a longer text is a
    block of its own): first row, bytes, and offsets of the texts in them.
    A null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_blocks(column: pa.Array, separators: bytes = BLANKS, fold_case: bool = True) -> Iterator[Block]:
    """The words of every text, each a longest run without ``separators``.
    ``fold_case`` makes A-Z equal to a-z."""
    inside_table, values = _tables(separators, fold_case)
    for first, data, at in byte_blocks(column):
        n = data.size
        inside = inside_table[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = at[1:] > at[:-1]
        opens[at[:-1][filled]] = inside[at[:-1][filled]]
        closes[at[1:][filled] - 1] = inside[at[1:][filled] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if n <= BLOCK_BYTES:
            up, down = _block_powers()
        else:
            up, down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * up[:n], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        hashes += (ends - starts).astype(np.uint64)
        yield Block(first, mix(hashes), np.searchsorted(starts, at), starts, ends)


def text_words(text: str | None, separators: bytes = BLANKS, fold_case: bool = True) -> np.ndarray:
    """Word hashes of one text."""
    return next(word_blocks(pa.array([text], pa.string()), separators, fold_case)).hashes
