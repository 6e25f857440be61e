"""Stretches of words that repeat over and over, and texts without them.

A run is a stretch in which every word equals the word one period earlier, and
which no neighbouring word continues. Each run has a root: one period of it
that is a Lyndon word, smaller than all its own rotations, under some order of
the words or under the reverse of that order. So it is enough to know, under
both orders, the longest Lyndon word that starts at each position. The first
phase of Baier's suffix sorter finds exactly that: it sorts positions into
groups of equal longest Lyndon words in linear time. Every root is then
extended to both sides as far as words one period apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6

# Rows returned at a time, so that memory follows the texts at hand.
ROWS = 256

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Groups are visited from the greatest down. Each member points to the
    nearest earlier position in a smaller group. A position with ``k`` pointers
    from one group has that group's word ``k`` times right behind its own, so
    it moves to a new group just above its old one, for the longer word.
    """
    n = len(letters)
    # Positions count from 1; position 0 stands before the text.
    members: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    group = [0] * (n + 1)
    for i, letter in enumerate(letters, 1):
        members[letter].append(i)
        group[i] = letter
    top = len(members) - 1
    length = [1] * len(members)
    below = list(range(-1, top))
    above = [*range(1, top + 1), -1]
    nearest = [0] * (n + 1)
    visited = bytearray(n + 1)
    current = top
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            visited[i] = 1
        pointers: dict[int, int] = {}
        for i in own:
            p = i - 1
            while visited[p]:
                p = nearest[p]
            nearest[i] = p
            if p:
                pointers[p] = pointers.get(p, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in pointers.items():
            moves.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new = len(length)
            for p in moves[times, old]:
                group[p] = new
            members.append(moves[times, old])
            length.append(length[old] + times * length[current])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return [length[g] for g in group[1:]]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` agree."""
    most, done, step = min(len(a), len(b)), 0, 32
    while done < most:
        end = min(most, done + step)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return most


def runs_of(letters: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of at least LEAST_PERIODS periods
    and LEAST_WORDS letters."""
    found = set()
    _, letters = np.unique(letters, return_inverse=True)
    for ordered in (letters, letters.max(initial=0) - letters):
        roots = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        # A run of four periods or more holds at least three whole roots in a row.
        i = np.arange(len(roots))
        i = i[i + 2 * roots < len(roots)]
        period = roots[i]
        i = i[(roots[i + period] == period) & (roots[i + 2 * period] == period)]
        seen: dict[int, int] = {}
        for at, p in zip(i.tolist(), roots[i].tolist()):
            if at + p <= seen.get(p, 0):
                continue
            end = at + p + common_length(letters[at:], letters[at + p :])
            start = at - common_length(letters[:at][::-1], letters[: at + p][::-1])
            seen[p] = end
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * p):
                found.add((start, end - start, p))
    return found


def recurring_stretches(letters: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that can hold runs, as (start, end); no run reaches out of one.

    Each three words in a row that lie inside a run of at least four periods
    occur three times or more, so a run lies among such triples only.
    """
    if len(letters) < LEAST_WORDS:
        return []
    codes = letters.astype(np.uint64)
    triples = (codes[:-2] * _SPREAD + codes[1:-1]) * _SPREAD + codes[2:]
    _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
    often = np.concatenate([[False], times[which] >= LEAST_PERIODS - 1, [False]])
    edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
    return [(a, b + 2) for a, b in edges.tolist() if b + 2 - a >= LEAST_WORDS]


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of words, by start, then
    period."""
    codes: dict[bytes, int] = {}
    letters = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    return sorted(
        (first + start, length, period)
        for first, end in recurring_stretches(letters)
        for start, length, period in runs_of(letters[first:end])
    )


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            sizes, runs, texts = [], [], []
            for text in part.column("text"):
                # bytes.split() parts at exactly the six ASCII blanks.
                words = (text.as_py() or "").encode().split()
                found = word_runs(words)
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document its number of words, its runs by start and period, and its
    text with each run cut to one period, words joined by one space.

    Words are what lies between blanks and are compared exactly. A null, empty
    or blank text has no words and an empty ``collapsed``. Rows without a
    doc_id get no row; rows that repeat one each get their own. An empty table
    gives an empty result. Other columns of ``docs`` are not read. Every text
    is worked on alone, so nothing is shuffled.
    """
    rows = docs.where(F.col("doc_id").isNotNull())
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_find, SCHEMA)


def run_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document the number of runs, the longest one (ties: smallest start,
    then period) and digests of all runs and of the collapsed text.

    ``runs_sha256`` digests one line ``start,length,period`` per run. Without a
    run the columns of the longest one are null.
    """
    key = F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, text).withColumn("_longest", F.array_min(key))
    length, period = -F.col("_longest.l"), F.col("_longest.p")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.s").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
