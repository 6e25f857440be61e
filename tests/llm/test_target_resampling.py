"""Weights, scores and ranks against a plain calculation, the search for the
cutoff on odd scores, and odd documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from claimsight.llm.target_resampling import BUCKETS, cutoff_score, draw_towards


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def _expected(rows, target, percent=5):
    raw = Counter(b for _, text in rows for b in _features(text)[1])
    wanted = Counter(b for text in target for b in _features(text)[1])
    raw_all, wanted_all = sum(raw.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    out, able = [], []
    for doc_id, text in rows:
        if doc_id is None:
            continue
        words, features = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * raw_all / ((raw[b] + 1) * wanted_all))) for b in features)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(features), weight, score, None])
        if words >= 20:
            able.append(out[-1])
    able.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=str)


def test_draw_equals_a_plain_calculation(spark, make_docs, prose):
    rows = [(i, prose(10 + i % 40, i % 90)) for i in range(300)] + [(900, "Don't STOP—é1 " * 30)]
    target = [prose(60, 5), prose(60, 7), None]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40, 100):
        found = [tuple(r) for r in draw_towards(make_docs(rows), texts, percent=percent).collect()]
        assert sorted(found, key=str) == _expected(rows, target, percent)


@pytest.mark.parametrize("kind", ["spread", "equal", "one high value", "two values"])
def test_cutoff_is_exact_however_scores_are_spread(spark, kind):
    draw = random.Random(4)
    make = {
        "spread": lambda i: draw.randrange(-(10**12), 10**12),
        "equal": lambda i: 7,
        "one high value": lambda i: 10**9 if i == 0 else -i,
        "two values": lambda i: i % 2,
    }[kind]
    scores = [make(i) for i in range(3000)]
    table = spark.createDataFrame(list(enumerate(scores)), "doc_id long, score long")
    for k in (1, 150, 1500, 3000):
        # A bracket without any width has to grow before it holds the cutoff.
        assert cutoff_score(table, k, len(scores), margin=1e-6) == sorted(scores, reverse=True)[k - 1]


def test_odd_rows_have_a_defined_result(spark, make_docs, odd_rows):
    target = spark.createDataFrame([("one",)], "text string")
    found = [tuple(r) for r in draw_towards(make_docs(odd_rows), target, percent=100).collect()]
    assert sorted(found, key=str) == _expected(odd_rows, ["one"], 100)


def test_empty_tables(spark, make_docs, prose):
    none = spark.createDataFrame([], "text string")
    assert draw_towards(make_docs([]), none).collect() == []
    rows = [(i, prose(30, i)) for i in range(40)]
    found = [tuple(r) for r in draw_towards(make_docs(rows), none).collect()]
    assert sorted(found, key=str) == _expected(rows, [])
