"""Secret spans against a plain search, and long unbroken strings. All strings
that look like credentials are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from claimsight.llm.secret_scan import ALLOWED, CANDIDATE, CLASS_LIMITS, highest_entropy, secret_spans

ASSIGN = re.compile(
    r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def _entropy(text, window=20):
    size = min(len(text), window)
    windows = (Counter(text[i : i + size]) for i in range(len(text) - size + 1))
    return max(-sum(n / size * math.log2(n / size) for n in w.values()) for w in windows)


def _looks_random(text):
    if re.search(ALLOWED, text):
        return False
    for pattern, bits in CLASS_LIMITS:
        if re.search(pattern, text):
            return _entropy(text) >= bits
    return False


def _spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    base = sorted(found)
    found += [(m.start(), 3, "entropy", m.end()) for m in re.finditer(CANDIDATE, text) if _looks_random(m[0])]
    return [",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans) for spans in (base, sorted(found))]


def test_spans_equal_a_plain_search(spark, make_docs):
    draw = random.Random(8)
    sets = [string.ascii_letters + string.digits, "0123456789abcdef", string.ascii_lowercase, "ab1", "+/=_-Az09"]

    def part():
        body = "".join(draw.choice(draw.choice(sets)) for _ in range(draw.randint(3, 60)))
        one_kind = draw.choice(sets)
        body = draw.choice([body, "".join(draw.choice(one_kind) for _ in range(draw.randint(3, 600)))])
        return draw.choice(["", "password = ", "Token:'", 'API_KEY="', "AKIA", "é 中😀 ", "secret=="]) + body

    rows = [(i, draw.choice([" ", "\n", "; "]).join(part() for _ in range(draw.randint(0, 12)))) for i in range(300)]
    found = {r["doc_id"]: r for r in secret_spans(make_docs(rows)).collect()}
    for doc_id, text in rows:
        base, spans = _spans(text)
        assert found[doc_id]["spans"] == spans
        assert found[doc_id]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()


def test_entropy_of_pieces_is_that_of_the_whole(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice("abcdefgh123") for _ in range(n)) for n in (1, 19, 20, 255, 256, 257, 275, 276, 520, 1100)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", highest_entropy(F.col("t")))
    for text, found in rows.collect():
        assert math.isclose(found, _entropy(text), abs_tol=1e-9)


def test_a_very_long_string_takes_time_in_proportion(spark, make_docs):
    draw = random.Random(2)
    text = "".join(draw.choices(string.ascii_letters + string.digits, k=1_000_000))
    began = time.monotonic()
    row = secret_spans(make_docs([(1, text)])).first()
    assert row["spans"].endswith(":1000000")
    assert time.monotonic() - began < 60


def test_empty_table(spark, make_docs):
    assert secret_spans(make_docs([])).collect() == []
