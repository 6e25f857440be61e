"""Shared lines against a plain count of who holds them, and odd documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from claimsight.llm.line_dedup import LineRuns, keep_shared_lines_once

EDGES = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), EDGES.sub("", line))


def _expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(doc_id)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(_key(line), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_shared_lines_equal_a_plain_count(spark, make_docs):
    draw = random.Random(9)
    shared = [f"Line number {i} that is long enough to count É" for i in range(12)] + ["too short", "", "  "]
    everywhere = "every single document of this test says this, word for word"

    def line():
        text = draw.choice(shared)
        return draw.choice([text, f" \t{text}\r", text.upper(), f"{text} {draw.random()}"])

    rows = [(i * 7 % 101, "\n".join([everywhere] + [line() for _ in range(draw.randint(0, 6))])) for i in range(100)]
    rows.append((500, everywhere + "\n" + everywhere))
    found = [tuple(r) for r in keep_shared_lines_once(make_docs(rows)).collect()]
    assert sorted(found) == _expected(rows)


def test_four_documents_are_not_enough_and_repeated_rows_are_one(spark, make_docs):
    line = "this sentence is found in only four different documents"
    rows = [(i, line) for i in (1, 2, 3, 4, 4, 4)]
    assert all(r["n_dropped"] == 0 for r in keep_shared_lines_once(make_docs(rows)).collect())


def test_runs_give_the_same_counts_in_any_order_of_batches(spark):
    draw = random.Random(2)
    seen = sorted({(draw.randrange(30), draw.randrange(200)) for _ in range(1500)})
    holders = defaultdict(set)
    for line, doc_id in seen:
        holders[line].add(doc_id)
    expected = {line: max(docs) for line, docs in holders.items() if len(docs) >= 5}
    for order in ([3, 2, 1, 0], [0, 1, 2, 3], [2, 0, 3, 1]):
        runs = LineRuns(spark)
        for part in order:
            rows = [(bytes([line]), doc_id) for line, doc_id in seen if doc_id // 50 == part]
            runs.add(spark.createDataFrame(rows, "line binary, doc_id long"))
            assert sum(map(len, runs.levels)) <= 2
        assert {r["line"][0]: r["newest"] for r in runs.shared().collect()} == expected


def test_odd_rows_have_a_defined_result(spark, make_docs, odd_rows):
    rows = [r for r in odd_rows if r[0] is not None]
    found = [tuple(r) for r in keep_shared_lines_once(make_docs(odd_rows)).collect()]
    assert sorted(found) == _expected(rows)
    assert (1, 1, 0, "") in found


def test_empty_table(spark, make_docs):
    assert keep_shared_lines_once(make_docs([])).collect() == []
