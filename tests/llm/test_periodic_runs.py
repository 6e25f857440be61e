"""Lyndon lengths and runs against their definitions, and odd documents."""

from __future__ import annotations

import hashlib
import random

import pytest

from claimsight.llm.periodic_runs import lyndon_lengths, periodic_runs, run_report, word_runs


def _longest_lyndon(letters):
    def is_lyndon(word):
        return all(word < word[k:] for k in range(1, len(word)))

    return [
        max(end - start for end in range(start + 1, len(letters) + 1) if is_lyndon(letters[start:end]))
        for start in range(len(letters))
    ]


def _runs(words):
    """Every stretch in which words one period apart agree, by comparing all."""
    found, n = set(), len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            stretch = words[at : at + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.add((at, length, period))
            at = max(at + 1, end)
    return sorted(found)


def test_lyndon_lengths_follow_the_definition():
    draw = random.Random(5)
    for _ in range(400):
        letters = [draw.randrange(draw.choice([1, 2, 3, 4])) for _ in range(draw.randint(0, 14))]
        assert lyndon_lengths(letters) == _longest_lyndon(letters)


def test_runs_equal_those_found_by_comparing_all():
    draw = random.Random(6)
    for _ in range(3000):
        block = [draw.randrange(3) for _ in range(draw.randint(1, 6))]
        letters = [draw.randrange(3) for _ in range(draw.randint(0, 15))]
        letters += (block * 9)[: draw.randint(0, 45)] + [draw.randrange(3) for _ in range(draw.randint(0, 9))]
        words = [b"w%d" % x for x in letters]
        assert word_runs(words) == _runs(words)


def test_each_run_is_cut_to_one_period(spark, make_docs, prose):
    texts = {
        1: "a b a b a b a b c",
        2: "x x x x x",
        3: "x\tx\nx x  x x",
        4: "A a A a A a",
        5: f"start {prose(30, 2)} " + "no more of this " * 5 + "end",
        6: "word " * 50_000,
    }
    rows = {r["doc_id"]: r for r in periodic_runs(make_docs(list(texts.items()))).collect()}
    assert [tuple(r) for r in rows[1]["runs"]] == [(0, 8, 2)] and rows[1]["collapsed"] == "a b c"
    assert rows[2]["runs"] == [] and rows[2]["collapsed"] == texts[2]
    assert [tuple(r) for r in rows[3]["runs"]] == [(0, 6, 1)] and rows[3]["collapsed"] == "x"
    assert rows[4]["runs"] == []
    assert [tuple(r) for r in rows[5]["runs"]] == [(31, 20, 4)]
    assert rows[5]["collapsed"] == f"start {prose(30, 2)} no more of this end"
    assert [tuple(r) for r in rows[6]["runs"]] == [(0, 50_000, 1)] and rows[6]["collapsed"] == "word"


def test_report_names_the_longest_run(spark, make_docs):
    text = "a a a a a a b c b c b c b c d d d d d d"
    row = run_report(make_docs([(1, text)])).first()
    lines = "0,6,1\n6,8,2\n14,6,1\n"
    assert row.asDict() == {
        "doc_id": 1, "n_runs": 3, "start": 6, "length": 8, "period": 2, "exponent_milli": 4000,
        "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(b"a b c d").hexdigest(),
    }


def test_odd_rows_have_a_defined_result(spark, make_docs, odd_rows):
    rows = periodic_runs(make_docs(odd_rows)).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 2, 3, 4, 4, 5, 6, 7, 8]
    by_id = {r["doc_id"]: r for r in rows}
    assert all(by_id[i]["n_words"] == 0 and by_id[i]["collapsed"] == "" for i in (1, 2, 3, 8))
    assert by_id[6]["n_words"] == 60_000
    assert by_id[7]["collapsed"] == odd_rows[8][1]


@pytest.mark.parametrize("job", [periodic_runs, run_report])
def test_empty_table(spark, make_docs, job):
    assert job(make_docs([])).collect() == []
