"""Exact and near duplicates against brute force over made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from claimsight.llm import near_dedup
from claimsight.llm.components import components
from claimsight.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, split_buckets


def test_exact_groups_match_brute_force(make_docs, odd_rows, prose):
    rows = odd_rows + [(100 + i, prose(20, i % 5) + " " * (i % 3)) for i in range(60)]
    groups = defaultdict(list)
    for i, text in rows:
        if i is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    assert Counter(map(tuple, exact_duplicates(make_docs(rows)).collect())) == expected


def test_exact_filter_keeps_columns_and_rows_without_id(make_docs):
    docs = make_docs([(1, "a b"), (2, "a  b"), (3, "c"), (None, "a b")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}


def test_full_buckets_split_until_they_fit():
    buckets = split_buckets({0: 5, 1: 5, 6: 1}, capacity=5, bits=3)
    assert buckets == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 4}
    assert split_buckets({3: 100}, capacity=5, bits=2)[3] == 3  # one key can't split


def brute_force(rows, words):
    sets = {}
    for i, text in rows:
        if i is not None:
            w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if x]
            sets[i] = {tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_near_filter_keeps_the_first_of_each_group(make_docs, odd_rows, prose):
    rows = odd_rows + [(100 + i, prose(80, i // 3) + " end" * (i % 3)) for i in range(30)]
    docs = make_docs(rows)
    kept = near_dedup.drop_near_duplicates(docs)
    first = {i for i, (_, _, stays) in brute_force(rows, 5).items() if stays}
    assert kept.columns == docs.columns
    # Rows without a doc_id stay, and so do all rows of a doc_id that stays.
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, _ in rows if i is None or i in first)


def test_near_groups_match_brute_force(make_docs, odd_rows, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 16)
    rows = list(odd_rows)
    # A chain of ever more edited copies: its ends differ, links join it.
    text = prose(100, 9).split()
    for i in range(40):
        text[(i * 7) % 100] = f"edit{i}"
        rows.append((200 + i, " ".join(text)))
    rows += [(300 + i, prose(30, i % 20)) for i in range(40)]
    for words in (2, 5):
        got = near_dedup.near_duplicates(make_docs(rows), words=words).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(rows, words)
        assert len(got) == len([i for i, _ in rows if i is not None])


def test_estimate_is_close_to_similarity():
    draw = np.random.default_rng(1)
    x = draw.integers(0, 2**64, 1000, dtype=np.uint64)
    for shared in (0, 500, 900, 1000):
        y = np.append(x[:shared], draw.integers(0, 2**64, 1000 - shared, dtype=np.uint64))
        a, b = (np.frombuffer(near_dedup.packed_bits(near_dedup.least_values(s)), np.uint64) for s in (x, y))
        assert abs(near_dedup.estimates(a, b[None])[0] - shared / (2000 - shared)) < 0.15


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, 100 + i) for i in range(50)]
    got = components(spark.createDataFrame(path + star, "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {i: 1 for i in range(1, 61)} | {i: 100 for i in [1000, *range(100, 150)]}


def test_empty_tables(make_docs):
    empty = make_docs([])
    assert exact_duplicates(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
