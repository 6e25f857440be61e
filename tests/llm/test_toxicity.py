"""Grades from made-up texts: held-out accuracy, many telling words, and
copies of one toxic text."""

from __future__ import annotations

import random

from claimsight.llm.toxicity import TOXIC_SEVERITY, fit_severity, severity

INSULTS = [f"insult{i}" for i in range(600)]


def _texts(prose, n, seed):
    """Every fifth text is toxic: it holds made-up insults, of which there are
    hundreds, so each is rare."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 5 == 0
        words = prose(60, seed * 100_000 + i).split()
        for _ in range(draw.randint(12, 40) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_every_telling_word_counts(spark, make_docs, prose):
    train, test = _texts(prose, 3000, 1), _texts(prose, 500, 2)
    labels = spark.createDataFrame([(i, t) for i, _, t in train], "doc_id long, toxic int")
    model = fit_severity(make_docs([r[:2] for r in train]), labels)
    assert len(model[0]) > 500
    found = dict(severity(make_docs([r[:2] for r in test]), model).collect())
    right = sum((found[i] >= TOXIC_SEVERITY) == bool(toxic) for i, _, toxic in test)
    assert right >= 0.99 * len(test)


def test_copies_of_one_toxic_text_do_not_make_its_words_toxic(spark, make_docs, prose):
    rows = _texts(prose, 1500, 3)
    story = prose(80, 77)
    rows += [(5000 + i, f"{story} insult1 insult2", 1) for i in range(400)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    model = fit_severity(make_docs([r[:2] for r in rows]), labels)
    assert severity(make_docs([(1, story)]), model).first()["severity"] < TOXIC_SEVERITY


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_severity(make_docs([]), none)
    assert severity(make_docs([]), model).collect() == []
    assert severity(make_docs([(1, "word"), (2, None)]), model).where("severity > 0.001").collect() == []
