"""The whole pipeline over a small folder of made-up documents."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimsight.llm import bpe, decontamination, resampling

COPIES, EDITED, LEAKED, POOR = range(300, 320), range(320, 340), range(340, 350), range(350, 420)


@pytest.fixture(scope="module")
def texts(prose):
    """300 clean documents; then exact copies, edited copies, documents with a
    benchmark item, and shouted ones that are labelled poor."""
    good = {i: prose(120, i) for i in range(300)}
    return (
        good
        | {i: good[i - 300].replace(" ", "  ", 3) for i in COPIES}
        | {i: good[i - 300] + " postscript" for i in EDITED}
        | {i: f"{prose(60, i)} {prose(30, 5000 + i)} {prose(60, 900 + i)}" for i in LEAKED}
        | {i: prose(60, i).upper().replace(" ", "!! ") for i in POOR}
    )


@pytest.fixture(scope="module")
def tables(spark, make_docs, odd_rows, prose, texts):
    """Documents (odd rows under ids from 1,000 on), labels and benchmark."""
    odd = [(None if i is None else 1000 + i, text) for i, text in odd_rows]
    return {
        "documents": make_docs([*texts.items(), *odd]),
        "labels": spark.createDataFrame(
            [(i, int(i not in POOR)) for i in texts if i % 2] + [(None, 1), (1, None)], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(i, prose(30, 5000 + i)) for i in LEAKED] + [(1, None), (2, "")], "item_id long, text string"
        ),
    }


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tables, texts, tmp_path):
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows if r.doc_id < 1000} == set(range(300))
    library = Tokenizer.from_file(bpe.tokenizer_path(bpe.WORD_TOKENIZER))
    for r in rows:
        if r.doc_id < 20:
            assert list(r.ids) == library.encode(texts[r.doc_id], add_special_tokens=False).ids


def test_filters_return_the_columns_of_documents(tables):
    docs = tables["documents"]
    good = resampling.keep_good_documents(docs, tables["labels"])
    clean = decontamination.drop_leaked_documents(docs, tables["benchmark"])
    assert good.columns == clean.columns == docs.columns
    # Only the search for good text needs a doc_id.
    assert {r.doc_id for r in good.collect() if r.doc_id is None or r.doc_id < 1000} == set(range(350))
    kept = [r.doc_id for r in clean.collect()]
    assert set(range(420)) - set(kept) == set(LEAKED)
    assert len(kept) == docs.count() - len(LEAKED) and None in kept


def test_every_stage_takes_an_empty_table(spark, tables, tmp_path):
    for name, table in tables.items():
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
