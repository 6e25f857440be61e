"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimsight.llm import bpe, token_file

LETTERS = [*"aAbsStTrRvVmdDqz019''\"!?.,;:-_<>| \t\n\r", "é", "́", " ", "ß", "中", "😀", "\x00", "Σ", "'s", "'LL",
           "<|endoftext|>", "the", "İ", "²"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_give_the_ids_of_the_whole_text(name):
    draw = random.Random(4)
    texts = ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 40))) for _ in range(8000)]
    path = bpe.tokenizer_path(name)
    library, own = Tokenizer.from_file(path), bpe.Encoder(bpe.read_tokenizer(path))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [ids[a:b] for _, ids, ends in own.encode(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:])]
    assert [x.tolist() for x in got] == expected
    assert [own.decode(x) for x in got[:500]] == library.decode_batch(expected[:500], skip_special_tokens=False)


def test_documents_encode_and_decode(make_docs, odd_rows):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode_documents(make_docs(odd_rows), path)
    decoded = bpe.decode_documents(encoded, path).collect()
    expected = [(i, t or "") for i, t in odd_rows if i is not None]
    assert sorted(map(tuple, decoded)) == sorted(expected)
    assert bpe.encode_documents(make_docs([]), path).count() == 0


def test_token_file_reads_back_in_order(spark, make_docs, odd_rows, tmp_path):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    token_file.write_token_file(make_docs(odd_rows), str(tmp_path / "ids"), path)
    got = sorted(token_file.read_token_file(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    expected = sorted([(i, t or "") for i, t in odd_rows if i is not None], key=lambda r: r[0])
    assert [r.doc_id for r in got] == [i for i, _ in expected]
    for row, (_, text) in zip(got, expected):
        ids = [*library.encode(text, add_special_tokens=False).ids, token_file.END_ID]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("size", [1, 1023, 1024, 1025, 50_000])
def test_blocks_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(max=60_000).astype(np.uint32)
    symbols, shares = token_file.frequency_table(ids)
    assert shares.sum() == 1 << token_file.SCALE_BITS and shares.min() > 0
    row = token_file._group(0, 0, [1], [ids])
    assert np.array_equal(token_file.group_ids(row), ids)
    row["blocks"][0]["crc32"] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        token_file.group_ids(row)
