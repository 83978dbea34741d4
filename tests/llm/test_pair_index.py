"""Encoding by pair index against the tokenizers library.  The texts are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keywise.llm import pair_index

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer file")

ODD = [
    None, "", " \n ", "aaaa aaaaa aaaaaaaaaaa", "hahahahaha banana bananana", "Don't WE'LL they're 'tis rock'n'roll", "x" * 5000,
    "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|EndOfText|> <|endoftext", "été été Ångstrom", " 　 ", "one two",
    "\U0001f600\U0001f600!!! ...?!", "İstanbul ΣΣ ẞ", "12345 3.14 a1b2", "\x00\x01 \x7f", "中文字 한국어",
]


def texts():
    rng = random.Random(12)
    letters = "aaaeeiinnstthor'-.!? \t\nABCéßñ日1"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.choice([5, 60, 900]))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(spark):
    plain = Tokenizer.from_file(FILE)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, [1]) for i, t in rows + rows[:5]], "doc_id long, text string, ids array<int>")
    got = pair_index.decode_ids(pair_index.encode_texts(docs.repartition(3), FILE), FILE).collect()
    assert len(got) == len(rows) + 5
    for row in got:
        ids = plain.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert row.ids == ids, rows[row.doc_id]
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_words_of_several_pieces_are_merged_together(monkeypatch):
    monkeypatch.setattr("keywise.llm.words._BYTES_AT_ONCE", 300)
    with open(FILE, encoding="utf-8") as f:
        encoder = pair_index.PairEncoder(f.read())
    rows = texts()
    found = [ids.tolist() for _, some in encoder.encode(pa.array(rows)) for ids in some]
    assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in rows]


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pair_index.decode_ids(pair_index.encode_texts(docs, FILE), FILE).collect() == []
    unknown = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert pair_index.decode_ids(unknown, FILE).first().decoded is None
