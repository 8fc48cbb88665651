import os
import random

import pytest
from tokenizers import Tokenizer

from basketlens.llm import token_counts as tc
from tests.llm.corpora import documents, empty, odd_documents, sentence

#: Made-up texts that are hard to cut: markers, contractions, several kinds of space, no spaces.
HARD = [
    "a<|endoftext|>b <|startoftext|> c <|ENDOFTEXT|>",
    "Don't  DO\n\n it's \t we'll\r\nsee  \n x",
    "\x1c a \x85 b　c 　d\n 　e   f",
    "école ́x  İstanbul ΣΣ ﻿z",
    "很好 很好吗 🙂🙂 👩‍👩‍👧",
    "x" * 5000 + " 1234567 ..!? " + " " * 300,
    " leading and trailing ",
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("shared", [0, 40, 1 << 18])
def test_counts_equal_those_of_whole_texts(spark, monkeypatch, name, shared):
    monkeypatch.setattr(tc, "MOST_SHARED", shared)
    monkeypatch.setattr(tc, "SLICE_BYTES", 4000)
    rng = random.Random(21)
    texts = HARD + [sentence(rng, rng.randrange(0, 60)) + " The end, the END." for _ in range(60)]
    tokenizer = Tokenizer.from_file(_path(name))
    expected = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert sorted(map(tuple, tc.count_tokens(documents(spark, texts), _path(name)).collect())) == expected


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS row", "2 AS rare", "3 AS piece", "4 AS n_bytes")
    rows = tc.count_tokens(docs, _path("word_bpe_49k.json")).collect()
    assert len(rows) == docs.count() and {(r.n_bytes, r.n_tokens) for r in rows if r.doc_id in (0, 1)} == {(0, 0)}
    assert [r.n_tokens for r in rows if r.doc_id is None] == [3]
    assert tc.count_tokens(empty(docs), _path("word_bpe_49k.json")).count() == 0
