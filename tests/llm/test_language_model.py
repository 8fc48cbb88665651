import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from basketlens.llm import language_model as lm
from tests.llm.corpora import documents, empty, odd_documents, sentence


def _tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def _expected(docs, training):
    counts = Counter(w for t in training for w in _tokens(t))
    total = sum(counts.values())
    floor = math.log10(total + 0.1 * (len(counts) + 1))
    return [(len(_tokens(t)), sum(w in counts for w in _tokens(t)), sum(math.log10(counts[w] + 0.1) - floor for w in _tokens(t))) for t in docs]


def test_base_score_is_exact_with_a_small_table_of_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(lm, "MOST_FREQUENT", 100)
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(0, 200)) + " The END" for _ in range(80)]
    rows = sorted(lm.score_documents(documents(spark, texts), documents(spark, texts[:60])).collect())
    for row, (tokens, known, base) in zip(rows, _expected(texts, texts[:60]), strict=True):
        assert (row.n_tokens, row.n_known) == (tokens, known) and math.isclose(row.base_score, base, rel_tol=1e-9)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_tokens_of_odd_bytes(kind):
    # Made up: null and blank texts, all ASCII white space, and bytes that are no valid UTF-8.
    texts = [None, b"", b" \t\n", b"A\tb\nB\x0bc\x0cd\r\n a", b" a\x00 \x1c\xff \xc3\x84 \xc2\xa0x\x85 ", bytes(range(256)), b"end"]
    for some in (pa.array(texts, kind), pa.array(texts, kind).slice(3), pa.array([None], kind)):
        keys, ids, ends = lm._tokens(some)
        words = [[*(t or b"").lower().split(), b""] for t in some.to_pylist()]
        assert [int(k) for k in keys[ids]] == [xxhash.xxh64_intdigest(w) for text in words for w in text]
        assert ends.tolist() == np.cumsum([len(text) for text in words]).tolist()
        assert keys[0] == xxhash.xxh64_intdigest(b"") and len(set(keys.tolist())) == len(keys)


def _rounded(n):
    """The middle of the level that a count falls into."""
    if not n:
        return 0
    level = math.floor(math.log(n) / math.log(lm.LEVEL_RATIO) + 1e-9)
    low, high = math.ceil(lm.LEVEL_RATIO**level - 1e-9), math.ceil(lm.LEVEL_RATIO ** (level + 1) - 1e-9) - 1
    return (low + max(high, low)) / 2


def _bigram_score(text, words, pairs):
    every, score, before = sum(words.values()) + 0.1 * (len(words) + 1), 0.0, b""
    for word in _tokens(text):
        n, first = _rounded(words[word]), _rounded(words[before])
        single = (n + 0.1) / every
        follows = min(_rounded(pairs[before, word]), n, first) / max(first, 1) if first else single
        score += math.log10(0.7 * single + 0.3 * follows)
        before = word
    return score


@pytest.mark.parametrize("lowest", [1, 2, 4])
def test_score_equals_a_plain_bigram_model(spark, monkeypatch, lowest):
    rng = random.Random(15)
    phrases = [sentence(rng, 12) for _ in range(60)]
    texts = [" ".join(rng.choices(phrases, k=8)) + " " + sentence(rng, 20) for _ in range(60)] + [None, ""]
    texts += [texts[55]] * 5
    docs, learned = documents(spark, texts), F.col("doc_id") < 50
    words = Counter(w for t in texts[:50] for w in _tokens(t))
    pairs = Counter(p for t in texts[:50] for p in pairwise([b"", *_tokens(t)]))
    levels = [math.floor(math.log(n) / math.log(lm.LEVEL_RATIO) + 1e-9) + 1 for n in [*words.values(), *pairs.values()]]
    monkeypatch.setattr(lm, "FILTER_ROOM", lm.PROBES * sum(level for level in levels if level >= lowest))
    assert lm.lowest_stored_level(lm.ngram_counts(docs.where(learned))) == lowest
    expected = [_bigram_score(t, words, pairs) for t in texts]
    for marked in (learned, None):
        rows = sorted(lm.score_documents(docs, docs.where(learned), marked).collect())
        assert np.allclose([r.score for r in rows], expected)


def test_pairs_seen_in_training_raise_the_score(spark):
    rng = random.Random(5)
    phrases = [sentence(rng, 12) for _ in range(30)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(120)]
    rows = lm.score_documents(documents(spark, texts[100:]), documents(spark, texts[:100])).collect()
    assert sum(r.score for r in rows) > 0.7 * sum(r.base_score for r in rows)


def test_pairs_seen_once_raise_the_score(spark):
    words = [f"w{i}" for i in range(50)]
    docs = documents(spark, [" ".join(words), " ".join(words[::-1])])
    seen, turned = sorted(lm.score_documents(docs, docs.where("doc_id = 0")).collect())
    assert seen.score > turned.score + 10


def test_score_is_the_same_if_the_filter_is_too_small(spark, monkeypatch):
    rng = random.Random(14)
    phrases = [sentence(rng, 12) for _ in range(60)]
    texts = [" ".join(rng.choices(phrases, k=8)) + " " + sentence(rng, 20) for _ in range(60)]
    docs, training = documents(spark, texts), documents(spark, texts[:50])
    whole = [r.score for r in sorted(lm.score_documents(docs, training).collect())]
    monkeypatch.setattr(lm, "FILTER_ROOM", 9000)
    assert lm.lowest_stored_level(lm.ngram_counts(training)) > 2
    assert np.allclose([r.score for r in sorted(lm.score_documents(docs, training).collect())], whole)


def test_filter_never_misses_a_count(spark):
    rng = np.random.default_rng(6)
    keys, counts = rng.integers(-(2**62), 2**62, 5000), rng.integers(1, 10_000, 5000)
    rows = [(1, int(k), int(n)) for k, n in zip(keys, counts, strict=True)]
    bits = lm.build_filter(spark.createDataFrame(rows, "size int, key long, n long"))
    found = lm.stored_counts(bits, keys.view(np.uint64))
    assert (found * lm.LEVEL_RATIO >= counts * 0.99).all() and np.median(np.abs(np.log(found / counts))) < 0.25
    assert (lm.stored_counts(bits, rng.integers(0, 2**63, 5000).astype(np.uint64)) == 0).mean() > 0.99


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = lm.score_documents(docs, docs).collect()
    assert len(rows) == docs.count() and {r.n_tokens for r in rows if r.doc_id in (0, 1, 2)} == {1}
    untrained = lm.score_documents(docs, empty(docs)).collect()
    assert {r.n_known for r in untrained} == {0} and all(r.score <= 0 for r in untrained)
    assert lm.score_documents(empty(docs), docs).count() == 0
