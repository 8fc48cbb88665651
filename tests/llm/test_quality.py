import random

import numpy as np
import pytest

from basketlens.llm import quality_classifier, quality_rules
from basketlens.llm.statistics import COUNTS, document_statistics, labelled_sample, text_counts
from tests.llm.corpora import documents, empty, odd_documents, sentence


def _plain_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return {
        "n_words": len(words),
        "word_chars": sum(len(w.decode()) for w in words),
        "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
    }


@pytest.mark.parametrize(
    "text", [None, "", "é|ü a#b\n\na#b\n a#b\na#b", "a b c d e f a b c d e", "u " * 50, "x y z\nx y z"]
)
def test_counts_match_plain_counting(text):
    got = dict(zip(COUNTS, text_counts(text.encode() if text else None), strict=True))
    assert {k: got[k] for k in _plain_counts(text)} == _plain_counts(text)


@pytest.fixture(scope="module")
def judged(spark):
    """Good and bad invented texts, and labels for two thirds of them."""
    rng = random.Random(3)
    good = [sentence(rng, rng.randrange(40, 300)) for _ in range(300)]
    bad = [" ".join(w + "***" for w in sentence(rng, 80).split()) for _ in range(100)]
    labels = [(i, int(i < 300)) for i in range(400) if i % 3]
    return documents(spark, good + bad), spark.createDataFrame(labels, "doc_id long, quality int")


def test_classifier_on_held_out_documents(judged):
    scores = quality_classifier.quality_scores(*judged).collect()
    held_out = [r for r in scores if r.held_out]
    assert len(scores) == 400 and len(held_out) > 40
    assert np.mean([r.predicted == (r.doc_id < 300) for r in held_out]) > 0.97
    assert quality_classifier.keep_good_documents(*judged).where("doc_id >= 300").count() < 5


def test_rules_reject_anomalies_and_keep_good_documents(judged):
    rows = quality_rules.rule_verdicts(*judged).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len([i for i in kept if i < 300]) >= 295 and not any(i >= 300 for i in kept)


def test_sample_of_labelled_rows_is_the_first_by_hash(spark, judged):
    stats = document_statistics(judged[0]).cache()
    every, quality = labelled_sample(stats, judged[1], 10_000, seed=9)
    some, some_quality = labelled_sample(stats, judged[1], 50, seed=9)
    assert len(every) == judged[1].count() and np.array_equal(some, every[:50]) and np.array_equal(some_quality, quality[:50])


def test_odd_rows_and_missing_labels(spark, judged):
    docs, labels = odd_documents(spark), judged[1]
    assert quality_classifier.quality_scores(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert {r.score for r in quality_classifier.quality_scores(docs, empty(labels)).collect()} == {0.5}
    rows = {r.doc_id: r for r in quality_rules.rule_verdicts(docs, empty(labels)).collect()}
    assert rows[0].base_failed and not rows[0].kept and rows[5].n_repeat_words == 3000
    assert quality_classifier.quality_scores(empty(docs), labels).count() == 0
    assert quality_rules.rule_verdicts(empty(docs), labels).count() == 0
