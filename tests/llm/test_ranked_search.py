import math
import random
import re
from collections import Counter

import pytest

from basketlens.llm import ranked_search as rs
from tests.llm.corpora import documents, empty, odd_documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def _expected(docs, items, k=10):
    """Every text scored for every item, term by term."""
    bags = {i: Counter(_terms(t)) for i, t in docs.items() if _terms(t)}
    total, held = sum(sum(b.values()) for b in bags.values()), Counter(t for b in bags.values() for t in b)
    for item, text in items.items():
        scored = []
        for doc, bag in bags.items():
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            worth = {t: 10**9 * bag[t] // (1000 * bag[t] + 8 * m) for t in set(_terms(text)) & set(bag)}
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * w for t, w in worth.items())
            scored += [(-score, doc)] if score > 0 else []
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1))


def _items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("settings", [{}, {"SLICE_ROOM": 4000, "FIRST_SHARE": 3}, {"MOST_TERMS": 60}])
def test_ranking_equals_scoring_every_text(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(rs, name, value)
    rng = random.Random(31)
    common = [f"Wort{i} é{i}" for i in range(40)]
    texts = [" ".join(rng.choices(common, k=rng.randrange(30))) + " " + sentence(rng, rng.randrange(8)) for _ in range(300)]
    texts += [texts[5]] * 15 + [None, "", "?!", "x-Y " * 4000]
    queries = [texts[i] + " wort1, WORT2!" for i in range(0, 120, 4)] + ["", None, "nowhere", "x y y", texts[7]]
    found = rs.search(documents(spark, texts), _items(spark, queries)).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(dict(enumerate(texts)), dict(enumerate(queries))))


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS n", "2 AS terms", "3 AS item", "4 AS score")
    items = _items(spark, ["same text", None]).selectExpr("*", "1 AS rank", "2 AS doc_id")
    rows = sorted(rs.search(docs, items).collect(), key=lambda r: r.rank)
    assert [r.doc_id for r in rows] == [7, 8, 8, None] and len({r.score for r in rows}) == 1
    assert rs.search(empty(docs), items).count() == rs.search(docs, empty(items)).count() == 0
