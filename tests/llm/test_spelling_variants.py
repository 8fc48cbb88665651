import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from basketlens.llm import spelling_variants as sv
from tests.llm.corpora import documents, empty, odd_documents


def _expected(counts):
    """Near words by comparing words that are equal but for one place."""
    near, cut = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            cut[i, word[:i] + word[i + 1 :]].add(word)
            shorter = word[:i] + word[i + 1 :]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in cut.values():
        for word in group:
            near[word] |= group - {word}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, form or "", root, counts[word], len(near[word]), counts.get(form, 0)


def _found(rows):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


@pytest.mark.parametrize("settings", [{}, {"BOX_WORDS": 60}, {"BOX_WORDS": 200, "SAMPLE_WORDS": 500, "LETTERS_AT_ONCE": 500}])
def test_near_words_equal_a_search_by_removed_letters(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(sv, name, value)
    rng = random.Random(41)
    counts = {"".join(rng.choices("abcé", k=rng.choice([1, 2, 5, 6, 7, 8]))): 10 ** rng.randrange(6) for _ in range(2500)}
    counts |= {"x" * 3000: 1, "x" * 2999: 100, "x" * 1500 + "y" + "x" * 1499: 20, "很好吗": 3, "很好🙂": 30, "Z": 5, "ZZ": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert _found(sv.group_variants(words).collect()) == sorted(_expected(counts))


def test_words_of_texts_with_misspellings(spark):
    rng = random.Random(42)
    lexicon = ["".join(rng.choices("abcdefÀéÿ", k=rng.randrange(5, 12))) for _ in range(300)]
    texts = ["-".join(rng.choices(lexicon, k=80)).upper().replace("É", "é") + " ABCDEFG×ab÷abcdefgh" for _ in range(120)]
    expected = Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            checksum = zlib.crc32(f"{doc}:{run}".encode())
            place = checksum % len(run)
            expected[run if checksum % 31 else run[:place] + run[place + 1 :]] += 1
    expected = {word: n for word, n in expected.items() if len(word) >= 7 and n >= 2}
    assert dict(sv.word_counts(documents(spark, texts), misspell=True).collect()) == expected


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS run", "2 AS word", "3 AS n")
    assert dict(sv.word_counts(docs, least_letters=4).collect()) == {"same": 4, "text": 4, "here": 4}
    words = spark.sql("SELECT * FROM VALUES (null, 5L, 1), ('', 9L, 1), ('ab', null, 2), ('abc', 50L, 3) AS t(word, n, box)")
    rows = sv.group_variants(words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near) for r in rows} == {"ab": ("abc", "abc", 0, 1), "abc": (None, "abc", 50, 1)}
    assert sv.group_variants(sv.word_counts(empty(docs))).count() == 0
