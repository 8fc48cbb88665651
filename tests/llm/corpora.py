"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "Ä ö ü", "x " * 3000, "a\n\n\nb\n", "same text here", "same text here"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(words))


def documents(spark, texts, first_id=0):
    """A ``documents`` table with one row per text."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null, empty, long and repeated texts, a repeated row, null columns and a null id."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "same text here", None, None, None), (77, "a b c d e f g", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(df):
    return df.where("false")
