"""Text rules agree with Python's str.strip and str.title on random mixed-script text."""

from __future__ import annotations

import random

from basketlens import functions as fx
from basketlens.functions.text import WHITESPACE

ALPHABET = (
    "abcxyzABCXYZ" "éüñçÉÜÑÇøØåÅ" "αβγΑΒΓ" "абвАБВ" "東港市" "0123456789" "-_'.,&/()" + WHITESPACE
)


def test_strip_and_title_match_python_on_random_text(spark):
    rng = random.Random(42)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 24))) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    rows = df.select("i", fx.strip_space("v").alias("s"), fx.title_case(fx.strip_space("v")).alias("t")).collect()
    bad = [(values[r.i], r.s, r.t) for r in rows if r.s != values[r.i].strip() or r.t != values[r.i].strip().title()]
    assert bad == []


def test_gender_ignores_case_and_outer_space(spark):
    rng = random.Random(7)
    words = ["male", "female", "other", "unknown", "m", "non-binary"]
    values = []
    for _ in range(300):
        w = rng.choice(words)
        w = "".join(c.upper() if rng.random() < 0.5 else c for c in w)
        values.append(rng.choice(["", " ", "\t", "　"]) + w + rng.choice(["", " ", "\n"]))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.g for r in df.select(fx.normalize_gender("v").alias("g")).collect()]
    want = [v.strip().title() if v.strip().title() in ("Male", "Female", "Other", "Unknown") else "Unknown" for v in values]
    assert got == want
