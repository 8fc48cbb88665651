"""Statistics of whole document texts that the quality rules and the classifier use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole-number statistics, in column order.
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_echo_words",
    "n_capitals", "n_small", "n_digits", "n_marks", "n_distinct",
]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a window of five words found at least twice."""
    total = len(ids) - REPEAT_WINDOW + 1
    if total < 2:
        return 0
    code = np.zeros(total, np.uint64)
    for k in range(REPEAT_WINDOW):
        code = (code ^ (code >> np.uint64(29))) * _MIX + ids[k : k + total]
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    change = np.zeros(len(ids) + 1, np.int64)
    found = np.zeros(total, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    starts = np.flatnonzero(found)
    change[starts] += 1
    change[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text; all 0 for a null or empty one."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    chars = np.frombuffer(b"".join(words), np.uint8)
    seen = np.bincount(chars, minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(chars) - int(seen[0x80:0xC0].sum()),
        int(sum(seen[c] for c in SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(ids),
        len(lines),
        int((ids[1:] == ids[:-1]).sum()),
        int(seen[65:91].sum()),
        int(seen[97:123].sum()),
        int(seen[48:58].sum()),
        int(seen[33:48].sum() + seen[58:65].sum()),
        len(known),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every document, each text read whole, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t.as_py()) for t in batch.column(1)]
            table = np.array(rows, np.int64).reshape(-1, len(COUNTS))
            columns = [batch.column(0), *(pa.array(table[:, i]) for i in range(len(COUNTS)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS])

    picked = docs.select("doc_id", F.col("text").cast("binary"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """Length-free ratios of ``COUNTS`` rows, for models; rows without words give zeros."""
    n = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    return np.column_stack(
        [
            np.log1p(n["n_words"]),
            n["word_chars"] / words,
            n["n_symbols"] / words,
            n["n_dup_lines"] / np.maximum(n["n_lines"], 1),
            n["n_repeat_words"] / words,
            n["n_echo_words"] / words,
            n["n_capitals"] / np.maximum(n["n_capitals"] + n["n_small"], 1),
            n["n_digits"] / chars,
            n["n_marks"] / words,
            n["n_distinct"] / words,
            words / np.maximum(n["n_lines"], 1),
        ]
    )


def labelled_sample(stats: DataFrame, labels: DataFrame, most_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``(features, quality)`` of at most ``most_rows`` labelled documents, picked by a seeded hash.

    Rows whose quality is neither 0 nor 1 are left out.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    drawn, place = stats.join(known, "doc_id"), F.xxhash64("doc_id", F.lit(seed))
    # Spark sends the first rows of every partition to the driver: leave only about as many as are wanted.
    total = drawn.count()
    if total > most_rows:
        drawn = drawn.where(place < min(int(2**64 * (1.2 * most_rows + 100) / total), 2**64 - 1) - 2**63)
    drawn = drawn.orderBy(place, "doc_id", "quality").limit(most_rows)
    table = drawn.select(*COUNTS, "quality").toPandas().to_numpy(np.int64).reshape(-1, len(COUNTS) + 1)
    return features(table[:, :-1]), table[:, -1]
