"""Removing repeated runs of lines across a corpus, by winnowing.

A line of four words or more counts as three units, a shorter one as one unit; a run of
lines is a copy if it has at least three units in all. So a line of four words can be a
copy by itself, while shorter lines only go together with their neighbours. In every window of three
units the smallest hash is selected. Two texts that share a run select the same
fingerprint in it, so only places with a repeated fingerprint are looked at closely:
there all windows around the fingerprint, to the left and to the right, are matched with
their earliest occurrence, and later ones are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import free_names, read_table, reliable_checkpoint, text_slices, written_table
from basketlens.llm.sequences import mixed, run_hashes, window_minima

#: Lines of this many words can be copies by themselves.
LEAST_WORDS = 4
#: Units of such a line, and of the shortest run that is compared.
WINDOW = 3


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, lines, owners)`` of all units: their hash, line number and text number."""
    hashes, lines, owners, weights = [], [], [], []
    for owner, text in enumerate(texts):
        for number, line in enumerate((text.as_py() or b"").split(b"\n")):
            words = len(line.split(None, LEAST_WORDS - 1))
            if words:
                hashes.append(xxhash.xxh64_intdigest(line.strip()))
                lines.append(number)
                owners.append(owner)
                weights.append(WINDOW if words >= LEAST_WORDS else 1)
    weight = np.array(weights, np.int64)
    nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    keys = mixed(np.repeat(np.array(hashes, np.uint64), weight) + nth.astype(np.uint64))
    return keys, np.repeat(np.array(lines, np.int64), weight), np.repeat(np.array(owners, np.int64), weight)


def line_fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, unit, first_line, windows)``: the selected places of all texts.

    ``windows`` holds the windows that selected the fingerprint, as ``(hash, last_line)`` in
    order of their start; the first of them starts at ``unit`` and ``first_line``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1)):
            keys, lines, owners = _units(part.column(1))
            if len(keys) < WINDOW:
                continue
            within = np.flatnonzero(owners[: 1 - WINDOW] == owners[WINDOW - 1 :])
            if not len(within):
                continue
            chosen, window = window_minima(keys, WINDOW)[within], run_hashes(keys, WINDOW)[within]
            first = np.flatnonzero(np.concatenate(([True], np.diff(chosen) != 0)))
            begin = np.searchsorted(owners, np.arange(part.num_rows))
            start = within[first]
            items = pa.StructArray.from_arrays(
                [pa.array(window.view(np.int64)), pa.array(lines[within]), pa.array(lines[within + WINDOW - 1])],
                ["hash", "first_line", "last_line"],
            )
            columns = [
                part.column(0).take(pa.array(owners[start])),
                pa.array(keys[chosen[first]].view(np.int64)),
                pa.array(start - begin[owners[start]]),
                pa.ListArray.from_arrays(pa.array([*first, len(within)], pa.int32()), items),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "unit", "windows"])

    picked = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    item = "struct<hash:long,first_line:long,last_line:long>"
    return picked.mapInArrow(run, f"doc_id {kind}, fingerprint long, unit long, windows array<{item}>")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, lines)``: the numbers (from 0) of the lines that repeat an earlier run.

    Earlier means a smaller ``doc_id``, or the same text further up. White space around a
    line does not count, and lines without words are passed over. Texts without such
    lines are left out.
    """
    places = written_table(line_fingerprints(docs), "line-fingerprints")
    repeated = places.groupBy("fingerprint").agg(F.count("*").alias("times")).where("times > 1")
    repeated = reliable_checkpoint(repeated.select("fingerprint"))
    near = places.join(repeated, "fingerprint", "left_semi")
    near = near.select("doc_id", "unit", F.posexplode("windows").alias("nth", "window"))
    windows = near.select("doc_id", (F.col("unit") + F.col("nth")).alias("unit"), "window.*")
    first = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count("*").alias("times"))
    first = reliable_checkpoint(first.where("times > 1").select("hash", "first"))
    later = windows.join(first, "hash").where(F.struct("doc_id", "unit") != F.col("first"))
    lines = later.select("doc_id", F.explode(F.sequence("first_line", "last_line")).alias("line"))
    return lines.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _without(text: str | None, lines: np.ndarray | None) -> str | None:
    if text is None or lines is None:
        return text
    gone = set(lines.tolist())
    return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every later copy of a run of lines deleted from ``text``.

    The other columns are unchanged, but ``n_chars``, if there is one, is counted anew for
    changed texts. All rows stay, even if no text is left. Null texts and rows with a null
    ``doc_id`` are unchanged. Rows that repeat a ``doc_id`` are taken for copies of one row.
    """
    owner, gone = free_names(docs, "_gone_id", "_gone")
    found = repeated_lines(docs).select(F.col("doc_id").alias(owner), F.col("lines").alias(gone))
    joined = docs.join(found, F.col("doc_id") == F.col(owner), "left")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([_without(t, g) for t, g in zip(texts, lines, strict=True)], dtype=object)

    whole = F.col(gone).isNull()
    changed = F.when(whole, F.col("text")).otherwise(cut(F.when(~whole, F.col("text")), gone))
    result = joined.withColumn("text", changed)
    if "n_chars" in docs.columns:
        count = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(count))
    return result.select(*docs.columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without later copies of line runs: ``doc_id`` and ``text``."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
