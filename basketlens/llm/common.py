"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import checkpoint_dir, reliable_checkpoint

__all__ = [
    "WORD_GAP", "bound", "checkpoint_dir", "free_names", "id_remainder", "read_table", "reliable_checkpoint",
    "sent_whole_if_small", "shared_folder", "text_slices", "words", "written_table",
]

#: Java pattern of the white space between words: space, and tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder, unique to this call."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back, its lineage cut."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``most_bytes`` of text each, in order; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if len(sizes):
        yield batch.slice(start)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for new columns, each with underscores put before it until ``df`` has no such column."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\x0b\x0c"))
    return F.filter(F.split(trimmed, WORD_GAP), lambda word: word != "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sent_whole_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """A stored ``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df
