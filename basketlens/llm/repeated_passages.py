"""Passages that occur more than once in a corpus, by a sparse suffix array.

Only suffixes that start at content-selected places (minimisers) are retained, about one
in six. All suffixes are sorted across the cluster by a hash of their first words, and each is
compared with its neighbours in that order: equal neighbours start a repeated passage.
Matches that follow each other in a text are joined if all of them occur earlier in the
corpus or none does, and each joined match is extended word by word to the left and to the
right against the neighbour's text.

Every passage of ``LEAST_WORDS`` words or more that occurs twice is found; a repeat of
fewer than ``SUFFIX_WORDS`` words never is. Between the two it depends on the places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.common import read_table, text_slices, written_table
from basketlens.llm.sequences import run_hashes, window_minima

#: Repeats of this many words are always found.
LEAST_WORDS = 50
#: Words whose hash suffixes are sorted and compared by.
SUFFIX_WORDS = 40
#: Words that choose a place; one of ``REACH + 1`` neighbouring places is always retained.
GRAM_WORDS, REACH = 4, LEAST_WORDS - SUFFIX_WORDS


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, and where each text starts (with the end of the last)."""
    known: dict[bytes, int] = {}
    ids, starts = [np.zeros(0, np.int64)], [0]
    for text in texts:
        words = (text.as_py() or b"").split()
        ids.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        starts.append(starts[-1] + len(words))
    return np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))[np.concatenate(ids)], np.array(starts)


def sparse_suffixes(docs: DataFrame) -> DataFrame:
    """``(suffix, doc_id, word)``: the retained suffixes, as a hash of their first words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1)):
            keys, starts = _word_keys(part.column(1))
            if len(keys) < LEAST_WORDS:
                continue
            owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
            within = owner[: len(keys) - LEAST_WORDS + 1] == owner[LEAST_WORDS - 1 :]
            places = window_minima(run_hashes(keys, GRAM_WORDS), REACH + 1)[: len(within)]
            places = np.unique(places[within])
            suffix = run_hashes(keys, SUFFIX_WORDS)[places]
            ids = part.column(0).take(pa.array(owner[places]))
            columns = [pa.array(suffix.view(np.int64)), ids, pa.array(places - starts[owner[places]])]
            yield pa.RecordBatch.from_arrays(columns, ["suffix", "doc_id", "word"])

    picked = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(run, f"suffix long, doc_id {kind}, word long")


def _neighbours(suffixes: DataFrame) -> DataFrame:
    """Each repeated suffix with the place of an equal neighbour in sorted order.

    The sort spreads equal suffixes over several tasks if there are many. What stands at
    the edges of a task is compared with the edges of the others in a second step.
    """
    ordered = suffixes.repartitionByRange("suffix", "doc_id", "word").sortWithinPartitions("suffix", "doc_id", "word")
    names = ["suffix", "doc_id", "word", "other_id", "other_word", "earlier", "edge"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: pa.Table, first: int, last: int, opens: bool, closes: bool) -> pa.Table:
            """Rows ``first`` to ``last`` (not included) with their matches, and the task's edges."""
            suffix, at = rows["suffix"].to_numpy(), np.arange(first, last)
            as_before = (at > 0) & (suffix[at] == suffix[at - 1])
            after = np.minimum(at + 1, len(suffix) - 1)
            matched = as_before | ((after > at) & (suffix[at] == suffix[after]))
            edge = (opens & (at == first)) | (closes & (at == last - 1))
            take = matched | edge
            own = rows.take(pa.array(at[take]))
            pair = rows.take(pa.array(np.where(as_before, at - 1, after)[take], mask=~matched[take]))
            return pa.table([*own.columns, pair["doc_id"], pair["word"], as_before[take], edge[take]], names)

        held, done, opens = None, 0, True
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            rows = new if held is None else pa.concat_tables([held, new])
            # The last row waits for its successor; the one before it stays for comparison.
            last = len(rows) - 1
            if last > done:
                yield from compared(rows, done, last, opens, False).to_batches()
                opens = False
            held = rows.slice(max(last - 1, 0))
            done = len(held) - 1
        if held is not None:
            yield from compared(held, done, len(held), opens, True).to_batches()

    kind = suffixes.schema["doc_id"].dataType.simpleString()
    schema = f"suffix long, doc_id {kind}, word long, other_id {kind}, other_word long, earlier boolean, edge boolean"
    found = written_table(ordered.mapInArrow(run, schema), "suffix-neighbours")
    edges = found.where("edge").select("suffix", F.struct("doc_id", "word").alias("place"))
    across = edges.groupBy("suffix").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low != high")
    place = F.struct("doc_id", "word")
    open_ends = found.where("edge and (other_id is null or not earlier)").join(across, "suffix", "left")
    other = F.when(place != F.col("low"), F.col("low")).otherwise(F.col("high"))
    closed = open_ends.select(
        "suffix",
        "doc_id",
        "word",
        F.coalesce(other["doc_id"], "other_id").alias("other_id"),
        F.coalesce(other["word"], "other_word").alias("other_word"),
        F.coalesce(place > F.col("low"), F.lit(False)).alias("earlier"),
    )
    rest = found.where("not (edge and (other_id is null or not earlier))").drop("edge")
    return rest.unionByName(closed).where("other_id is not null")


def _common(left: Column, right: Column) -> Column:
    """How many leading elements two arrays share."""
    size = F.least(F.size(left), F.size(right))
    differ = F.array_position(F.zip_with(F.slice(left, 1, size), F.slice(right, 1, size), lambda a, b: a == b), False)
    return F.when(differ > 0, differ - 1).otherwise(size)


def _contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Up to ``REACH`` words before or after places in texts, nearest first.

    ``wanted`` has ``doc_id``, ``at`` (a word number), ``back`` and any ``label``.
    """
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("at", "back", "label")).alias("wanted"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(lists, "doc_id")
    exploded = texts.select("text", "wanted.at", "wanted.back", "wanted.label")
    label = wanted.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 0)):
            found = []
            for text, at, back in zip(*part.columns[:3], strict=True):
                words = (text.as_py() or b"").split()
                for place, before in zip(at.as_py(), back.as_py(), strict=True):
                    near = words[max(place - REACH, 0) : place][::-1] if before else words[place : place + REACH]
                    found.append([w.decode("utf-8", "replace") for w in near])
            labels = part.column(3).flatten()
            yield pa.RecordBatch.from_arrays([labels, pa.array(found, pa.list_(pa.string()))], ["label", "words"])

    return exploded.mapInArrow(run, f"label {label}, words array<string>")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage that occurs elsewhere too: one row per text and joined match.

    Returns ``doc_id``, ``first_word`` (from 0) and ``n_words`` of the passage, the place of
    another occurrence of its start (``other_id``, ``other_word``), and ``is_copy``: true if
    all of it occurs at a smaller ``doc_id`` or further up in the same text. Where a copied
    stretch touches one that occurs here first, each has a row, and the rows may overlap.
    Words are parted by ASCII white space and compared exactly. Null texts and ids give no rows.
    """
    near = _neighbours(written_table(sparse_suffixes(docs), "sparse-suffixes"))
    # Repeated rows have the same places; the others among them are not earlier ones.
    same = Window.partitionBy("doc_id", "word")
    other = F.min(F.struct("other_id", "other_word")).over(same)
    near = near.select("doc_id", "word", F.min("earlier").over(same).alias("earlier"), other.alias("other"))
    near = near.select("doc_id", "word", "earlier", "other.*")
    by_place = Window.partitionBy("doc_id").orderBy("word")
    turns = F.col("earlier") != F.lag("earlier").over(by_place)
    apart = F.coalesce((F.col("word") > F.lag("word").over(by_place) + SUFFIX_WORDS) | turns, F.lit(True))
    matches = near.withColumn("apart", apart.cast("int")).withColumn("match", F.sum("apart").over(by_place))
    place = F.struct("word", "other_id", "other_word")
    joined = matches.groupBy("doc_id", "match").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min("earlier").alias("is_copy")
    )
    joined = written_table(joined, "passages")
    asked = []
    for side, (text, at) in enumerate((("doc_id", "first.word"), ("first.other_id", "first.other_word"))):
        asked.append((text, F.col(at), True, side))
    for side, (text, at) in enumerate((("doc_id", "last.word"), ("last.other_id", "last.other_word")), 2):
        asked.append((text, F.col(at) + SUFFIX_WORDS, False, side))
    ask = [
        F.struct(F.col(text).alias("doc_id"), at.alias("at"), F.lit(back).alias("back"), F.lit(side).alias("side"))
        for text, at, back, side in asked
    ]
    wanted = joined.select(F.struct("doc_id", "match").alias("of"), F.explode(F.array(*ask)).alias("ask"))
    wanted = wanted.select("ask.doc_id", "ask.at", "ask.back", F.struct("of.doc_id", "of.match", "ask.side").alias("label"))
    words = _contexts(docs, wanted)
    sides = [F.max(F.when(F.col("label.side") == i, F.col("words"))).alias(f"side{i}") for i in range(4)]
    grown = words.groupBy("label.doc_id", "label.match").agg(*sides).select(
        "doc_id", "match", _common(F.col("side0"), F.col("side1")).alias("left"), _common(F.col("side2"), F.col("side3")).alias("right")
    )
    return joined.join(grown, ["doc_id", "match"]).select(
        "doc_id",
        (F.col("first.word") - F.col("left")).cast("long").alias("first_word"),
        (F.col("last.word") - F.col("first.word") + SUFFIX_WORDS + F.col("left") + F.col("right")).cast("long").alias("n_words"),
        F.col("first.other_id").alias("other_id"),
        (F.col("first.other_word") - F.col("left")).cast("long").alias("other_word"),
        "is_copy",
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(read_table(spark, folder, "documents"))
