"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Counts of all words and word pairs of the training documents are summed by Spark. Each
count is rounded down to a level on a logarithmic scale, and the filter stores the
n-gram once per level up to its own. A reader probes level after level until one is
missing; the last one found gives the count. The filter has a fixed size and goes to
every worker. If the n-grams are too many for it, those of the lowest levels stay in a
table, and each text gets the levels of its own ones from there by a join.

Exact word counts, for the unigram baseline, come from a bounded table of the most
frequent words; all other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import id_remainder, read_table, text_slices, written_table
from basketlens.llm.sequences import mixed

#: Ratio of neighbouring count levels.
LEVEL_RATIO = 1.5
#: The filter: segments that are filled independently, 64-bit words in each, bits set per entry.
SEGMENTS, SEGMENT_WORDS, PROBES = 256, 1 << 14, 3
#: Bits that may be set before false matches become frequent.
FILTER_ROOM = int(0.69 * SEGMENTS * SEGMENT_WORDS * 64)
#: Most words whose exact counts are sent to the workers.
MOST_FREQUENT = 1_000_000
#: Weight of the word pair against the single word in the probability.
PAIR_WEIGHT = 0.3
#: Added to every word count.
SMOOTHING = 0.1
#: Text that a task works on at a time; its arrays take up to twenty times as much memory.
SLICE_BYTES = 4 << 20
LOW_TYPE = "array<struct<key:long,level:int>>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(known, ids, ends)``: the distinct words, those of all texts as positions in ``known``,
    and where each text ends. Every text ends with an empty word, which is the first in ``known``."""
    # A blank text before all others brings the empty word first. Bytes that are no valid UTF-8 stay as they are.
    text = pc.ascii_lower(pa.concat_arrays([pa.array([b""], texts.type), texts]).cast(pa.binary()).view(pa.string()))
    # The space added to a text leaves an empty word behind the last one. A blank text has only that.
    text = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(text, "", " ", null_handling="replace"))
    words = pc.ascii_split_whitespace(text)
    ends = np.cumsum(pc.list_value_length(words).to_numpy()[1:], dtype=np.int64)
    words = words.flatten().dictionary_encode()
    known = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
    return known, words.indices.to_numpy()[1:].astype(np.int64), ends


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, ids, ends)``: a 64-bit key per distinct token, the tokens of all texts as
    positions in ``keys``, and where each text ends. Every text ends with token 0."""
    known, ids, ends = _words(texts)
    # Arrow would keep the memory of the split texts, several times their size, for later.
    pa.default_memory_pool().release_unused()
    return np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)), ids, ends


def _pairs(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key for every token with the token before it; a text's first follows an end."""
    word = keys[ids]
    return mixed(np.concatenate((keys[:1], word[:-1])) * np.uint64(3) + word)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``(size, key, n)``: how often each word (size 1) and word pair (size 2) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0, 2 * SLICE_BYTES):
                keys, ids, _ = _tokens(part.column(0))
                pairs, times = np.unique(_pairs(keys, ids), return_counts=True)
                for size, k, n in ((1, keys, np.bincount(ids, minlength=len(keys))), (2, pairs, times)):
                    columns = [np.full(len(k), size, np.int32), k.view(np.int64), n.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["size", "key", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(run, "size int, key long, n long")
    return found.where("n > 0").groupBy("size", "key").agg(F.sum("n").alias("n"))


def _places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter that holds each entry, and its bits there: one look-up tests them all."""
    spread = mixed(keys ^ np.uint64(level << 40))
    bits = np.zeros(len(keys), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
    word = (keys >> np.uint64(56)) * np.uint64(SEGMENT_WORDS) + (spread >> np.uint64(32)) % np.uint64(SEGMENT_WORDS)
    return word.astype(np.int64), bits


def _entries(counts: DataFrame) -> DataFrame:
    """``(key, level)`` of ``counts(size, key, n)``."""
    level = F.floor(F.log(F.col("n").cast("double")) / float(np.log(LEVEL_RATIO)) + 1e-9).cast("int") + 1
    return counts.select("key", level.alias("level"))


def lowest_stored_level(counts: DataFrame) -> int:
    """The lowest level from which on all n-grams fit the filter."""
    room = FILTER_ROOM
    for at, rows in sorted(_entries(counts).groupBy("level").count().collect(), reverse=True):
        room -= rows * at * PROBES
        if room < 0:
            return at + 1
    return 1


def build_filter(counts: DataFrame, lowest: int = 1) -> np.ndarray:
    """The filter filled with the n-grams of level ``lowest`` or more, as 64-bit words."""
    top_byte = F.shiftrightunsigned("key", 56).cast("int").alias("segment")

    def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        filled = np.zeros(SEGMENT_WORDS, np.uint64)
        keys, levels = table["key"].to_numpy().view(np.uint64), table["level"].to_numpy()
        for at in range(1, int(levels.max()) + 1):
            words, bits = _places(keys[levels >= at], at)
            np.bitwise_or.at(filled, words % SEGMENT_WORDS, bits)
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "words": [filled.tobytes()]})

    kept = _entries(counts).where(F.col("level") >= lowest).select(top_byte, "key", "level")
    whole = np.zeros((SEGMENTS, SEGMENT_WORDS), np.uint64)
    for segment, words in kept.groupBy("segment").applyInArrow(fill, "segment int, words binary").toLocalIterator():
        whole[segment] = np.frombuffer(words, np.uint64)
    return whole.ravel()


def _stored_levels(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which the filter holds each key, 0 if none."""
    levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(keys):
        level += 1
        words, bits = _places(keys, level)
        found = np.flatnonzero((filled[words] & bits) == bits)
        left, keys = left[found], keys[found]
        levels[left] = level
    return levels


def _level_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of each level, 0 for level 0."""
    low = np.ceil(LEVEL_RATIO ** np.maximum(levels - 1, 0) - 1e-9)
    high = np.maximum(np.ceil(LEVEL_RATIO**levels - 1e-9) - 1, low)
    return np.where(levels > 0, (low + high) / 2, 0)


def stored_counts(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The count the filter holds for each key, 0 if none: the middle of its level.

    A stored n-gram is never missed; a false match, or a level too many, is rare.
    """
    return _level_counts(_stored_levels(bits, keys))


def _with_low_levels(texts: DataFrame, counts: DataFrame, bits: Broadcast, lowest: int) -> DataFrame:
    """``texts(doc_id, text, learned)`` with ``low``: the ``(key, level)`` of their n-grams below ``lowest``.

    Texts of the training have all their n-grams in the table. If only n-grams seen once are
    below ``lowest``, that is all there is to know, and no join is needed for them.
    """
    none = F.lit(None).cast(LOW_TYPE)
    if lowest == 1:
        return texts.withColumn("low", none)
    if lowest == 2:
        rest = _looked_up(texts.where("NOT learned"), counts, bits, lowest)
        return texts.where("learned").withColumn("low", none).unionByName(rest)
    return _looked_up(texts, counts, bits, lowest)


def _looked_up(texts: DataFrame, counts: DataFrame, bits: Broadcast, lowest: int) -> DataFrame:
    """``texts`` with ``low``, found by a join. Equal texts ask for the same, so a digest stands for them."""
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            keys, ids, ends = _tokens(part.column(1))
            pairs, nth = np.unique(_pairs(keys, ids), return_inverse=True)
            every, owner = np.concatenate((keys, pairs)), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            at, owner = np.concatenate((ids, nth + len(keys))), np.concatenate((owner, owner))
            # All stored n-grams have at least the lowest level, so less than that is a false match.
            asked = (_stored_levels(bits.value, every) < lowest)[at]
            places = np.unique(owner[asked] * len(every) + at[asked])
            columns = [part.column(0).take(pa.array(places // len(every))), pa.array(every.view(np.int64)[places % len(every)])]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "key"])

    asked = texts.select("digest", "text").mapInArrow(run, "digest binary, key long")
    found = asked.join(_entries(counts).where(F.col("level") < lowest), "key")
    low = found.groupBy("digest").agg(F.collect_set(F.struct("key", "level")).alias("low"))
    return texts.join(low, "digest", "left").select("doc_id", "text", "learned", F.col("low").cast(LOW_TYPE))


def _counter(bits: np.ndarray, lowest: int, low: pa.StructArray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the counts of keys, from the filter or else from ``low``."""
    low_keys, first = np.unique(low.field("key").to_numpy().view(np.uint64), return_index=True)
    low_levels = low.field("level").to_numpy()[first]

    def counts(keys: np.ndarray) -> np.ndarray:
        levels = _stored_levels(bits, keys)
        levels[levels < lowest] = 0
        if len(low_keys):
            at = np.minimum(np.searchsorted(low_keys, keys), len(low_keys) - 1)
            levels = np.where((levels == 0) & (low_keys[at] == keys), low_levels[at], levels)
        return _level_counts(levels)

    return counts


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and counts of the most frequent words, sorted by key, and their least count."""
    bucket = F.floor(F.log2(F.col("n").cast("double")) * 4 + 1e-9).cast("int")
    least, total = 2.0**62, 0
    for at, rows in sorted(words.groupBy(bucket.alias("bucket")).count().collect(), reverse=True):
        total += rows
        if total > MOST_FREQUENT:
            break
        least = 2 ** ((at - 1e-6) / 4)
    least = int(np.ceil(least))
    table = words.where(F.col("n") >= least).select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order], least


def score_documents(docs: DataFrame, training: DataFrame, learned: Column | None = None) -> DataFrame:
    """Log10 probabilities of every text in ``docs``, learned from the texts of ``training``.

    Tokens are the words, with ASCII letters in lower case, and one end per text, so a
    null or empty text has one token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (exact smoothed word counts) and
    ``score`` (word and pair counts rounded to levels). With no training text every count is 0.
    Repeated rows stay repeated. ``learned`` may mark rows of ``docs`` whose texts are in
    ``training``; scores are the same without it, but take longer for large corpora.
    """
    spark = docs.sparkSession
    counts = written_table(ngram_counts(training), "ngram-counts")
    words = counts.where("size = 1")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    lowest = lowest_stored_level(counts)
    stored = spark.sparkContext.broadcast(build_filter(counts, lowest))
    shared = spark.sparkContext.broadcast(_frequent(words)[:2])
    every = total + SMOOTHING * (distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, exact = shared.value
        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            keys, ids, ends = _tokens(part.column(1))
            at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
            known = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
            count = np.where(known, exact[at], 0) if len(frequent) else np.zeros(len(keys))
            base = np.where(known, np.log10(count + SMOOTHING), 0)
            counted = _counter(stored.value, lowest, part.column(3).flatten())
            # Texts of the training have seen each of their words and pairs at least once.
            seen = np.repeat(part.column(2).to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
            word = counted(keys)
            word[ids[seen]] = np.maximum(word[ids[seen]], 1)
            before = np.concatenate(([0], ids[:-1]))
            pair = np.minimum(np.maximum(counted(_pairs(keys, ids)), seen), np.minimum(word[ids], word[before]))
            single = (word + SMOOTHING) / every
            follows = np.where(word[before] > 0, pair / np.maximum(word[before], 1), single[ids])
            score = np.log10((1 - PAIR_WEIGHT) * single[ids] + PAIR_WEIGHT * follows)
            starts = np.concatenate(([0], ends[:-1]))
            rare = keys.view(np.int64)[ids]
            left = ~known[ids]
            before_end = np.concatenate(([0], np.cumsum(left)))[np.concatenate(([0], ends))]
            columns = [
                part.column(0),
                pa.array(ends - starts),
                pa.array(np.add.reduceat(known[ids].astype(np.int64), starts)),
                pa.array(np.add.reduceat(base[ids], starts)),
                pa.array(np.add.reduceat(score, starts)),
                pa.ListArray.from_arrays(pa.array(before_end, pa.int32()), pa.array(rare[left])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_frequent", "part", "score", "rare"])

    is_learned = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), is_learned.alias("learned"))
    picked = _with_low_levels(texts, counts, stored, lowest)
    kind = picked.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_frequent long, part double, score double, rare array<long>"
    scored = written_table(picked.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")

    # Words outside the bounded table: their exact counts come from a join.
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    looked_up = rare.join(words.select("key", "n"), "key", "left").select(
        "row",
        F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("found"),
        (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
    )
    rest = looked_up.groupBy("row").agg(F.sum("found").alias("found"), F.sum("more").alias("more"))
    zero = F.lit(0)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("found", zero)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("more", zero) - F.col("n_tokens") * float(np.log10(every))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table, learned from nine tenths of it.

    The other tenth, chosen by a checksum of the id, is ``held_out``.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 10) == 0, F.lit(False))
    scored = score_documents(docs, docs.where(~held_out), learned=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
