"""Finding benchmark passages in a corpus with SimHash windows.

A window of a text has as many words as the benchmark item it may hold. Its SimHash is
looked up in a multi-index: of two fingerprints within ``RADIUS`` bits, at least one of
eight blocks differs in two bits at most, so filing each item under all such values of
each block finds every item in the radius. Candidates are then compared exactly, by the
weighted Jaccard similarity of their five-word shingles (weights are the counts).

Windows are laid only where a text shares a shingle with some item, aligned on it. A
window that is similar enough shares so many of its shingles that every fourth place of
the text is enough to find one of them. Only items with fewer shingles than that are looked
for at every place. All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import bound, read_table, sent_whole_if_small, words, written_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Windows this similar differ in about 10 of 64 fingerprint bits; 23 is over four deviations more.
RADIUS, BLOCKS = 23, 8
#: Places of a text that are looked up: every fourth, but all of them for short items.
STRIDE = 4
#: Items of fewer words have too few shingles for one to be certain to start at such a place.
STRIDE_WORDS = STRIDE + SHINGLE_WORDS - 1
#: Most rows of a table that is sent to every worker.
MOST_BROADCAST_ROWS = 2_000_000
#: All block values that differ from 0 in at most RADIUS // BLOCKS bits.
NEAR_ZERO = [v for v in range(1 << (64 // BLOCKS)) if v.bit_count() <= RADIUS // BLOCKS]


def _shingles(text_words: Column, first: Column, last: Column, step: int = 1) -> Column:
    """Hashes of the shingles that start at word ``first`` (from 1) up to ``last``."""
    places = F.sequence(first, F.greatest(last, first), F.lit(step))
    hashed = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(text_words, i, SHINGLE_WORDS)).alias("shingle")))
    return F.when(last >= first, hashed).otherwise(F.filter(hashed, lambda _: F.lit(False)))


def _fingerprint(shingle: Column) -> Column:
    """The SimHash of a group of shingles: each bit is the majority of theirs."""
    bit = lambda i: F.sum(F.shiftrightunsigned(shingle, i).bitwiseAND(F.lit(1)))
    majority = lambda i: F.when(2 * bit(i) > F.count(shingle), F.lit(1 << i if i < 63 else -(2**63))).otherwise(0)
    return reduce(lambda a, b: a.bitwiseOR(b), (majority(i) for i in range(64)))


def _blocks(fingerprint: Column) -> Column:
    """``(block, value)`` of every block of the fingerprint."""
    width = 64 // BLOCKS
    value = lambda i: F.shiftrightunsigned(fingerprint, width * i).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("block"), value(i).alias("value")) for i in range(BLOCKS)))


def _counted(rows: DataFrame, *of: str) -> DataFrame:
    return rows.groupBy(*of, "shingle").agg(F.count("*").alias("times"))


def contaminated_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs(doc_id, text)`` hold items of ``benchmark(item_id, text)``.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0) and ``n_words`` of the most
    similar window, and its ``similarity`` of at least ``LEAST_SIMILARITY``. Letters are
    compared in lower case. A passage that is cut off by the start or end of a text is
    compared as far as it goes. Items of under five words have no shingle to compare and are
    not looked for. Null texts and ids match nothing.
    """
    named = benchmark.where("item_id is not null").select("item_id", words(F.lower("text")).alias("words"))
    named = named.where(F.size("words") >= SHINGLE_WORDS)
    every = _shingles(F.col("words"), F.lit(1), F.size("words") - SHINGLE_WORDS + 1)
    items = written_table(
        named.select("item_id", F.size("words").alias("size"), F.explode(every).alias("s")).select("item_id", "size", "s.*"),
        "benchmark-shingles",
    )
    known = sent_whole_if_small(items.withColumnRenamed("at", "item_at"), MOST_BROADCAST_ROWS)

    # Windows around shared shingles.
    step = STRIDE if items.where(F.col("size") < STRIDE_WORDS).isEmpty() else 1
    text_words = words(F.lower("text"))
    sampled = bound(text_words, lambda w: F.struct(F.size(w).alias("length"), _shingles(w, F.lit(1), F.size(w) - SHINGLE_WORDS + 1, step).alias("s")))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    looked_up = texts.select("doc_id", sampled.alias("w")).select("doc_id", "w.length", F.explode("w.s").alias("s"))
    start = F.col("s.at") - F.col("item_at")
    due = (F.col("size") < STRIDE_WORDS) | (F.col("s.at") % STRIDE == 1)
    windows = looked_up.join(known, (F.col("s.shingle") == F.col("shingle")) & due).select(
        "doc_id",
        "size",
        F.greatest(start, F.lit(0)).alias("first"),
        F.least(start + F.col("size"), F.col("length")).alias("end"),
    )
    windows = windows.where(F.col("end") - F.col("first") >= SHINGLE_WORDS).distinct()
    windows = written_table(windows, "text-windows")

    # Their shingles and fingerprints.
    by_text = windows.groupBy("doc_id").agg(F.collect_set(F.struct("first", "end", "size")).alias("windows"))
    by_text = sent_whole_if_small(written_table(by_text, "windows-of-texts"), MOST_BROADCAST_ROWS // 20)
    cut = lambda w: lambda at: F.struct(
        at["first"].alias("first"), at["end"].alias("end"), at["size"].alias("size"),
        F.transform(_shingles(w, at["first"] + 1, at["end"] - SHINGLE_WORDS + 1), lambda s: s["shingle"]).alias("shingles"),
    )
    filled = texts.join(by_text, "doc_id").select(
        "doc_id", F.explode(bound(text_words, lambda w: F.transform("windows", cut(w)))).alias("w")
    )
    window = ["doc_id", "first", "end", "size"]
    filled = filled.select("doc_id", "w.*").select(*window, F.explode("shingles").alias("shingle"))
    filled = written_table(_counted(filled, *window), "window-shingles")
    each = F.explode(F.array_repeat("shingle", F.col("times").cast("int"))).alias("shingle")
    marked = filled.select(*window, each).groupBy(*window).agg(
        _fingerprint(F.col("shingle")).alias("mark"), F.count("*").alias("n")
    )
    targets = items.groupBy("item_id", "size").agg(
        _fingerprint(F.col("shingle")).alias("item_mark"), F.count("*").alias("item_n")
    )

    # Candidates from the multi-index, then the exact similarity.
    index = targets.select("*", F.explode(_blocks(F.col("item_mark"))).alias("b")).select(
        *targets.columns, "b.block", F.explode(F.transform(F.lit(NEAR_ZERO), lambda d: F.col("b.value").bitwiseXOR(d))).alias("value")
    )
    probes = marked.select("*", F.explode(_blocks(F.col("mark"))).alias("b")).select(*marked.columns, "b.*")
    close = F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS
    pairs = probes.join(index, ["size", "block", "value"]).where(close)
    pairs = pairs.select(*window, "n", "item_id", "item_n").distinct()
    own = _counted(items, "item_id").withColumnRenamed("times", "item_times")
    shared = pairs.join(filled, window).join(own, ["item_id", "shingle"])
    shared = shared.groupBy(*window, "item_id", "n", "item_n").agg(F.sum(F.least("times", "item_times")).alias("both"))
    similarity = F.col("both") / (F.col("n") + F.col("item_n") - F.col("both"))
    best = F.max(F.struct(similarity.alias("similarity"), (-F.col("first")).alias("nearest"), (F.col("end") - F.col("first")).alias("n_words")))
    found = shared.where(similarity >= LEAST_SIMILARITY).groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select(
        "doc_id",
        "item_id",
        (-F.col("best.nearest")).cast("long").alias("first_word"),
        F.col("best.n_words").cast("long").alias("n_words"),
        "best.similarity",
    )


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents with a null id cannot be matched to a finding and stay.
    """
    found = contaminated_windows(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated_windows(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
