"""Spelling variants: words one edit apart, and the form each rare word is a variant of.

A word becomes a vector of letter counts, those of its first half and those of the rest. One
replaced letter moves it by at most two in L1 distance, one added letter by one (the longer
word is cut once before and once behind the middle, so that one of the cuts fits). Words of
each length form a k-d tree. Searches of words of the same length and of one letter more
skip all boxes that are farther away; what is left is compared letter by letter.

The tree's upper levels are laid out from a bounded sample and deal all words to boxes that
are searched side by side. A word also visits the boxes near its own. Each box is searched with a
tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, written_table
from basketlens.llm.kd_tree import KdTree

#: Words in a box that is searched as a whole, and in the boxes of its own tree.
BOX_WORDS, INNER_WORDS = 16_000, 64
#: About so many words lay out the upper levels, which have so many boxes at most.
SAMPLE_WORDS, MOST_BOXES = 1 << 16, 1 << 14
#: Letters compared at a time.
LETTERS_AT_ONCE = 1 << 23
#: How a word takes part in the search of a box.
RESIDENT, VISITOR, LONGER, LONGER_LATE = range(4)
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _letters(words: pa.Array) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return codes.astype(np.min_scalar_type(int(codes.max(initial=0))))


def _letter_counts(letters: np.ndarray, cut: int) -> np.ndarray:
    """How often each letter occurs before and behind ``cut``; letters may share a place.

    Counts over 100 are held as 100, which brings vectors no farther apart.
    """
    places = (letters & 31).astype(np.int64)
    places[:, cut:] += 32
    places += np.arange(len(letters))[:, None] * 64
    return np.minimum(np.bincount(places.ravel(), minlength=64 * len(letters)), 100).reshape(-1, 64).astype(np.int8)


def _keys(letters: np.ndarray) -> np.ndarray:
    """A number for each row of letters, the same for equal rows."""
    powers = np.cumprod(np.full(letters.shape[1], 0x9E3779B97F4A7C15, np.uint64))
    return letters.astype(np.uint64) @ powers


def _one_replaced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In which rows the words of equal length differ in exactly one letter."""
    return (left != right).sum(1) == 1


def _one_added(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """In which rows ``long`` is ``short`` with one letter more."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= short.shape[1]


def _near_pairs(residents: np.ndarray, seekers: np.ndarray, role: int, tree: KdTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words in ``residents`` and ``seekers``, given as letters, each pair once.

    One edit leaves the first or the last half as it is, so letters are only compared where a half is equal.
    """
    length, longer, late = residents.shape[1], role in (LONGER, LONGER_LATE), role == LONGER_LATE
    half = length // 2
    homes = dict(tree.within(_letter_counts(residents, half)))
    start, end = _keys(residents[:, :half])[:, None], _keys(residents[:, half:])[:, None]
    seeking_start, seeking_end = _keys(seekers[:, :half]), _keys(seekers[:, half + late :])
    most = max(1, LETTERS_AT_ONCE // length)
    for box, places in tree.within(_letter_counts(seekers, half + late), 1, 0 if longer else 1):
        home = homes.get(box, places[:0])
        for at in range(0, len(places), max(1, most // max(len(home), 1))):
            some = places[at : at + max(1, most // max(len(home), 1))]
            same_start = start[home] == seeking_start[some]
            if longer and not late:
                possible = same_start
            else:
                same_end = end[home] == seeking_end[some]
                possible = same_end & ~same_start if late else same_end ^ same_start
            a, b = np.nonzero(possible)
            a, b = home[a], some[b]
            # Residents meet each other twice.
            once = a < b if role == RESIDENT else slice(None)
            a, b = a[once], b[once]
            near = (_one_added if longer else _one_replaced)(residents[a], seekers[b])
            yield a[near], b[near]


def _search_box(table: pa.Table) -> pa.Table:
    """``(word, n_near, form, form_n)`` of the words of one box that have a near word there."""
    length = table["length"][0].as_py()
    words, rows, role = table["word"].combine_chunks(), np.arange(len(table)), table["role"].to_numpy()
    home = rows[role == RESIDENT]
    found = [(rows[:0], rows[:0])]
    if len(home):
        residents = _letters(words.take(pa.array(home)))
        tree = KdTree(_letter_counts(residents, length // 2), INNER_WORDS)
        for kind in np.unique(role):
            there = rows[role == kind]
            for a, b in _near_pairs(residents, _letters(words.take(pa.array(there))), kind, tree):
                found.append((home[a], there[b]))
    a, b = map(np.concatenate, zip(*found, strict=True))
    used, row = np.unique(np.concatenate((a, b)), return_inverse=True)
    near = np.roll(row, len(a))
    # A word may be there several times; places in the sorted distinct words stand for all of them.
    distinct, place = np.unique(words.take(pa.array(used)).to_numpy(zero_copy_only=False), return_inverse=True)
    counts = table["n"].to_numpy()[used][near]
    word, near = place[row], place[near]
    order = np.lexsort((near, -counts, word))
    kept, first, total = np.unique(word[order], return_index=True, return_counts=True)
    best = order[first]
    texts = [pa.array(distinct[places], pa.string()) for places in (kept, near[best])]
    return pa.table([texts[0], pa.array(total, pa.int64()), texts[1], pa.array(counts[best], pa.int64())], ["word", "n_near", "form", "form_n"])


def _upper_trees(words: DataFrame) -> dict[int, KdTree]:
    """For each length of word the boxes that all its words are dealt to."""
    sizes = dict(words.groupBy(F.length("word")).count().collect())
    total = sum(sizes.values())
    share = F.pmod(F.xxhash64("word"), F.lit(max(1, total // SAMPLE_WORDS))) == 0
    sample = words.where(share).select("word", F.length("word").alias("length")).toArrow()
    box_words = max(BOX_WORDS, total / MOST_BOXES) / max(1, total // SAMPLE_WORDS)
    trees = {}
    for length in sizes:
        found = sample.filter(pc.equal(sample["length"], length))["word"].combine_chunks()
        vectors = _letter_counts(_letters(found), length // 2) if len(found) else np.zeros((0, 64), np.int8)
        trees[length] = KdTree(vectors, box_words)
    return trees


def _dealt(words: DataFrame) -> DataFrame:
    """``(length, box, role, word, n)``: every word in its own box and in those it has to visit."""
    shared = words.sparkSession.sparkContext.broadcast(_upper_trees(words))

    def visits(words: pa.Array, length: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
        trees, letters = shared.value, _letters(words)
        vectors = _letter_counts(letters, length // 2)
        home = np.zeros(len(words), np.int64)
        for box, places in trees[length].within(vectors):
            home[places] = box
            yield length, box, RESIDENT, places
        for box, places in trees[length].within(vectors, 1, 1):
            # Of two near words in different boxes only one visits the other.
            yield length, box, VISITOR, places[home[places] < box]
        if length - 1 in trees:
            for role in (LONGER, LONGER_LATE):
                cut = (length - 1) // 2 + (role == LONGER_LATE)
                for box, places in trees[length - 1].within(_letter_counts(letters, cut), 1):
                    yield length - 1, box, role, places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column(0))
            for length in pc.unique(lengths).to_pylist():
                part = batch.filter(pc.equal(lengths, length))
                for of_length, box, role, places in visits(part.column(0), length):
                    numbers = [pa.array(np.full(len(places), x, np.int32)) for x in (of_length, box, role)]
                    yield pa.RecordBatch.from_arrays([*numbers, *part.take(pa.array(places)).columns], ["length", "box", "role", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "length int, box int, role int, word string, n long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` with the ``root``: the last word reached by going from form to form.

    Every step leads to a far more frequent word, so there are few; each round doubles those taken.
    """
    links = written_table(forms.withColumn("root", F.col("form")), "word-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        joined = links.join(further, "root", "left")
        links = written_table(joined.select("word", "form", F.coalesce("next", "root").alias("root")), "word-forms")


def group_variants(words: DataFrame) -> DataFrame:
    """Near words and forms of every row of ``words(word, n)``, each word given once.

    Words are near if they differ by one added, removed or replaced code point. Returns
    ``word``, ``form`` (its near word of largest ``n``, the first in code-point order if
    tied, if that is at least ten times as frequent; else null), ``root`` (the last of the forms
    that follow each other from the word on, or the word itself), ``n``, ``n_near`` (number of
    near words) and ``form_n`` (the form's ``n``). Null and empty words are left out, a null
    ``n`` counts as 0, and other columns are ignored.
    """
    words = written_table(words.select("word", F.coalesce(F.col("n").cast("long"), F.lit(0)).alias("n")).where("word <> ''"), "counted-words")
    found = _dealt(words).groupBy("length", "box").applyInArrow(_search_box, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    grouped = written_table(joined, "near-words")
    roots = _with_roots(grouped.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _misspelt(run: Column, doc_id: Column) -> Column:
    """``run`` without one of its letters, for about one run of a document in 31."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    place = (checksum % F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(checksum % 31 == 0, shorter).otherwise(run)


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2, misspell: bool = False) -> DataFrame:
    """``(word, n)``: the words of the texts that are long and frequent enough.

    Words are runs of ASCII letters and the letters of the Latin-1 supplement, with A-Z as
    a-z. ``misspell`` drops a letter from some of them, chosen by a checksum of the document and
    the word, to have misspellings to find in clean texts. A null text has no words.
    """
    pattern = F.lit(rf"(?<![A-Za-zÀ-ÿ])[A-Za-zÀ-ÿ]{{{least_letters},}}")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", pattern, F.lit(0))).alias("run"))
    lower = runs.select("doc_id", F.translate("run", UPPER, UPPER.lower()).alias("run"))
    word = _misspelt(F.col("run"), F.col("doc_id")) if misspell else F.col("run")
    counted = lower.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table, some of them misspelt on purpose."""
    return group_variants(word_counts(read_table(spark, folder, "documents"), misspell=True))
