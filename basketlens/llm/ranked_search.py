"""Exact top-k search of texts for many query items at once, over two trees.

Both sides are vectors over the terms of the items: an item has each term's weight, a text
what one occurrence pattern of the term is worth in it. The items form a tree, and so do the
texts of each slice a task reads. A node holds the largest value of each coordinate below it,
so the product of two nodes is at least the score of any text below the one for any item
below the other. The search walks down both trees together and drops a pair of nodes as soon
as its product is less than the weakest k-th score among the node's items.

A first search, of a small share of the texts, gives every item a k-th score to start from.
It only sets where the full search may stop early; results never depend on it.

Items are taken in blocks of bounded size; each block costs one pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, shared_folder, text_slices, written_table

#: Children of a tree node.
FAN_OUT = 8
#: Items, and distinct terms of them, searched for in one pass over the texts.
MOST_ITEMS, MOST_TERMS = 4096, 1 << 16
#: Numbers in the largest array of a slice of texts.
SLICE_ROOM = 1 << 22
#: One text in so many is searched first.
FIRST_SHARE = 64
#: Text that a task works on at a time.
SLICE_BYTES = 8 << 20
#: Terms are runs of ASCII letters and digits and all characters beyond ASCII; A-Z counts as a-z.
_TO_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order, repeats included."""
    return (text or b"").translate(_TO_TERMS).split()


def _blocks(items: DataFrame) -> Iterator[list[tuple[Any, set[bytes]]]]:
    """The items as ``(item_id, terms)``, in blocks of bounded size."""
    block: list[tuple[Any, set[bytes]]] = []
    known: set[bytes] = set()
    for item in items.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        terms = set(terms_of(item.text))
        if block and (len(block) == MOST_ITEMS or len(known | terms) > MOST_TERMS):
            yield block
            block, known = [], set()
        block.append((item.item_id, terms))
        known |= terms
    if block:
        yield block


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), and ``terms`` (their ``numbers``) with ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            sizes, ends, terms, times = [], [0], [], []
            for text in part.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(known.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms += found.keys()
                times += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    picked = docs.select("doc_id", F.col("text").cast("binary"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, times array<int>")


class ItemTree:
    """The items' term sets, level by level, the items themselves first and one root last."""

    def __init__(self, items: list[set[int]], weights: np.ndarray):
        # Items that share their weightiest terms become neighbours.
        self.order = sorted(range(len(items)), key=lambda i: sorted(items[i], key=lambda t: (-weights[t], t))[:4])
        level = [items[i] for i in self.order]
        levels = [level]
        while len(level) > 1:
            level = [set().union(*level[i : i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
            levels.append(level)
        self.levels = [[np.array(sorted(node), np.int64) for node in level] for level in levels]


class BestTexts:
    """The best texts found so far for each item, as ``(score, doc_id)`` arrays, best first."""

    def __init__(self, items: int, k: int, weakest: np.ndarray):
        self.k, self.weakest = k, weakest.copy()
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores[item], scores)), np.concatenate((self.ids[item], ids))
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.weakest[item] = max(self.weakest[item], scores[best[-1]])


def _text_levels(values: np.ndarray) -> list[np.ndarray]:
    """``values(term, text)`` and, level by level, the largest values of neighbouring texts."""
    levels = [values]
    while levels[-1].shape[1] > FAN_OUT:
        below = levels[-1]
        levels.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FAN_OUT), axis=1))
    return levels


def _search(tree: ItemTree, weights: np.ndarray, texts: list[np.ndarray], ids: np.ndarray, best: BestTexts) -> None:
    """Walk down both trees from their roots and add every text that may be among an item's best."""

    def visit(level: int, node: int, depth: int, places: np.ndarray) -> None:
        terms = tree.levels[level][node]
        below = tree.order[node * FAN_OUT**level : (node + 1) * FAN_OUT**level]
        most = weights[terms] @ texts[depth][np.ix_(terms, places)]
        # Equal scores may still win by their id.
        kept = most >= best.weakest[below].min()
        places, most = places[kept], most[kept]
        if not len(places):
            return
        if level == depth == 0:
            best.add(below[0], most, ids[places])
            return
        if depth:
            places = (places[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            places = places[places < texts[depth - 1].shape[1]]
        if level:
            for child in range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(tree.levels[level - 1]))):
                visit(level - 1, child, max(depth - 1, 0), places)
        else:
            visit(0, node, depth - 1, places)

    visit(len(tree.levels) - 1, 0, len(texts) - 1, np.arange(texts[-1].shape[1]))


def _best_of(vectors: DataFrame, tree: ItemTree, weights: np.ndarray, length: tuple[int, int], k: int, weakest: np.ndarray) -> DataFrame:
    """``(item, doc_id, score)``: the best texts of each task, at least those with the best ``k`` overall."""
    shared = vectors.sparkSession.sparkContext.broadcast((tree, weights, weakest))
    number, total = length
    nobody = np.iinfo(np.int64).max

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = max(FAN_OUT, SLICE_ROOM // max(len(shared.value[1]), 1))
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, weakest = shared.value
        best = BestTexts(len(tree.order), k, weakest)
        for part in chain.from_iterable(map(slices, batches)):
            ids = part.column(0).cast(pa.int64()).fill_null(nobody).to_numpy()
            counts = part.column(2).value_lengths().to_numpy()
            terms, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            size = 10 + 90 * part.column(1).to_numpy() * number // total
            owner = np.repeat(np.arange(len(ids)), counts)
            worth = 1_000_000_000 * times // (1000 * times + 8 * size[owner])
            # Texts with the same weightiest term become neighbours.
            top = np.full(len(ids), -1)
            rising = np.argsort(weights[terms] * worth, kind="stable")
            top[owner[rising]] = terms[rising]
            order = np.argsort(top, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            values = np.zeros((len(weights), len(ids)), np.int32)
            values[terms, place[owner]] = worth
            _search(tree, weights, _text_levels(values), ids[order], best)
        for item, (scores, ids) in enumerate(zip(best.scores, best.ids, strict=True)):
            if len(ids):
                named = pa.array(ids, mask=ids == nobody)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), named, pa.array(scores)], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "n", "terms", "times").mapInArrow(run, "item long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: list[tuple[Any, set[bytes]]], k: int) -> DataFrame | None:
    """``(item, rank, doc_id, score)`` for the items of one block, ``item`` being the place in it."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    vectors = written_table(term_vectors(docs, numbers), "term-vectors")
    number, total = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not number or not numbers:
        return None
    held = np.zeros(len(numbers))
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.floor(1000 * np.log((2 * number + 2) / (2 * held + 1))).astype(np.int64)
    tree = ItemTree([{numbers[term] for term in terms} for _, terms in block], weights)

    # A score of 0 is no match.
    weakest = np.ones(len(block), np.int64)
    first = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for row in _ranked(_best_of(first, tree, weights, (number, total), k, weakest), k).where(F.col("rank") == k).collect():
        weakest[row.item] = row.score
    return _ranked(_best_of(vectors, tree, weights, (number, total), k, weakest), k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are ranked by
    id, a null id last. An item has fewer rows if fewer texts share a term with it, and none
    without terms. Rare terms weigh more, and a term counts more often in short texts:
    with N texts that have terms, df of them holding a term and tf of its occurrences in a text
    of relative length n, the term adds ``floor(1000 ln((2N+2) / (2df+1)))`` times
    ``10^9 tf / (1000 tf + 8 (10 + 90 n))``. Null and empty texts match nothing. Repeated rows of
    ``docs`` are ranked one by one, repeated items answered one by one.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    path = shared_folder(spark, "search-results")
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _blocks(items):
        found = _search_block(docs, block, k)
        if found is not None:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, item_id {kind}")
            named = found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
            named.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ``documents`` most like each item of the ``benchmark`` table."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
