"""Document quality by histogram gradient-boosted trees over text statistics.

The model is fitted on a bounded sample of labelled rows, flattened into arrays, and
sent to the workers, which score all rows of a batch together. Every text is read
whole, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import id_remainder, read_table, reliable_checkpoint
from basketlens.llm.statistics import COUNTS, document_statistics, features, labelled_sample
from basketlens.llm.trees import leaf_of

#: Most labelled rows that one model is fitted on.
MOST_TRAINING_ROWS = 20_000
THRESHOLD = 0.3


@dataclass
class BoostedTrees:
    """A fitted model: flat arrays with one row per tree, and the log-odds to start from."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``x``."""
        odds = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            odds += value[leaf_of(x, feature, threshold, self.depth)]
        return 1 / (1 + np.exp(-odds))


def _best_splits(bins: np.ndarray, node: np.ndarray, count: int, grad: np.ndarray, hess: np.ndarray, n_bins: int):
    """Per node the feature and bin after which to split, from histograms of the gradients."""
    gain = np.full(count, 1e-6)
    feature, cut = np.zeros(count, np.int64), np.full(count, n_bins)
    for f in range(bins.shape[1]):
        cell = node * n_bins + bins[:, f]
        g = np.bincount(cell, grad, count * n_bins).reshape(count, n_bins).cumsum(axis=1)
        h = np.bincount(cell, hess, count * n_bins).reshape(count, n_bins).cumsum(axis=1)
        all_g, all_h = g[:, -1:], h[:, -1:]
        better = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
        better[(h < 1) | (all_h - h < 1)] = 0
        at = better.argmax(axis=1)
        top = better[np.arange(count), at]
        feature, cut = np.where(top > gain, f, feature), np.where(top > gain, at, cut)
        gain = np.maximum(gain, top)
    return feature, cut


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64
) -> BoostedTrees:
    """Fit logistic boosting to labels ``y`` (0 or 1).

    Without rows the model answers 0.5; with one label only it answers close to that
    label for any input.
    """
    rate_of_ones = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    if len(np.unique(y)) < 2:
        trees = 0
    inner = 2**depth - 1
    model = BoostedTrees(
        base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2**depth)), depth
    )
    if not trees:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    odds = np.full(len(x), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        grad, hess, node = y - p, p * (1 - p), np.zeros(len(x), np.int64)
        for level in range(depth):
            feature, cut = _best_splits(bins, node, 2**level, grad, hess, n_bins)
            at = 2**level - 1
            model.feature[t, at : at + 2**level] = feature
            model.threshold[t, at : at + 2**level] = [
                edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut, strict=True)
            ]
            node = 2 * node + (bins[np.arange(len(x)), feature[node]] > cut[node])
        g, h = np.bincount(node, grad, 2**depth), np.bincount(node, hess, 2**depth)
        model.value[t] = rate * g / (h + 1)
        odds += model.value[t][node]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, most_training_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    The model learns from ``labels(doc_id, quality)`` of at most ``most_training_rows``
    documents, none of them held out; a fifth of all documents, chosen by a checksum of
    the id, is held out for testing. ``score`` is the probability of quality 1 and
    ``predicted`` is 1 from ``THRESHOLD`` on. Null and empty texts are scored like texts
    without words. Without labels every score is 0.5. Repeated rows stay repeated; a row
    with a null id is scored and counts as not held out.
    """
    stats = reliable_checkpoint(document_statistics(docs))
    known = labels.where(id_remainder(F.col("doc_id"), 5) != 0)
    model = fit_boosted_trees(*labelled_sample(stats, known, most_training_rows, seed=9))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            score = model.probability(features(counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    scored = stats.mapInArrow(run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns.

    Documents with a null id cannot be matched to a decision and stay.
    """
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from the ``labels`` table."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
