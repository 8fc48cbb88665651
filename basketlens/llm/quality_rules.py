"""Quality rules on documents: fixed limits, then an isolation forest on rule statistics.

Documents whose statistics are isolated by few random splits are anomalous. The forest
is grown from a bounded sample of good labelled documents, and the limit on the path
length is set on labelled rows so that few good ones fall below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, reliable_checkpoint
from basketlens.llm.statistics import COUNTS, document_statistics, features, labelled_sample
from basketlens.llm.trees import leaf_of

#: Most labelled rows that the forest and its limit are fitted on.
MOST_TRAINING_ROWS = 20_000
#: The largest share of good labelled rows that the limit may reject.
MOST_GOOD_REJECTED = 0.005
MIN_WORDS, MOST_REPEATED_PERCENT = 10, 20


def _mean_path(n: int) -> float:
    """Mean depth of a random search tree over ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random trees in flat arrays; ``path`` holds the path length of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray
    depth: int

    def path_length(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of every row of ``x``; short paths are anomalies."""
        total = np.zeros(len(x))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path, strict=True):
            total += path[leaf_of(x, feature, threshold, self.depth)]
        return total / max(len(self.path), 1)


def fit_isolation_forest(
    x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 4
) -> IsolationForest:
    """Grow trees on random samples of ``x`` with random splits between ``low`` and ``high``.

    The range may be wider than that of ``x``, so that empty space around the rows is cut
    off early and rows found there later get short paths.
    """
    rng, depth = np.random.default_rng(seed), 8
    forest = IsolationForest(
        np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)), depth
    )

    def grow(tree: int, node: int, level: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        wide = np.flatnonzero(high > low)
        if level == depth or len(rows) < 2 or not len(wide):
            width = 2 ** (depth - level)
            first = (node + 1) * width - 2**depth
            forest.path[tree, first : first + width] = level + _mean_path(len(rows))
            return
        f = rng.choice(wide)
        cut = rng.uniform(low[f], high[f])
        forest.feature[tree, node], forest.threshold[tree, node] = f, cut
        goes_left = rows[:, f] <= cut
        below, above = high.copy(), low.copy()
        below[f] = above[f] = cut
        grow(tree, 2 * node + 1, level + 1, rows[goes_left], low, below)
        grow(tree, 2 * node + 2, level + 1, rows[~goes_left], above, high)

    for t in range(trees):
        grow(t, 0, 0, x[rng.permutation(len(x))[:sample]], low, high)
    return forest


def calibrated_forest(x: np.ndarray, quality: np.ndarray) -> tuple[IsolationForest, float]:
    """The forest of the good rows and the shortest path length that is still accepted.

    Without good rows nothing is anomalous.
    """
    good = x[quality == 1]
    if not len(good):
        return fit_isolation_forest(x[:0], np.zeros(x.shape[1]), np.zeros(x.shape[1]), trees=1), -np.inf
    forest = fit_isolation_forest(good, x.min(axis=0), x.max(axis=0))
    return forest, float(np.quantile(forest.path_length(good), MOST_GOOD_REJECTED))


def rule_verdicts(docs: DataFrame, labels: DataFrame, most_training_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under 10 words, or over 20 %
    of the words in repeated five-word windows), ``path_length`` and ``kept`` (base rules
    passed and not anomalous). Null and empty texts have no words and fail. Repeated rows
    stay repeated.
    """
    stats = reliable_checkpoint(document_statistics(docs))
    forest, shortest = calibrated_forest(*labelled_sample(stats, labels, most_training_rows, seed=4))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            path = pa.array(forest.path_length(features(counts)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], path], [*batch.schema.names[:6], "path_length"])

    shown = ["doc_id", *COUNTS[:5]]
    schema = ", ".join(f"{c} {stats.schema[c].dataType.simpleString()}" for c in shown) + ", path_length double"
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    judged = stats.mapInArrow(run, schema).withColumn("base_failed", failed)
    return judged.select(
        *shown, "base_failed", (~F.col("base_failed") & (F.col("path_length") >= shortest)).alias("kept"), "path_length"
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdicts of the ``documents`` table, calibrated on ``labels``."""
    return rule_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
