"""From raw documents to a training mix: five stages, each one operator of the llm package.

1. The quality classifier removes documents it scores as bad.
2. Line deduplication deletes later copies of runs of lines from the texts.
3. Near-duplicate detection keeps one document of each group of near copies.
4. Decontamination removes documents that hold a benchmark passage.
5. Mixing draws the documents that fill each source's share of the training budget.

Every stage works on all rows the one before it kept. Its result is written to the shared
checkpoint folder and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import decontamination, line_dedup, mixing, quality_classifier, simhash_dedup
from basketlens.llm.common import read_table, written_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts, with all their columns."""
    return quality_classifier.keep_good_documents(docs, read_table(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with later copies of line runs cut from their texts."""
    return line_dedup.without_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    return simhash_dedup.keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the ``benchmark`` table."""
    return decontamination.without_benchmark_texts(docs, read_table(spark, folder, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn for the mix, with the ``epoch`` they are used in and their ``tokens``."""
    return mixing.mix_by_language(docs)


STAGES = [
    ("quality_classifier", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the training mix."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, folder), f"stage-{name.replace('_', '-')}")
    return docs
