"""Token counts of texts, with every distinct piece of text tokenised only once.

A text is cut at places that no token can cross. Pieces repeat, within a text and between
texts, so each distinct one is given to the tokenizer once. A text's count is the sum over
its pieces of how often the piece occurs times the piece's tokens; ids are never kept.

The pieces that occur most often go to every worker in a table of bounded size. All others
are counted through a join on the piece.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.common import read_table, text_slices, written_table

#: Most pieces, and most bytes of them, whose counts are sent to the workers.
MOST_SHARED, MOST_SHARED_BYTES = 1 << 18, 8 << 20
#: Text that a task works on at a time, and pieces that it tokenises at a time.
SLICE_BYTES, PIECES_AT_ONCE = 4 << 20, 1 << 12
#: Only a single space before a visible ASCII character is sure to start a token.
SPACED_PIECES = re.compile(rb"(?= [!-~])")


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def piece_cutter(definition: str) -> Callable[[bytes], list[bytes]]:
    """A function that cuts a text, in UTF-8, into pieces that can be tokenised one by one.

    Tokenizers that drop white space allow a cut at any. Others put a space into the token of
    the word behind it, so the text is cut before such spaces.
    """
    plain, spaced, parted = _lengths(_tokenizer(definition), ["a", " a", "a \n\t\r\x0b\x0c a"])
    return bytes.split if spaced == plain and parted == 2 * plain else SPACED_PIECES.split


def piece_frequencies(docs: DataFrame, cut: Callable[[bytes], list[bytes]]) -> DataFrame:
    """``(piece, n)``: every distinct piece of the texts and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 0, SLICE_BYTES)):
            found: Counter[bytes] = Counter()
            for text in part.column(0):
                found.update(cut(text.as_py() or b""))
            yield pa.RecordBatch.from_pydict({"piece": pa.array(found, pa.binary()), "n": pa.array(found.values(), pa.int64())})

    pieces = docs.select(F.col("text").cast("binary")).mapInArrow(run, "piece binary, n long")
    return pieces.groupBy("piece").agg(F.sum("n").alias("n"))


def piece_tokens(pieces: DataFrame, definition: str) -> DataFrame:
    """``pieces(piece, n)`` with the number of ``tokens`` of each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core.
        tokenizer = _tokenizer(definition)
        for part in (p for batch in batches for p in text_slices(batch, 0, SLICE_BYTES)):
            texts = part.column(0).cast(pa.string()).to_pylist()
            tokens: list[int] = []
            for start in range(0, len(texts), PIECES_AT_ONCE):
                tokens += _lengths(tokenizer, texts[start : start + PIECES_AT_ONCE])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.int64())], ["piece", "n", "tokens"])

    return pieces.mapInArrow(run, "piece binary, n long, tokens long")


def _most_frequent(pieces: DataFrame) -> tuple[dict[bytes, int], int]:
    """Tokens of the most frequent pieces, and the frequency from which on all are there."""
    bucket = F.floor(F.log2(F.col("n").cast("double")) * 4 + 1e-9).cast("int").alias("bucket")
    sizes = pieces.groupBy(bucket).agg(F.count("*").alias("rows"), F.sum(F.length("piece")).alias("bytes")).collect()
    least, rows, total = 2.0**62, 0, 0
    for size in sorted(sizes, reverse=True):
        rows, total = rows + size.rows, total + size.bytes
        if rows > MOST_SHARED or total > MOST_SHARED_BYTES:
            break
        least = 2 ** ((size.bucket - 1e-6) / 4)
    first = int(-(-least // 1))
    table = pieces.where(F.col("n") >= first).select("piece", "tokens").toArrow()
    return dict(zip(table["piece"].to_pylist(), table["tokens"].to_pylist(), strict=True)), first


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a tokenizer definition in JSON. Counts equal those of the
    tokenizer for the whole text without added special tokens, truncation or padding; strings
    of special tokens inside a text count as the tokenizer treats them. A null or empty text
    has 0 bytes and 0 tokens. Repeated rows stay repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    cut = piece_cutter(definition)
    pieces = written_table(piece_tokens(piece_frequencies(docs, cut), definition), "piece-tokens")
    frequent, least = _most_frequent(pieces)
    shared = spark.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            totals, ends, rare, times = [], [0], [], []
            for text in part.column(1):
                total = 0
                for piece, n in Counter(cut(text.as_py() or b"")).items():
                    tokens = known.get(piece)
                    if tokens is None:
                        rare.append(piece)
                        times.append(n)
                    else:
                        total += n * tokens
                totals.append(total)
                ends.append(len(rare))
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["piece", "times"])
            columns = [
                part.column(0),
                pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64()),
                pa.array(totals, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "part", "rare"])

    picked = docs.select("doc_id", F.col("text").cast("binary"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, part long, rare array<struct<piece:binary,times:long>>"
    counted = written_table(picked.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-tokens")

    rare = counted.select("row", F.inline("rare")).join(pieces.where(F.col("n") < least).select("piece", "tokens"), "piece")
    rest = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more"))
    total = F.col("part") + F.coalesce("more", F.lit(0))
    return counted.drop("rare").join(rest, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of the ``documents`` table; ``over_limit`` marks texts of more than ``limit``.

    The tokenizer is by default ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
