"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints are compared once each, however many documents share them. Of two
fingerprints that differ in at most ``d`` bits, at least two of ``d + 2`` bit blocks are
equal, so every fingerprint is filed once per pair of blocks, with those two at the top.
Sorting by Gray rank then puts equal blocks together and similar remainders close to
each other. Runs of neighbours form index nodes that store the bits all their members
share; two nodes whose shared bits already differ too much are never opened. A task
returns a spanning tree of the links it finds, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, reliable_checkpoint
from basketlens.operators.components import connected_components

HASH_SEED = 42
#: Most fingerprints in one leaf of the index, and in one of its nodes.
LEAF_SIZE, NODE_SIZE = 2048, 32


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of the text's word shingles, repeats included.

    Bit i is 1 if it is set in more than half the shingle hashes. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total = len(words) - size + 1
    spans = zip(starts[:total].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a signed 64-bit integer.

    Null and blank texts have fingerprint 0. ASCII letters are compared in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (simhash(t.as_py(), shingle_words) for t in batch.column(1))
            marks = np.fromiter(values, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], ["doc_id", "fingerprint"])

    picked = docs.select("doc_id", F.col("text").cast("binary"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _gray_rank(bits: Column) -> Column:
    """The position of ``bits`` in the reflected Gray code, as an unsigned 64-bit pattern."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _filings(max_distance: int) -> list[list[tuple[int, int]]]:
    """The orders in which bit blocks, as (lowest bit, bits), stand in the index, highest first.

    Of ``max_distance + 2`` blocks, two fingerprints within the distance agree in two at
    least. Each pair of blocks leads one order.
    """
    edges = [round(64 * i / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(low, high - low) for low, high in pairwise(edges)]
    return [[*lead, *(b for b in blocks if b not in lead)] for lead in combinations(blocks, 2)]


def _rearranged(mark: Column, blocks: list[tuple[int, int]]) -> Column:
    """The bits of ``mark`` with ``blocks`` from the highest bit down."""
    top, bits = 64, F.lit(0).cast("long")
    for low, width in blocks:
        top -= width
        block = F.shiftrightunsigned(mark, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        bits = bits.bitwiseOR(F.shiftleft(block, top))
    return bits


def index_leaves(marks: DataFrame, max_distance: int = 4) -> DataFrame:
    """The index over distinct ``marks(fingerprint)``: one row per leaf.

    A leaf holds up to ``LEAF_SIZE`` neighbours in Gray order that agree in two blocks of
    bits, with ``shared`` (a mask of the bits all members have in common) and ``pattern``
    (their values). Large groups are spread over many leaves and many tasks. Fingerprints
    that agree with no other in their blocks are left out of that order.
    """
    filed = []
    for i, blocks in enumerate(_filings(max_distance)):
        bits, lead = _rearranged(F.col("fingerprint"), blocks), blocks[0][1] + blocks[1][1]
        filed.append(F.struct(F.lit(i).alias("filing"), F.shiftrightunsigned(bits, 64 - lead).alias("key"), bits.alias("bits")))
    rows = marks.select("fingerprint", F.explode(F.array(*filed)).alias("at"))
    # Signed order with the top bit flipped is unsigned order.
    rank = _gray_rank(F.col("at.bits")).bitwiseXOR(F.lit(-(2**63)))
    rows = rows.select("at.filing", "at.key", rank.alias("rank"), "fingerprint")
    ordered = rows.repartitionByRange("filing", "rank").sortWithinPartitions("filing", "rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filing, key, rank, mark = (batch.column(i).to_numpy() for i in range(4))
            if not len(mark):
                continue
            new = np.flatnonzero((np.diff(filing) != 0) | (np.diff(key) != 0)) + 1
            ends = [*new.tolist(), len(mark)]
            # The first and last group of a batch may go on in another one.
            groups = [(a, b) for a, b in pairwise([0, *ends]) if b - a > 1 or a == 0 or b == len(mark)]
            spans = [(s, min(s + LEAF_SIZE, b)) for a, b in groups for s in range(a, b, LEAF_SIZE)]
            at = np.array([a for a, _ in spans])
            ones = np.array([np.bitwise_and.reduce(mark[a:b]) for a, b in spans])
            zeros = np.array([np.bitwise_or.reduce(mark[a:b]) for a, b in spans])
            members = [mark[a:b].tobytes() for a, b in spans]
            columns = [filing[at], key[at], rank[at], ones | ~zeros, ones]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(members, pa.binary())],
                ["filing", "key", "first", "shared", "pattern", "members"],
            )

    return ordered.mapInArrow(run, "filing int, key long, first long, shared long, pattern long, members binary")


def _nodes(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members by node (the last one repeated to fill it), shared bits and their values."""
    full = np.concatenate((marks, np.repeat(marks[-1:], -len(marks) % NODE_SIZE))).reshape(-1, NODE_SIZE)
    ones, zeros = np.bitwise_and.reduce(full, axis=1), np.bitwise_or.reduce(full, axis=1)
    return full, ones | ~zeros, ones


def _close_pairs(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``left`` and ``right`` that differ in at most ``max_distance`` bits.

    They are unsigned: of a negative number, numpy counts the bits of the absolute value.
    """
    if len(left) * len(right) <= 4 * NODE_SIZE**2:
        i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= max_distance)
        keep = left[i] != right[j]
        return left[i][keep], right[j][keep]
    (a, a_shared, a_bits), (b, b_shared, b_bits) = _nodes(left), _nodes(right)
    differ = np.bitwise_count((a_bits[:, None] ^ b_bits) & a_shared[:, None] & b_shared)
    at, to = np.nonzero(differ <= max_distance)
    found_a, found_b = [], []
    for k in range(0, len(at), 256):
        x, y = a[at[k : k + 256]], b[to[k : k + 256]]
        pair, i, j = np.nonzero(np.bitwise_count(x[:, :, None] ^ y[:, None, :]) <= max_distance)
        keep = x[pair, i] != y[pair, j]
        found_a.append(x[pair, i][keep])
        found_b.append(y[pair, j][keep])
    if not found_a:
        return left[:0], right[:0]
    return np.concatenate(found_a), np.concatenate(found_b)


def _spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per fingerprint that keeps the same fingerprints connected."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new[root]]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def near_links(marks: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all ``marks(fingerprint)`` within ``max_distance`` bits.

    Two fingerprints are connected by the links, directly or through others, exactly if
    a chain of fingerprints joins them in which each step changes at most
    ``max_distance`` bits.
    """
    leaves = reliable_checkpoint(index_leaves(marks, max_distance))
    other = leaves.select("filing", "key", *(F.col(c).alias(f"to_{c}") for c in ("first", "shared", "pattern", "members")))
    differ = F.bit_count(
        F.col("pattern").bitwiseXOR(F.col("to_pattern")).bitwiseAND(F.col("shared")).bitwiseAND(F.col("to_shared"))
    )
    pairs = leaves.join(other, ["filing", "key"]).where((F.col("first") <= F.col("to_first")) & (differ <= max_distance))
    pairs = pairs.where("first != to_first or length(members) > 8")  # a leaf of one has no pair of its own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (left, right))
                a, b = _close_pairs(x, y, max_distance)
                if len(a):
                    ends = (pa.array(end.view(np.int64)) for end in _spanning_links(a, b))
                    yield pa.RecordBatch.from_arrays([*ends], ["a", "b"])

    return pairs.select("members", "to_members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: every document with its group of near copies.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    groups are closed over chains of links. ``component_id`` is the smallest ``doc_id`` of
    the group, the document itself included; ``fingerprint`` is 16 lower-case hex digits.
    Texts without words all have fingerprint 0 and are linked like any others. Rows with
    a null ``doc_id`` get a group but never name one; repeated rows stay repeated.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle_words))
    groups = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(groups.select("fingerprint"), max_distance))
    linked = roots.withColumnRenamed("node", "fingerprint").join(groups, "fingerprint")
    named = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = linked.select("fingerprint", "root").join(named, "root").select("fingerprint", "group_id")
    final = groups.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    joined = marked.join(reliable_checkpoint(final), "fingerprint", "left")
    return joined.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id``.

    All columns are kept. Of repeated rows with one ``doc_id`` a single one stays.
    Documents with a null ``doc_id`` cannot be told apart and all stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_distance)
    drop = groups.where("doc_id != component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(drop, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 4-word shingles, at most 4 bits apart."""
    return near_duplicates(read_table(spark, folder, "documents"))
