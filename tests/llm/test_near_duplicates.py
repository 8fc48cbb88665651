import random

import xxhash

from basketlens.llm.simhash_dedup import keep_one_of_each_group, near_duplicates, near_links
from basketlens.operators.components import connected_components
from tests.llm.corpora import documents, empty, odd_documents, sentence


def _fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(marks, distance=4):
    """Smallest id per group of ``{id: fingerprint}``, by comparing all pairs."""
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in marks}


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randrange(1, 300)) for _ in range(60)]
    texts += [t.replace(" w1", " W1", 3) + " end" for t in texts[:30]] + texts[:10]
    marks = {i: _fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{marks[i]:016x}", group) for i, group in _groups(marks).items()}


def test_dense_group_larger_than_an_index_leaf(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    marks = {centre ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(24) for b in range(24) for c in range(24)}
    far = {rng.getrandbits(64) for _ in range(500)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in marks | far], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(near_links(frame)).collect()}
    assert {signed(v) for v in marks} <= roots.keys()
    assert len({roots[signed(v)] for v in marks}) == 1


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len({roots[i] for i in range(301)}) == 1 and roots[1000] == roots[1001] != roots[0]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    groups = near_duplicates(docs).collect()
    assert len(groups) == docs.count()
    same = {r.component_id for r in groups if r.doc_id in (7, 8) or r.doc_id is None}
    assert same == {7} and {r.component_id for r in groups if r.doc_id in (0, 1, 2)} == {0}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [0, 3, 4, 5, 6, 7, 77, None]))
    assert near_duplicates(empty(docs)).count() == 0
