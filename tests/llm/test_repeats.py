import random

from basketlens.llm.line_dedup import without_repeated_lines
from basketlens.llm.repeated_passages import repeated_passages
from tests.llm.corpora import ODD_TEXTS, documents, empty, odd_documents, sentence


def _without_later_runs(texts):
    """Every run of three units (three per line of four words or more, else one) seen before is cut."""
    seen, result = set(), []
    for text in texts:
        lines, units, gone = text.split("\n"), [], set()
        for i, line in enumerate(lines):
            units += [(line.strip(), k, i) for k in range((0, 1, 1, 1, 3)[min(4, len(line.split()))])]
        for at in range(len(units) - 2):
            run = tuple(u[:2] for u in units[at : at + 3])
            if run in seen:
                gone |= set(range(units[at][2], units[at + 2][2] + 1))
            seen.add(run)
        result.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return result


def test_lines_match_brute_force(spark):
    rng = random.Random(7)
    lines = [sentence(rng, rng.choice([1, 2, 3, 4, 5, 8, 12, 30])) for _ in range(40)] + ["", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(150)]
    got = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _without_later_runs(texts)


def test_short_lines_between_differing_lines_are_cut(spark):
    rng = random.Random(12)
    short = ["Licensed under these terms", "All rights are reserved by the two authors"]
    own = [[sentence(rng, 12) for _ in range(3)] for _ in range(4)]
    texts = ["\n".join([a, short[0], b, short[1], c]) for a, b, c in own]
    got = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0]} | {i: "\n".join(own[i]) for i in (1, 2, 3)}


def test_lines_of_odd_rows(spark):
    docs = odd_documents(spark)
    result = without_repeated_lines(docs)
    assert result.columns == docs.columns and result.count() == docs.count()
    assert {r.text for r in result.where("doc_id in (0, 3)").collect()} == {None, ODD_TEXTS[3]}
    assert without_repeated_lines(empty(docs)).count() == 0


def test_passages_of_fifty_words_are_found(spark):
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (50, 51, 73, 200)]
    texts = [sentence(rng, 90) for _ in range(40)] + [sentence(rng, 49)] * 1
    plan = [(p, rng.sample(range(40), 5)) for p in shared]
    for passage, places in plan:
        for at in places:
            texts[at] += f" {passage} {sentence(rng, 30)}"
    rows = repeated_passages(documents(spark, texts).repartition(5)).collect()
    words = [t.split() for t in texts]
    found = {(r.doc_id, " ".join(words[r.doc_id][r.first_word : r.first_word + r.n_words])) for r in rows}
    assert found == {(at, passage) for passage, places in plan for at in places}
    copies = {(r.doc_id, r.n_words) for r in rows if r.is_copy}
    assert copies == {(at, len(p.split())) for p, places in plan for at in places if at != min(places)}


def test_copied_stretches_beside_new_text_are_copies(spark):
    rng = random.Random(11)
    before, after, edit = sentence(rng, 300), sentence(rng, 200), "edited here"
    texts = [f"{before} {after}", f"{before} {edit} {after}", f"{before} {edit} {after}"]
    docs = documents(spark, texts)
    rows = repeated_passages(docs.union(docs.where("doc_id = 1"))).collect()
    copies = {(r.doc_id, r.first_word, r.n_words) for r in rows if r.is_copy}
    assert copies == {(1, 0, 300), (1, 302, 200), (2, 0, 502)}
    (new,) = (r for r in rows if r.doc_id == 1 and not r.is_copy)
    assert new.first_word <= 300 and new.first_word + new.n_words >= 302


def test_passages_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert {r.doc_id for r in repeated_passages(docs).collect()} == {5}
    assert repeated_passages(empty(docs)).count() == 0
