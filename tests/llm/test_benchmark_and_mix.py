import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from basketlens.llm.decontamination import contaminated_windows, without_benchmark_texts
from basketlens.llm.mixing import leaf_budgets, mix_by_language, mixed_documents
from tests.llm.corpora import documents, empty, odd_documents, sentence


def _similar(text, item):
    """The best weighted five-word similarity of an item-sized window of ``text``."""
    shingles = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    words, target, best = text.lower().split(), shingles(item.lower().split()), 0
    size = len(item.split())
    for at in range(5 - size, len(words) - 4):
        window = shingles(words[max(at, 0) : at + size])
        best = max(best, sum((window & target).values()) / max(1, sum((window | target).values())))
    return best


def test_leaks_match_brute_force(spark):
    rng = random.Random(9)
    items = [sentence(rng, rng.randrange(9, 60)) for _ in range(15)]
    texts = [sentence(rng, 60) for _ in range(60)]
    for i, item in enumerate(items * 3):
        words = item.split()
        for _ in range(i // 15):
            words[rng.randrange(len(words))] = "changed"
        texts[i] += " " + " ".join(words).upper() + " " + sentence(rng, 20)
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if _similar(t, item) >= 0.8}
    assert len(want) > 15
    assert {(r.doc_id, r.item_id) for r in contaminated_windows(docs, benchmark).collect()} == want
    clean = without_benchmark_texts(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) - len({d for d, _ in want})


def test_short_items_are_found_at_every_place(spark):
    rng = random.Random(13)
    items = [sentence(rng, n) for n in (5, 6, 7, 8)]
    texts = [f"{sentence(rng, 20 + at)} {item} {sentence(rng, 9)}" for item in items for at in range(4)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = contaminated_windows(documents(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.similarity) for r in rows}
    assert found == {(4 * i + at, i, 20 + at, 5 + i, 1.0) for i in range(4) for at in range(4)}


def test_leaks_of_odd_rows(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "x x x x x x x x x x"), (None, "a b c d e f g h")], "item_id long, text string")
    assert {r.doc_id for r in contaminated_windows(docs, benchmark).collect()} == {5}
    assert contaminated_windows(docs, empty(benchmark)).count() == 0
    assert contaminated_windows(empty(docs), benchmark).count() == 0


def test_shortages_go_to_siblings_first(spark):
    rows = [("web", "en", 100), ("web", "de", 10), ("books", "en", 1000)]
    leaves = spark.createDataFrame(rows, "domain string, lang string, tokens long")
    budgets = lambda total: {(r.domain, r.lang): round(r.budget, 6) for r in leaf_budgets(leaves, ["domain", "lang"], {}, total, 1).collect()}
    assert budgets(160) == {("web", "en"): 70, ("web", "de"): 10, ("books", "en"): 80}
    assert budgets(400) == {("web", "en"): 100, ("web", "de"): 10, ("books", "en"): 290}
    assert budgets(9999) == {("web", "en"): 100, ("web", "de"): 10, ("books", "en"): 1000}


def test_mix_meets_its_budget(spark):
    rng = random.Random(10)
    docs = documents(spark, [sentence(rng, rng.randrange(1, 40)) for _ in range(600)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 60, "de").otherwise("en"))
    taken, longest = defaultdict(int), 40
    rows = mixed_documents(docs, ["lang"], {}, total_tokens=3000).collect()
    for row in rows:
        taken[row.lang] += row.tokens
    assert all(1500 <= total < 1500 + longest for total in taken.values())
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    epochs = Counter(r.epoch for r in rows if r.lang == "de")
    assert epochs[0] == 60 and 0 < epochs[1] <= 60


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    used = {r.doc_id for r in mix_by_language(docs).collect()}
    assert used <= {3, 4, 5, 6, 7, 8, 77} and 5 in used
    assert mix_by_language(empty(docs)).count() == 0
