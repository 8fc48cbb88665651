"""Tables may bring columns of any name; they change no result and are handed on."""

import random

import pytest
from pyspark.sql import functions as F

from basketlens.llm import decontamination, language_model, line_dedup, mixing, page_text, quality_classifier
from basketlens.llm import quality_rules, repeated_passages, simhash_dedup, spelling_variants, web_archives
from tests.llm.corpora import documents, sentence

NAMES = [
    "_gone", "_gone_id", "_tokens", "_epochs", "_last", "_uses", "_domain", "_right_lang", "at", "budget", "component_id",
    "fingerprint", "first", "hash", "held_out", "item_id", "key", "kept", "label", "learned", "level", "lines", "match", "n", "n_words",
    "name", "other_id", "page_id", "predicted", "quality", "root", "score", "sha1", "size", "suffix", "supply", "unit", "weight",
    "window", "word", "words",
]


def _widened(df):
    return df.select("*", *(F.lit(f"extra {c}").alias(c) for c in NAMES if c not in df.columns))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(21)
    texts = [f"{sentence(rng, 70)}\n{sentence(rng, 9)}" for _ in range(40)]
    texts += [f"{texts[i]}\n{sentence(rng, 8)}" for i in range(15)] + [texts[3]]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(50)], "doc_id long, quality int")
    items = spark.createDataFrame([(i, " ".join(texts[i].split()[5:30])) for i in range(3)], "item_id long, text string")
    return documents(spark, texts), labels, items


HANDING_ON = {
    "lines": lambda docs, labels, items: line_dedup.without_repeated_lines(docs),
    "mix": lambda docs, labels, items: mixing.mix_by_language(docs),
    "groups": lambda docs, labels, items: simhash_dedup.keep_one_of_each_group(docs),
    "good": lambda docs, labels, items: quality_classifier.keep_good_documents(docs, labels),
    "clean": lambda docs, labels, items: decontamination.without_benchmark_texts(docs, items),
}
REPORTING = {
    "fingerprints": lambda docs, labels, items: simhash_dedup.near_duplicates(docs),
    "rules": lambda docs, labels, items: quality_rules.rule_verdicts(docs, labels),
    "leaks": lambda docs, labels, items: decontamination.contaminated_windows(docs, items),
    "passages": lambda docs, labels, items: repeated_passages.repeated_passages(docs),
    "scores": lambda docs, labels, items: language_model.score_documents(docs, docs),
    "words": lambda docs, labels, items: spelling_variants.word_counts(docs, 3),
}


@pytest.mark.parametrize("job", [*HANDING_ON, *REPORTING])
def test_extra_columns_change_nothing(tables, job):
    run = (HANDING_ON | REPORTING)[job]
    plain, wide = run(*tables), run(*map(_widened, tables))
    assert sorted(map(str, wide.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))
    if job in HANDING_ON:
        extra = [c for c in _widened(tables[0]).columns if c not in tables[0].columns]
        assert set(extra) <= set(wide.columns)
        assert [tuple(r) for r in wide.select(*extra).distinct().collect()] == [tuple(f"extra {c}" for c in extra)]


def test_extra_columns_of_pages(spark, out_dir):
    page = f"<html><body><article><p>{'Some text, with commas. ' * 20}</p></article></body></html>"
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", page) for i in range(3)], "page_id long, url string, html string")
    wide = _widened(pages).withColumns({c: F.lit("extra") for c in ("text", "payload", "stored_id", "revisit", "n_chars")})
    assert page_text.extract_pages(wide).collect() == page_text.extract_pages(pages).collect()
    records = web_archives.read_records(web_archives.write_packages(wide, out_dir))
    assert sorted(r.page_id for r in records.collect()) == [0, 1, 2]
