"""Recommendations held against what customers reviewed afterwards, and their rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from basketlens.plans import cleaning, recommendations
from tests.conftest import data_dir


def _read(spark, folder):
    products, reviews = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("products", "reviews"))
    return cleaning.clean_products(products), cleaning.clean_reviews(reviews)


def test_recommended_products_are_chosen_and_liked(spark):
    products, reviews = _read(spark, "sf0.1")
    rows = recommendations.product_recommendations(products, reviews).collect()
    ids = {r.product_id for r in products.collect()} - {0}
    seen, counts, liked = {}, Counter(), set()
    all_reviews = reviews.collect()
    day = max(r.created_at for r in all_reviews) - dt.timedelta(days=91)
    for r in all_reviews:
        if r.created_at <= day:
            counts[r.product_id] += 1
            seen.setdefault(r.customer_id, set()).add(r.product_id)
        elif r.rating >= 4:
            liked.add((r.customer_id, r.product_id))
    seen.pop(0, None)
    given = {}
    for r in sorted(rows):
        given.setdefault(r.customer_id, []).append(r.product_id)
        assert r.rank == len(given[r.customer_id])
    assert given.keys() == seen.keys()
    for customer, chosen in given.items():
        assert len(set(chosen)) == len(chosen) == min(10, len(ids - seen[customer]))
        assert set(chosen) <= ids - seen[customer]
    popular = sorted(ids, key=lambda p: (-counts[p], p))
    plain = 0
    for customer, known in seen.items():
        allowed = (p for p in popular if p not in known)
        plain += sum((customer, p) in liked for p, _ in zip(allowed, range(10)))
    hits = sum((c, p) in liked for c, chosen in given.items() for p in chosen)
    print("hits", hits, "by popularity", plain)
    assert hits >= 0.8 * plain


def test_customers_who_reviewed_nearly_everything(spark):
    """Made-up reviews: one customer knows the whole top of the list, another all but three products."""
    at = dt.datetime(2024, 1, 1)
    products = spark.range(1000).select(F.col("id").alias("product_id"), F.lit("Toys").alias("category"))
    made = [(1, p, 5.0, at) for p in range(1, 601)] + [(2, p, 3.0, at) for p in range(1, 1000) if p not in (5, 500, 999)]
    made += [(3, 5, 5.0, at), (3, 5, 2.0, at), (3, 4444, 5.0, at), (0, 1, 5.0, at), (4, 1, 5.0, at + dt.timedelta(days=91))]
    reviews = spark.createDataFrame(made, "customer_id long, product_id long, rating double, created_at timestamp_ntz")
    rows = recommendations.product_recommendations(products, reviews).collect()
    given = {c: [r.product_id for r in sorted(rows) if r.customer_id == c] for c in {r.customer_id for r in rows}}
    assert given.keys() == {1, 2, 3}
    assert given[1] == list(range(601, 611)) and set(given[2]) == {5, 500, 999}
    assert len(given[3]) == 10 and 5 not in given[3]
    none = recommendations.product_recommendations(products, reviews.where("false"))
    assert none.count() == 0
