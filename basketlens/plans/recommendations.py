"""Products to recommend to reviewing customers: popular, well liked, and to their taste.

All products stand in one list, the most promising first. The next ones that a customer has
not reviewed are found from the gaps between the places of those they have, so customers and
products are never paired at large. Those few are then put in order by the customer's taste.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import reliable_checkpoint

#: A rating from which a review counts as a liking.
LIKED = 4
#: Reviews by which a product's share of likings is drawn towards that of all products.
PRIOR_REVIEWS = 20
#: How many unreviewed products per customer are put in order by taste.
CONSIDERED = 40
#: How much more promising a product is to someone who only likes its category.
TASTE = 0.5
#: First places of the list, which nearly every customer asks for; they are broadcast.
TOP_PLACES = 10 * CONSIDERED


def ranked_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(product_id, category, promise, place)``: every product but 0, placed from 1 by promise, then id.

    ``promise`` is the number of reviews times the share of them that like the product.
    """
    liked = F.count(F.when(F.col("rating") >= LIKED, 1))
    usual = F.lit(reviews.agg(F.try_divide(liked, F.count("*"))).first()[0] or 0.0)
    counts = reviews.groupBy("product_id").agg(F.count("*").alias("n"), liked.alias("liked"))
    share = (F.col("liked") + PRIOR_REVIEWS * usual) / (F.col("n") + PRIOR_REVIEWS)
    listed = products.where("product_id != 0").groupBy("product_id").agg(F.min("category").alias("category"))
    listed = listed.join(counts, "product_id", "left").withColumn("promise", F.coalesce(F.col("n") * share, F.lit(0.0)))
    order = [F.desc("promise"), F.asc("product_id")]
    ordered = listed.select("product_id", "category", "promise").repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this number are those of the partition, the lower 33 count its rows.
    ordered = reliable_checkpoint(ordered.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    sizes = ordered.groupBy(part).agg(F.count("*").alias("size"))  # one row per partition
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ordered.withColumn("part", part).join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    return placed.select(
        "product_id", "category", "promise", (F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("place")
    )


def _unreviewed_places(reviewed: DataFrame) -> DataFrame:
    """``(customer_id, place)``: the first ``CONSIDERED`` places that are not in ``reviewed``, per customer."""
    start = reviewed.select("customer_id").distinct().withColumn("place", F.lit(0).cast("long"))
    by_place = Window.partitionBy("customer_id").orderBy("place")
    taken = start.unionByName(reviewed.where("place IS NOT NULL")).select(
        "customer_id", "place", (F.row_number().over(by_place) - 1).alias("passed"), F.lead("place").over(by_place).alias("next")
    )
    # The last place wanted moves on by one for each reviewed product before it.
    last = F.least(F.col("next") - 1, F.col("passed") + CONSIDERED)
    free = taken.withColumn("last", last).where("last > place")
    return free.select("customer_id", F.explode(F.sequence(F.col("place") + 1, F.col("last"))).alias("place"))


def product_recommendations(products: DataFrame, reviews: DataFrame, days_back: int = 91, most: int = 10) -> DataFrame:
    """``(customer_id, rank, product_id)``: up to ``most`` products per reviewing customer, best first.

    Only reviews up to ``days_back`` days before the latest one have a say, so the result can
    be held against what customers reviewed since. Customer 0 stands for unknown ones and
    gets nothing; nobody is recommended what they have reviewed.
    """
    reviews = reliable_checkpoint(reviews.select("customer_id", "product_id", "rating", "created_at"))
    latest = reviews.agg(F.max("created_at")).first()[0]
    day = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days_back))
    known = reviews.where(F.col("created_at") <= day)
    ranked = reliable_checkpoint(ranked_products(products, known))

    own = known.where("customer_id != 0").groupBy("customer_id", "product_id").agg(F.max("rating").alias("rating"))
    own = reliable_checkpoint(own.join(ranked.select("product_id", "category", "place"), "product_id", "left"))
    wanted = _unreviewed_places(own.select("customer_id", "place"))
    top, rest = (F.col("place") <= TOP_PLACES), (F.col("place") > TOP_PLACES)
    found = wanted.where(top).join(F.broadcast(ranked.where(top)), "place")
    found = found.unionByName(wanted.where(rest).join(ranked.where(rest), "place"))

    likes = own.where(F.col("rating") >= LIKED).groupBy("customer_id", "category").agg(F.count("*").alias("likes"))
    share = F.col("likes") / F.sum("likes").over(Window.partitionBy("customer_id"))
    tastes = likes.where("category IS NOT NULL").select("customer_id", "category", share.alias("share"))
    scored = found.join(tastes, ["customer_id", "category"], "left")
    score = F.col("promise") * (1 + TASTE * F.coalesce("share", F.lit(0.0)))
    best = Window.partitionBy("customer_id").orderBy(score.desc(), "place")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("customer_id", "rank", "product_id")
