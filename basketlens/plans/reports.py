"""The customer reports, each a function from cleaned tables to a DataFrame.

Column names follow the shop's established report layouts. Row order is applied
with a final ``orderBy`` (a distributed range sort) where a report has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.buckets import AGE_GROUPS, age_group, age_group_order
from basketlens.functions.numbers import cents_to_amount, round_places, to_cents
from basketlens.functions.text import GENDERS
from basketlens.operators.facts import (
    customer_cents,
    customer_facts,
    shopper_cents,
    with_recency,
)
from basketlens.operators.ranking import ValuePositions, approx_average_rank, approx_tiers
from basketlens.session import reliable_checkpoint

# Segment thresholds of the RFM rules, in days, orders and percentile.
VIP_MAX_RECENCY = 30
VIP_MIN_FREQUENCY = 3
VIP_SPEND_PERCENTILE = 0.75
LOYAL_MAX_RECENCY = 60
LOYAL_MIN_FREQUENCY = 2
LOST_MIN_RECENCY = 90
# Churn: a customer is Inactive after this many whole days without an order.
CHURN_DAYS = 90


def _share(part: Column, total: Column) -> Column:
    """part / total * 100, rounded to 2 places; null when the total is 0."""
    return round_places(F.try_divide(part, total) * F.lit(100.0), 2)


def _mean_cents(cents: Column, count: Column) -> Column:
    """Exact mean of whole cents, rounded half to even to a whole cent, as an amount."""
    cents, count = cents.cast("decimal(38,0)"), count.cast("decimal(38,0)")
    rest = F.pmod(cents, count)
    whole = ((cents - rest) / count).cast("decimal(38,0)")
    up = (rest * 2 > count) | ((rest * 2 == count) & (F.pmod(whole, F.lit(2)) == 1))
    return (whole + F.when(up, 1).otherwise(0)).cast("double") / F.lit(100.0)


def segment(recency: Column, frequency: Column, monetary: Column | None = None,
            vip_threshold: Column | None = None, vip_first: bool = False) -> Column:
    """RFM segment label.

    The established rule order applies Regular, then VIP, then Loyal, then Lost, each
    overwriting the previous; every VIP customer also meets the Loyal rule, so VIP
    never survives and is not evaluated. With ``vip_first`` the VIP rule is checked
    first instead, which needs ``monetary`` and ``vip_threshold``.
    """
    lost = recency > F.lit(LOST_MIN_RECENCY)
    loyal = (recency < F.lit(LOYAL_MAX_RECENCY)) & (frequency >= F.lit(LOYAL_MIN_FREQUENCY))
    rules = F.when(lost, F.lit("Lost")).when(loyal, F.lit("Loyal"))
    if vip_first:
        vip = (
            (recency < F.lit(VIP_MAX_RECENCY))
            & (frequency > F.lit(VIP_MIN_FREQUENCY))
            & (monetary >= vip_threshold)
        )
        rules = F.when(vip, F.lit("VIP")).when(lost, F.lit("Lost")).when(loyal, F.lit("Loyal"))
    return rules.otherwise(F.lit("Regular"))


def customer_order_facts(orders: DataFrame) -> DataFrame:
    """Per ordering customer: first and last order, order count, spend and recency."""
    facts = with_recency(reliable_checkpoint(customer_facts(orders)))
    return facts.select(
        "customer_id",
        "first_order",
        "last_order",
        "orders",
        cents_to_amount("cents").alias("spend"),
        "recency_days",
    ).orderBy("customer_id")


def _rfm_base(facts: DataFrame) -> DataFrame:
    """Checkpointed per-customer Recency, Frequency and Monetary, read by several rankings."""
    return reliable_checkpoint(
        with_recency(reliable_checkpoint(facts)).select(
            "customer_id",
            F.col("recency_days").alias("Recency"),
            F.col("orders").alias("Frequency"),
            cents_to_amount("cents").alias("Monetary"),
        )
    )


def rfm_from_facts(facts: DataFrame, vip_first: bool = False) -> DataFrame:
    """The segmentation from per-customer facts (``customer_id``, ``last_order``, ``orders``, ``cents``)."""
    base = _rfm_base(facts)
    rec = ValuePositions(base, "Recency")
    freq = ValuePositions(base, "Frequency")
    mon = ValuePositions(base, "Monetary")
    scored = rec.attach(base, r_rank=rec.average_rank(ascending=False))
    scored = freq.attach(scored, f_rank=freq.average_rank())
    scored = mon.attach(scored, m_rank=mon.average_rank())
    threshold = mon.quantile(VIP_SPEND_PERCENTILE).scalar() if vip_first else None
    return scored.select(
        "customer_id",
        "Recency",
        "Frequency",
        "Monetary",
        segment(F.col("Recency"), F.col("Frequency"), F.col("Monetary"), threshold, vip_first).alias("Segment"),
        (F.col("r_rank") + F.col("f_rank") + F.col("m_rank")).alias("RFM_Score"),
    ).orderBy("customer_id")


def rfm_segmentation(orders: DataFrame, vip_first: bool = False) -> DataFrame:
    """Per ordering customer: Recency, Frequency, Monetary, Segment and RFM_Score.

    RFM_Score is the descending rank of Recency plus the ascending ranks of Frequency
    and Monetary, ties sharing the mean of their positions; the scores add up to
    3n(n+1)/2. Ranks come from ``ValuePositions``, so no step runs in one task.
    """
    return rfm_from_facts(customer_facts(orders), vip_first)


def approx_rfm_score(orders: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """The segmentation with RFM_Score from sketch-based ranks (one pass, no checkpoint).

    Each rank is within about 0.3% of n of the exact one; equal inputs score equally.
    """
    facts = with_recency(reliable_checkpoint(customer_facts(orders)))
    base = facts.select(
        "customer_id",
        F.col("recency_days").alias("Recency"),
        F.col("orders").alias("Frequency"),
        cents_to_amount("cents").alias("Monetary"),
    )
    score = (
        approx_average_rank(base, "Recency", ascending=False, relative_error=relative_error)
        + approx_average_rank(base, "Frequency", relative_error=relative_error)
        + approx_average_rank(base, "Monetary", relative_error=relative_error)
    )
    return base.select(
        "customer_id",
        "Recency",
        "Frequency",
        "Monetary",
        segment(F.col("Recency"), F.col("Frequency")).alias("Segment"),
        score.alias("RFM_Score"),
    ).orderBy("customer_id")


def vip_threshold(orders: DataFrame) -> DataFrame:
    """One row: the number of ordering customers and the exact 75th percentile of their spend."""
    spend = customer_cents(orders).select(cents_to_amount("cents").alias("Monetary"))
    positions = ValuePositions(spend, "Monetary")
    return positions.quantile(VIP_SPEND_PERCENTILE).select(
        F.lit(positions.n).cast("long").alias("customers"), F.col("quantile").alias("vip_threshold")
    )


def approx_vip_threshold(orders: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """One row: customer count and a sketch estimate of the 75th percentile of spend."""
    spend = customer_cents(orders).select(cents_to_amount("cents").alias("Monetary"))
    accuracy = max(1, int(round(1.0 / relative_error)))
    return spend.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("Monetary", F.lit(VIP_SPEND_PERCENTILE), accuracy).alias("vip_threshold"),
    )


def monetary_rank(orders: DataFrame) -> DataFrame:
    """Per ordering customer: Monetary and its ascending tie-averaged rank."""
    spend = reliable_checkpoint(
        customer_cents(orders).select("customer_id", cents_to_amount("cents").alias("Monetary"))
    )
    positions = ValuePositions(spend, "Monetary")
    return positions.attach(spend, monetary_rank=positions.average_rank()).orderBy("customer_id")


def category_shares(per_category: DataFrame) -> DataFrame:
    """Revenue and share of total from per-category cents, largest first."""
    total = cents_to_amount(per_category.agg(F.sum("cents")).scalar())
    value = cents_to_amount("cents")
    return per_category.select(
        "product_category",
        value.alias("order_value"),
        _share(value, total).alias("Percent_of_Total"),
    ).orderBy(F.desc("order_value"), "product_category")


def top_categories(orders: DataFrame) -> DataFrame:
    """Revenue per product category with its share of the total, largest first; no limit."""
    return category_shares(
        orders.groupBy("product_category").agg(F.sum(to_cents("order_value")).alias("cents"))
    )


def shopper_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every cleaned customer row with its id's full spend (0 without orders)."""
    return shopper_cents(customers, orders).select(
        "customer_id", "gender", "age", "city", "loyalty_score", cents_to_amount("cents").alias("order_value")
    )


def age_groups(customers: DataFrame) -> DataFrame:
    """Each cleaned customer row with its age band (null from 100)."""
    return customers.select("customer_id", "age", age_group("age").alias("Age_Group"))


def demographics_detailed(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Spend on the full grid of age band x gender x city; empty cells hold 0.

    The grid is every band, every gender and every city among cleaned customer rows
    (including rows in no band). Genders are limited to four labels by cleaning, so
    the grid is built by expanding the distinct cities with literal band and gender
    lists and keeping genders that occur, without a cross join of data.
    """
    return demographics_detailed_from_spend(customers, shopper_cents(customers, orders))


def demographics_detailed_from_spend(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """The full grid from cleaned customer rows, and the same rows with their ``cents``."""
    rows = spend.withColumn("Age_Group", age_group("age"))
    cells = (
        rows.where(F.col("Age_Group").isNotNull())
        .groupBy("Age_Group", "gender", "city")
        .agg(F.sum("cents").alias("cents"))
    )
    present = customers.select("gender").distinct()
    grid = (
        customers.select("city")
        .distinct()
        .withColumn("Age_Group", F.explode(F.array(*[F.lit(g) for g, _, _ in AGE_GROUPS])))
        .withColumn("gender", F.explode(F.array(*[F.lit(g) for g in GENDERS])))
        .join(present, "gender", "left_semi")
    )
    return (
        grid.join(cells, ["Age_Group", "gender", "city"], "left")
        .select(
            "Age_Group",
            "gender",
            "city",
            cents_to_amount(F.coalesce(F.col("cents"), F.lit(0))).alias("order_value"),
        )
        .orderBy(age_group_order("Age_Group"), "gender", "city")
    )


def demographics_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Spend per age band (always all four) with each band's share of the total."""
    return demographics_summary_from_spend(shopper_cents(customers, orders))


def demographics_summary_from_spend(spend: DataFrame) -> DataFrame:
    """The summary from cleaned customer rows with their ``cents``."""
    spark = spend.sparkSession
    rows = spend.withColumn("Age_Group", age_group("age"))
    per_group = (
        rows.where(F.col("Age_Group").isNotNull()).groupBy("Age_Group").agg(F.sum("cents").alias("cents"))
    )
    bands = spark.createDataFrame([(label, i) for i, (label, _, _) in enumerate(AGE_GROUPS)], "Age_Group string, band int")
    summed = bands.join(per_group, "Age_Group", "left").select(
        "Age_Group", "band", F.coalesce(F.col("cents"), F.lit(0)).alias("cents")
    )
    total = cents_to_amount(summed.agg(F.sum("cents")).scalar())
    value = cents_to_amount("cents")
    return summed.select(
        "Age_Group", value.alias("order_value"), _share(value, total).alias("Percent_of_Total"), "band"
    ).orderBy("band").drop("band")


def loyalty_levels(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean spend per loyalty score, split into Low, Medium and High thirds of those means.

    Non-buyers count with 0 spend. The level ranks spend, not loyalty.
    """
    return loyalty_levels_from_spend(shopper_cents(customers, orders))


def loyalty_levels_from_spend(spend: DataFrame) -> DataFrame:
    """The loyalty levels from cleaned customer rows with their ``cents``."""
    per_score = reliable_checkpoint(
        spend.groupBy("loyalty_score")
        .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("rows"))
        .select("loyalty_score", _mean_cents(F.col("cents"), F.col("rows")).alias("order_value"))
    )
    positions = ValuePositions(per_score, "order_value")
    return positions.attach(per_score, Loyalty_Level=positions.tier()).orderBy("loyalty_score")


def rating_insights(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per rating: mean order value and count over review x order x customer-row triples.

    The triples share a customer id, so a customer with r reviews of a rating, n
    orders worth s cents and m customer rows adds r*m*n triples worth r*m*s cents.
    Each side is aggregated per customer first and the products are summed as
    decimals, so the fan-out (huge for the wholesale account) is never materialised.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents("order_value")).alias("cents")
    )
    return rating_insights_from_facts(reviews, per_customer, customers)


def rating_insights_from_facts(reviews: DataFrame, facts: DataFrame, customers: DataFrame) -> DataFrame:
    """The rating insights from per-customer facts (``customer_id``, ``orders``, ``cents``)."""
    r = reviews.groupBy("customer_id", "rating").agg(F.count(F.lit(1)).alias("r"))
    o = facts.select("customer_id", F.col("orders").alias("n"), F.col("cents").alias("s"))
    m = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m"))
    weight = F.col("r").cast("decimal(38,0)") * F.col("m").cast("decimal(38,0)")
    per_rating = (
        r.join(o, "customer_id")
        .join(m, "customer_id")
        .groupBy("rating")
        .agg(
            F.sum(weight * F.col("n").cast("decimal(38,0)")).alias("pairs"),
            F.sum(weight * F.col("s").cast("decimal(38,0)")).alias("cents"),
        )
    )
    return per_rating.select(
        "rating",
        _mean_cents(F.col("cents"), F.col("pairs")).alias("order_value"),
        F.col("pairs").cast("long").alias("review_count"),
    ).orderBy("rating")


def ltv_from_facts(facts: DataFrame) -> DataFrame:
    """Lifetime value tiers from per-customer facts (``customer_id``, ``orders``, ``cents``)."""
    base = reliable_checkpoint(
        facts.select(
            "customer_id",
            cents_to_amount("cents").alias("order_value"),
            F.col("orders").alias("Frequency"),
        )
    )
    positions = ValuePositions(base, "order_value")
    return (
        positions.attach(base, CLV_Category=positions.tier())
        .select("customer_id", "order_value", "Frequency", F.col("order_value").alias("CLV_Score"), "CLV_Category")
        .orderBy("customer_id")
    )


def customer_ltv(orders: DataFrame) -> DataFrame:
    """Per ordering customer: past spend, order count, CLV_Score (= spend) and its third."""
    return ltv_from_facts(customer_facts(orders))


def approx_ltv_tiers(orders: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """customer_ltv with tier edges from a quantile sketch; exact except near the edges."""
    base = customer_facts(orders).select(
        "customer_id", cents_to_amount("cents").alias("order_value"), F.col("orders").alias("Frequency")
    )
    tiered = approx_tiers(base, "order_value", relative_error=relative_error)
    return tiered.select(
        "customer_id",
        "order_value",
        "Frequency",
        F.col("order_value").alias("CLV_Score"),
        F.col("tier").alias("CLV_Category"),
    ).orderBy("customer_id")


def churn_from_facts(facts: DataFrame) -> DataFrame:
    """Churn status from per-customer facts (``customer_id``, ``last_order``)."""
    facts = with_recency(facts)
    return facts.select(
        "customer_id",
        F.col("last_order").alias("order_date"),
        F.col("recency_days").alias("Days_Since_Last_Order"),
        F.when(F.col("recency_days") > F.lit(CHURN_DAYS), F.lit("Inactive")).otherwise(F.lit("Active")).alias("Status"),
    ).orderBy("customer_id")


def churn_status(orders: DataFrame) -> DataFrame:
    """Per ordering customer: last order, whole days since it, Active or Inactive."""
    return churn_from_facts(customer_facts(orders))


def rating_review_counts(reviews: DataFrame) -> DataFrame:
    """Per rating: cleaned reviews and distinct reviewers, with no join to orders."""
    return (
        reviews.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("reviews"), F.countDistinct("customer_id").alias("customers"))
        .orderBy("rating")
    )


def review_order_pairs(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer with reviews and orders: both counts and the pairs a join on customer makes."""
    r = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews"))
    o = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        r.join(o, "customer_id")
        .select("customer_id", "reviews", "orders", (F.col("reviews") * F.col("orders")).alias("pairs"))
        .orderBy("customer_id")
    )


def unknown_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order customer ids with no cleaned customer row: order count and total value."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents("order_value")).alias("cents")
    )
    known = customers.select("customer_id").distinct()
    return (
        per_customer.join(known, "customer_id", "left_anti")
        .select("customer_id", "orders", cents_to_amount("cents").alias("order_value"))
        .orderBy("customer_id")
    )


def customer_summary(customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per known customer id: order facts, segment, churn status and review activity."""
    facts = with_recency(reliable_checkpoint(customer_facts(orders)))
    per_review = reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        # Cleaned ratings have one decimal place: their tenths add up exactly.
        (F.sum(F.rint(F.col("rating") * 10).cast("long")) / (F.count("rating") * 10)).alias("mean_rating"),
    )
    ids = customers.select("customer_id").distinct()
    joined = ids.join(facts, "customer_id", "left").join(per_review, "customer_id", "left")
    has_orders = F.col("orders").isNotNull()
    return joined.select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0).cast("long")).alias("orders"),
        cents_to_amount(F.coalesce(F.col("cents"), F.lit(0))).alias("spend"),
        F.col("last_order"),
        F.when(has_orders, segment(F.col("recency_days"), F.col("orders"))).alias("Segment"),
        F.when(
            has_orders,
            F.when(F.col("recency_days") > F.lit(CHURN_DAYS), F.lit("Inactive")).otherwise(F.lit("Active")),
        ).alias("Status"),
        F.coalesce(F.col("reviews"), F.lit(0).cast("long")).alias("reviews"),
        "mean_rating",
    ).orderBy("customer_id")


def conflicting_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids sent more than once with differing contents, from the raw sheet.

    Exact copies are removed first (a shuffle on whole rows), then versions are
    counted per id with map-side partial aggregation.
    """
    return (
        raw_orders.dropDuplicates()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("versions") >= 2)
        .orderBy("order_id")
    )


def monthly_category_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and orders per category and calendar month, with the change from the month before.

    ``previous_value`` is the category's revenue in the preceding calendar month
    (null when it had no orders then); ``change_pct`` is the change in percent,
    rounded to 2 places, null without a previous month or when that month's revenue
    is 0. The per-month table is small, so joining it to itself shifted by a month
    costs one shuffle of aggregates, never of orders.
    """
    monthly = reliable_checkpoint(
        orders.groupBy("product_category", F.trunc("order_date", "month").alias("month")).agg(
            F.sum(to_cents("order_value")).alias("cents"), F.count(F.lit(1)).alias("orders")
        )
    )
    previous = monthly.select(
        "product_category",
        F.add_months("month", 1).alias("month"),
        F.col("cents").alias("previous_cents"),
    )
    value = cents_to_amount("cents")
    prev = cents_to_amount("previous_cents")
    return (
        monthly.join(previous, ["product_category", "month"], "left")
        .select(
            "product_category",
            "month",
            "orders",
            value.alias("order_value"),
            prev.alias("previous_value"),
            round_places(F.try_divide(value - prev, prev) * F.lit(100.0), 2).alias("change_pct"),
        )
        .orderBy("product_category", "month")
    )


def payment_delivery_mix(orders: DataFrame) -> DataFrame:
    """Orders and revenue per normalised payment method and delivery status, with order shares."""
    mix = orders.groupBy("payment_method", "delivered").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents("order_value")).alias("cents")
    )
    total = mix.agg(F.sum("orders")).scalar()
    return mix.select(
        "payment_method",
        "delivered",
        "orders",
        cents_to_amount("cents").alias("order_value"),
        _share(F.col("orders").cast("double"), total.cast("double")).alias("Percent_of_Orders"),
    ).orderBy(F.desc("orders"), "payment_method", "delivered")


def dashboard_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned order with its customer's demographics, segment, churn status and value tier.

    If several customer rows share an id, the latest by ``signup_at`` counts, on a tie that with
    the highest age, then the last city and gender. Orders meet one row per customer, so none is
    lost or repeated.
    """
    facts = reliable_checkpoint(customer_facts(orders))
    latest = F.max(F.struct("signup_at", "age", "city", "gender")).alias("row")
    people = customers.groupBy("customer_id").agg(latest).select(
        "customer_id", "row.gender", "row.city", age_group("row.age").alias("Age_Group")
    )
    known = (
        rfm_from_facts(facts).select("customer_id", "Segment")
        .join(churn_from_facts(facts).select("customer_id", "Status"), "customer_id")
        .join(ltv_from_facts(facts).select("customer_id", "CLV_Category"), "customer_id")
        .join(people, "customer_id", "left")
    )
    own = ["order_id", "customer_id", "order_date", "product_category", "order_value", "payment_method", "delivered"]
    added = ["gender", "city", "Age_Group", "Segment", "Status", "CLV_Category"]
    return orders.select(*own).join(known, "customer_id").select(*own, *added)


def category_performance(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category: products, their mean price and stock value beside orders and revenue."""
    stocked = products.groupBy(F.col("category")).agg(
        F.count("*").alias("products"),
        (F.sum(to_cents("price").cast("decimal(38,0)")).cast("double") / (F.count("*") * 100)).alias("mean_price"),
        F.sum(to_cents("price").cast("decimal(19,0)") * F.col("stock").cast("decimal(19,0)")).alias("stock_cents"),
    )
    sold = orders.groupBy(F.col("product_category").alias("category")).agg(
        F.count("*").alias("orders"), F.sum(to_cents("order_value")).alias("cents")
    )
    zero = F.lit(0).cast("long")
    return stocked.join(sold, "category", "full").select(
        "category",
        F.coalesce("products", zero).alias("products"),
        "mean_price",
        cents_to_amount(F.coalesce("stock_cents", zero)).alias("stock_value"),
        F.coalesce("orders", zero).alias("orders"),
        cents_to_amount(F.coalesce("cents", zero)).alias("order_value"),
    ).orderBy("category")


def _review_figures(reviews: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: reviews, mean rating and the share of ratings of 2 or less."""
    tenths = F.rint(F.col("rating") * 10).cast("long")
    return reviews.groupBy(key).agg(
        F.count("*").alias("reviews"),
        (F.sum(tenths) / (F.count("*") * 10)).alias("mean_rating"),
        (F.count(F.when(F.col("rating") <= 2, 1)) / F.count("*")).alias("low_share"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Per word of cleaned reviews: how many reviews use it and how they rate.

    Words are runs of letters and combining marks in any script, in lower case.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    return _review_figures(reviews.select("rating", F.explode(words).alias("word")), "word")


def product_review_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every cleaned product row with its id's review count, mean rating and share of low ratings."""
    joined = products.join(_review_figures(reviews, "product_id"), "product_id", "left")
    count = F.coalesce("reviews", F.lit(0).cast("long")).alias("reviews")
    return joined.select("product_id", "product_name", "category", count, "mean_rating", "low_share")
