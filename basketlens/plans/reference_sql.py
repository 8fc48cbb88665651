"""Plain DuckDB SQL stating what each query returns, used to test the Spark plans.

The statements are written the straightforward way: real fan-out joins, plain
window ranks and ``quantile_cont``, so they check the distributed shortcuts
(``ValuePositions``, per-customer pre-aggregation) independently. They run over
views named after the raw tables: shoppers, products, purchases and reviews.
"""

from __future__ import annotations

from basketlens.functions.dates import ORDER_TIME_PATTERN
from basketlens.functions.text import WHITESPACE

_WS = "'" + WHITESPACE + "'"
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _title(expr: str) -> str:
    """Python-style title case: upper after a non-letter, lower after a cased letter."""
    return (
        f"coalesce(list_aggr(list_transform(range(1, length({expr}) + 1), lambda i: CASE WHEN i > 1 AND "
        f"regexp_matches(substr({expr}, i - 1, 1), '{_CASED}') THEN lower(substr({expr}, i, 1)) "
        f"ELSE upper(substr({expr}, i, 1)) END), 'string_agg', ''), '')"
    )


def _num(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def _round(expr: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _cents(expr: str) -> str:
    return f"CAST(round_even(({expr}) * 100, 0) AS BIGINT)"


def _amount(cents: str) -> str:
    return f"(CAST({cents} AS DOUBLE) / 100)"


def _avg_rank(col: str, desc: bool = False) -> str:
    order = f"{col} DESC" if desc else col
    return f"(rank() OVER (ORDER BY {order}) + (count(*) OVER (PARTITION BY {col}) - 1) / 2.0)"


_GENDER = _title(_strip("coalesce(gender, 'Unknown')"))
_PAYMENT = _title(_strip("coalesce(payment_method, 'Unknown')"))
_DELIVERED = _title(_strip("coalesce(CAST(delivered AS VARCHAR), 'No')"))
_ORDER_TIME = (
    f"(CASE WHEN regexp_full_match(order_date, '{ORDER_TIME_PATTERN}') THEN "
    "try_strptime(replace(order_date, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END)"
)

# Cleaned customers: dedup, median age (rejected rows included), truncate, 0 < age <= 120.
CUSTOMERS_ANNOTATED = f"""
SELECT d.*, trunc(coalesce({_num('age')}, s.med_age)) AS age_used, s.mean_loyalty
FROM (SELECT DISTINCT * FROM shoppers) d,
     (SELECT median({_num('age')}) AS med_age, avg({_num('loyalty_score')}) AS mean_loyalty
      FROM (SELECT DISTINCT * FROM shoppers)) s
"""

CLEAN_CUSTOMERS = f"""
SELECT coalesce(customer_id, 0) AS customer_id,
       CASE WHEN g IN ('Male', 'Female', 'Other', 'Unknown') THEN g ELSE 'Unknown' END AS gender,
       CAST(age_used AS BIGINT) AS age,
       coalesce(city, 'Unknown') AS city,
       {_round(f"coalesce({_num('loyalty_score')}, mean_loyalty)", 1)} AS loyalty_score,
       email, signup_at
FROM (SELECT *, {_GENDER} AS g FROM ({CUSTOMERS_ANNOTATED}))
WHERE age_used > 0 AND age_used <= 120
"""

REJECTED_CUSTOMERS = f"""
SELECT customer_id, gender, age, city, loyalty_score, email, signup_at,
       CAST(age_used AS BIGINT) AS age_used, 'age_out_of_range' AS reason
FROM ({CUSTOMERS_ANNOTATED})
WHERE NOT coalesce(age_used > 0 AND age_used <= 120, false)
"""

PRODUCTS_ANNOTATED = f"""
SELECT d.*, {_round(f"coalesce({_num('price')}, s.mean_price)", 2)} AS price_used,
       trunc(coalesce({_num('stock')}, 0)) AS stock_used
FROM (SELECT DISTINCT * FROM products) d,
     (SELECT avg({_num('price')}) AS mean_price FROM (SELECT DISTINCT * FROM products)) s
"""

CLEAN_PRODUCTS = f"""
SELECT coalesce(product_id, 0) AS product_id,
       coalesce(product_name, 'Unknown Product') AS product_name,
       coalesce(category, 'Uncategorized') AS category,
       price_used AS price, CAST(stock_used AS BIGINT) AS stock
FROM ({PRODUCTS_ANNOTATED})
WHERE price_used >= 0 AND stock_used >= 0
"""

REJECTED_PRODUCTS = f"""
SELECT product_id, product_name, category, price, stock,
       CASE WHEN price_used < 0 THEN 'negative_price' ELSE 'negative_stock' END AS reason
FROM ({PRODUCTS_ANNOTATED})
WHERE NOT coalesce(price_used >= 0 AND stock_used >= 0, false)
"""

ORDERS_ANNOTATED = f"""
SELECT d.*, {_ORDER_TIME} AS order_time, s.mean_value
FROM (SELECT DISTINCT * FROM purchases) d,
     (SELECT avg({_num('order_value')}) AS mean_value FROM (SELECT DISTINCT * FROM purchases)) s
"""

CLEAN_ORDERS = f"""
SELECT coalesce(order_id, 0) AS order_id, coalesce(customer_id, 0) AS customer_id,
       order_time AS order_date,
       coalesce(product_category, 'Unknown') AS product_category,
       {_round(f"coalesce({_num('order_value')}, mean_value)", 2)} AS order_value,
       {_PAYMENT} AS payment_method,
       CASE dl WHEN 'True' THEN 'Yes' WHEN 'False' THEN 'No' ELSE dl END AS delivered,
       loaded_at
FROM (SELECT *, {_DELIVERED} AS dl FROM ({ORDERS_ANNOTATED}))
WHERE order_time IS NOT NULL
"""

REJECTED_ORDERS = f"""
SELECT order_id, customer_id, order_date, product_category, order_value, payment_method,
       delivered, loaded_at, 'invalid_date' AS reason
FROM ({ORDERS_ANNOTATED})
WHERE order_time IS NULL
"""

REVIEWS_ANNOTATED = f"""
SELECT d.*, {_round(f"coalesce({_num('rating')}, s.mean_rating)", 1)} AS rating_used
FROM (SELECT DISTINCT * FROM reviews) d,
     (SELECT avg({_num('rating')}) AS mean_rating FROM (SELECT DISTINCT * FROM reviews)) s
"""

CLEAN_REVIEWS = f"""
SELECT coalesce(review_id, 0) AS review_id, coalesce(customer_id, 0) AS customer_id,
       coalesce(product_id, 0) AS product_id, rating_used AS rating,
       {_strip("coalesce(review_text, 'No review text')")} AS review_text, created_at
FROM ({REVIEWS_ANNOTATED})
WHERE rating_used >= 1 AND rating_used <= 5
"""

REJECTED_REVIEWS = f"""
SELECT review_id, customer_id, product_id, rating, review_text, created_at, rating_used,
       'rating_out_of_range' AS reason
FROM ({REVIEWS_ANNOTATED})
WHERE NOT coalesce(rating_used >= 1 AND rating_used <= 5, false)
"""

DISTINCT_ORDER_ROWS = "SELECT DISTINCT * FROM purchases"

NORMALIZED_GENDER = f"SELECT customer_id, gender AS gender_raw, CASE WHEN g IN ('Male', 'Female', 'Other', 'Unknown') THEN g ELSE 'Unknown' END AS gender FROM (SELECT *, {_GENDER} AS g FROM shoppers)"

NORMALIZED_DELIVERED = f"SELECT order_id, loaded_at, delivered AS delivered_raw, CASE dl WHEN 'True' THEN 'Yes' WHEN 'False' THEN 'No' ELSE dl END AS delivered FROM (SELECT *, {_DELIVERED} AS dl FROM purchases)"

NORMALIZED_PAYMENT = f"SELECT order_id, loaded_at, payment_method AS payment_raw, {_PAYMENT} AS payment_method FROM purchases"

_REVIEW_TEXT = _strip("coalesce(review_text, 'No review text')")
STRIPPED_REVIEW_TEXT = f"SELECT review_id, created_at, {_REVIEW_TEXT} AS review_text FROM reviews"

ROUNDED_MONEY = f"SELECT order_id, loaded_at, order_value, {_round('order_value', 2)} AS order_value_2 FROM purchases WHERE order_value IS NOT NULL"

FILLED_DEFAULTS = "SELECT coalesce(customer_id, 0) AS customer_id, coalesce(gender, 'Unknown') AS gender, age, coalesce(city, 'Unknown') AS city, loyalty_score, email, signup_at FROM shoppers"

MEAN_IMPUTED_ORDER_VALUE = f"SELECT order_id, customer_id, loaded_at, coalesce({_num('order_value')}, (SELECT avg({_num('order_value')}) FROM purchases)) AS order_value FROM purchases"

MEDIAN_IMPUTED_AGE = f"SELECT customer_id, signup_at, coalesce({_num('age')}, (SELECT median({_num('age')}) FROM shoppers)) AS age FROM shoppers"

RATINGS_IN_RANGE = "SELECT * FROM reviews WHERE rating >= 1 AND rating <= 5 AND NOT isnan(rating)"

PARSED_ORDER_DATES = f"SELECT order_id, loaded_at, order_date, {_ORDER_TIME} AS order_time FROM purchases WHERE {_ORDER_TIME} IS NOT NULL"

RAW_PROFILE = """
SELECT 'shoppers' AS "table", count(*) AS rows, (SELECT count(*) FROM (DESCRIBE shoppers))::INTEGER AS columns FROM shoppers
UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM (DESCRIBE products))::INTEGER FROM products
UNION ALL SELECT 'purchases', count(*), (SELECT count(*) FROM (DESCRIBE purchases))::INTEGER FROM purchases
UNION ALL SELECT 'reviews', count(*), (SELECT count(*) FROM (DESCRIBE reviews))::INTEGER FROM reviews
"""

CLEANED_PROFILE = f"""
SELECT 'customers' AS "table", count(*) AS rows, 7 AS columns FROM ({CLEAN_CUSTOMERS})
UNION ALL SELECT 'products', count(*), 5 FROM ({CLEAN_PRODUCTS})
UNION ALL SELECT 'orders', count(*), 8 FROM ({CLEAN_ORDERS})
UNION ALL SELECT 'reviews', count(*), 6 FROM ({CLEAN_REVIEWS})
"""

AGE_GROUP = "(CASE WHEN age < 25 THEN 'Young' WHEN age < 40 THEN 'Adult' WHEN age < 60 THEN 'Middle-aged' WHEN age < 100 THEN 'Senior' END)"

CUSTOMER_AGE_GROUPS = f"SELECT customer_id, age, {AGE_GROUP} AS Age_Group FROM ({CLEAN_CUSTOMERS})"

_SPEND = f"SELECT customer_id, sum({_cents('order_value')}) AS cents FROM ({CLEAN_ORDERS}) GROUP BY customer_id"

SHOPPER_SPEND = f"""
SELECT c.customer_id, gender, age, city, loyalty_score, {_amount('coalesce(s.cents, 0)')} AS order_value
FROM ({CLEAN_CUSTOMERS}) c LEFT JOIN ({_SPEND}) s USING (customer_id)
"""

_FACTS = f"""
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) AS orders, sum({_cents('order_value')}) AS cents
FROM ({CLEAN_ORDERS}) GROUP BY customer_id
"""

CUSTOMER_ORDER_FACTS = f"""
SELECT customer_id, first_order, last_order, orders, {_amount('cents')} AS spend,
       date_sub('day', last_order, (SELECT max(last_order) FROM ({_FACTS}))) AS recency_days
FROM ({_FACTS})
"""

_RFM_BASE = f"""
SELECT customer_id, recency_days AS Recency, orders AS Frequency, spend AS Monetary
FROM ({CUSTOMER_ORDER_FACTS})
"""

RFM_SEGMENTATION = f"""
SELECT customer_id, Recency, Frequency, Monetary,
       CASE WHEN Recency > 90 THEN 'Lost' WHEN Recency < 60 AND Frequency >= 2 THEN 'Loyal' ELSE 'Regular' END AS Segment,
       {_avg_rank('Recency', desc=True)} + {_avg_rank('Frequency')} + {_avg_rank('Monetary')} AS RFM_Score
FROM ({_RFM_BASE})
"""

RFM_SEGMENTATION_VIP_FIRST = f"""
SELECT customer_id, Recency, Frequency, Monetary,
       CASE WHEN Recency < 30 AND Frequency > 3 AND Monetary >= (SELECT quantile_cont(Monetary, 0.75) FROM ({_RFM_BASE})) THEN 'VIP'
            WHEN Recency > 90 THEN 'Lost' WHEN Recency < 60 AND Frequency >= 2 THEN 'Loyal' ELSE 'Regular' END AS Segment,
       {_avg_rank('Recency', desc=True)} + {_avg_rank('Frequency')} + {_avg_rank('Monetary')} AS RFM_Score
FROM ({_RFM_BASE})
"""

VIP_THRESHOLD = f"SELECT count(*) AS customers, quantile_cont(Monetary, 0.75) AS vip_threshold FROM ({_RFM_BASE})"

MONETARY_RANK = f"SELECT customer_id, Monetary, {_avg_rank('Monetary')} AS monetary_rank FROM ({_RFM_BASE})"

TOP_CATEGORIES = f"""
WITH c AS (SELECT product_category, {_amount(f"sum({_cents('order_value')})")} AS order_value
           FROM ({CLEAN_ORDERS}) GROUP BY product_category)
SELECT product_category, order_value,
       CASE WHEN (SELECT sum(order_value) FROM c) = 0 THEN NULL
            ELSE {_round('order_value / (SELECT sum(order_value) FROM c) * 100', 2)} END AS Percent_of_Total
FROM c
"""

_SHOPPER_ROWS = f"""
SELECT c.*, coalesce(s.cents, 0) AS cents, {AGE_GROUP} AS Age_Group
FROM ({CLEAN_CUSTOMERS}) c LEFT JOIN ({_SPEND}) s USING (customer_id)
"""

DEMOGRAPHICS_DETAILED = f"""
WITH r AS ({_SHOPPER_ROWS}),
grid AS (SELECT g.Age_Group, s.gender, t.city
         FROM (VALUES ('Young'), ('Adult'), ('Middle-aged'), ('Senior')) g(Age_Group),
              (SELECT DISTINCT gender FROM r) s, (SELECT DISTINCT city FROM r) t),
cells AS (SELECT Age_Group, gender, city, sum(cents) AS cents FROM r WHERE Age_Group IS NOT NULL GROUP BY ALL)
SELECT grid.Age_Group, grid.gender, grid.city, {_amount('coalesce(cells.cents, 0)')} AS order_value
FROM grid LEFT JOIN cells USING (Age_Group, gender, city)
"""

DEMOGRAPHICS_SUMMARY = f"""
WITH r AS ({_SHOPPER_ROWS}),
g AS (SELECT b.Age_Group, {_amount('coalesce(sum(r.cents), 0)')} AS order_value
      FROM (VALUES ('Young'), ('Adult'), ('Middle-aged'), ('Senior')) b(Age_Group)
      LEFT JOIN r USING (Age_Group) GROUP BY b.Age_Group)
SELECT Age_Group, order_value,
       CASE WHEN (SELECT sum(order_value) FROM g) = 0 THEN NULL
            ELSE {_round('order_value / (SELECT sum(order_value) FROM g) * 100', 2)} END AS Percent_of_Total
FROM g
"""

LOYALTY_LEVELS = f"""
WITH m AS (SELECT loyalty_score, round_even(CAST(sum(cents) AS DECIMAL(38, 0)) / count(*), 0) / 100.0 AS mc
           FROM ({_SHOPPER_ROWS}) GROUP BY loyalty_score),
v AS (SELECT loyalty_score, CAST(mc AS DOUBLE) AS order_value FROM m),
q AS (SELECT quantile_cont(order_value, 1.0 / 3) AS q1, quantile_cont(order_value, 2.0 / 3) AS q2 FROM v)
SELECT loyalty_score, order_value,
       CASE WHEN order_value <= q1 THEN 'Low' WHEN order_value <= q2 THEN 'Medium' ELSE 'High' END AS Loyalty_Level
FROM v, q
"""

RATING_INSIGHTS = f"""
SELECT r.rating,
       CAST(round_even(CAST(sum({_cents('o.order_value')}) AS DECIMAL(38, 0)) / count(*), 0) AS DOUBLE) / 100 AS order_value,
       count(*) AS review_count
FROM ({CLEAN_REVIEWS}) r JOIN ({CLEAN_ORDERS}) o USING (customer_id) JOIN ({CLEAN_CUSTOMERS}) c USING (customer_id)
GROUP BY r.rating
"""

CUSTOMER_LTV = f"""
WITH v AS (SELECT customer_id, spend AS order_value, orders AS Frequency FROM ({CUSTOMER_ORDER_FACTS})),
q AS (SELECT quantile_cont(order_value, 1.0 / 3) AS q1, quantile_cont(order_value, 2.0 / 3) AS q2 FROM v)
SELECT customer_id, order_value, Frequency, order_value AS CLV_Score,
       CASE WHEN order_value <= q1 THEN 'Low' WHEN order_value <= q2 THEN 'Medium' ELSE 'High' END AS CLV_Category
FROM v, q
"""

CHURN_STATUS = f"""
SELECT customer_id, last_order AS order_date, recency_days AS Days_Since_Last_Order,
       CASE WHEN recency_days > 90 THEN 'Inactive' ELSE 'Active' END AS Status
FROM ({CUSTOMER_ORDER_FACTS})
"""

RATING_REVIEW_COUNTS = f"SELECT rating, count(*) AS reviews, count(DISTINCT customer_id) AS customers FROM ({CLEAN_REVIEWS}) GROUP BY rating"

REVIEW_ORDER_PAIRS = f"""
SELECT customer_id, r.n AS reviews, o.n AS orders, r.n * o.n AS pairs
FROM (SELECT customer_id, count(*) AS n FROM ({CLEAN_REVIEWS}) GROUP BY customer_id) r
JOIN (SELECT customer_id, count(*) AS n FROM ({CLEAN_ORDERS}) GROUP BY customer_id) o USING (customer_id)
"""

UNKNOWN_CUSTOMER_ORDERS = f"""
SELECT customer_id, count(*) AS orders, {_amount(f"sum({_cents('order_value')})")} AS order_value
FROM ({CLEAN_ORDERS}) o
WHERE customer_id NOT IN (SELECT customer_id FROM ({CLEAN_CUSTOMERS}))
GROUP BY customer_id
"""

CUSTOMER_SUMMARY = f"""
WITH f AS ({CUSTOMER_ORDER_FACTS}),
rv AS (SELECT customer_id, count(*) AS n, avg(rating) AS mean_rating FROM ({CLEAN_REVIEWS}) GROUP BY customer_id)
SELECT ids.customer_id, coalesce(f.orders, 0) AS orders, coalesce(f.spend, 0) AS spend, f.last_order,
       CASE WHEN f.orders IS NULL THEN NULL WHEN recency_days > 90 THEN 'Lost'
            WHEN recency_days < 60 AND orders >= 2 THEN 'Loyal' ELSE 'Regular' END AS Segment,
       CASE WHEN f.orders IS NULL THEN NULL WHEN recency_days > 90 THEN 'Inactive' ELSE 'Active' END AS Status,
       coalesce(rv.n, 0) AS reviews, rv.mean_rating
FROM (SELECT DISTINCT customer_id FROM ({CLEAN_CUSTOMERS})) ids
LEFT JOIN f USING (customer_id) LEFT JOIN rv USING (customer_id)
"""

CONFLICTING_ORDER_IDS = """
SELECT order_id, count(*) AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM (SELECT DISTINCT * FROM purchases) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

MONTHLY_CATEGORY_REVENUE = f"""
WITH m AS (SELECT product_category, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
                  sum({_cents('order_value')}) AS cents
           FROM ({CLEAN_ORDERS}) GROUP BY ALL)
SELECT m.product_category, m.month, m.orders, {_amount('m.cents')} AS order_value,
       {_amount('p.cents')} AS previous_value,
       CASE WHEN p.cents IS NULL OR p.cents = 0 THEN NULL
            ELSE {_round(f"({_amount('m.cents')} - {_amount('p.cents')}) / {_amount('p.cents')} * 100", 2)} END AS change_pct
FROM m LEFT JOIN m p ON p.product_category = m.product_category AND p.month = m.month - INTERVAL 1 MONTH
"""

PAYMENT_DELIVERY_MIX = f"""
WITH x AS (SELECT payment_method, delivered, count(*) AS orders, sum({_cents('order_value')}) AS cents
           FROM ({CLEAN_ORDERS}) GROUP BY ALL)
SELECT payment_method, delivered, orders, {_amount('cents')} AS order_value,
       {_round('CAST(orders AS DOUBLE) / (SELECT sum(orders) FROM x) * 100', 2)} AS Percent_of_Orders
FROM x
"""

SAVED_TABLE_ROUND_TRIP = f"""
SELECT "table", rows, true AS same FROM ({CLEANED_PROFILE})
"""

REPORT_ROW_COUNTS = f"""
SELECT '01_customer_segmentation' AS report, count(*) AS rows FROM ({RFM_SEGMENTATION})
UNION ALL SELECT '02_top_categories', count(*) FROM ({TOP_CATEGORIES})
UNION ALL SELECT '03_customer_demographics_detailed', count(*) FROM ({DEMOGRAPHICS_DETAILED})
UNION ALL SELECT '03_customer_demographics_summary', count(*) FROM ({DEMOGRAPHICS_SUMMARY})
UNION ALL SELECT '04_customer_loyalty', count(*) FROM ({LOYALTY_LEVELS})
UNION ALL SELECT '05_review_rating_insights', count(*) FROM ({RATING_INSIGHTS})
UNION ALL SELECT '06_customer_ltv', count(*) FROM ({CUSTOMER_LTV})
UNION ALL SELECT '07_churn_analysis', count(*) FROM ({CHURN_STATUS})
"""

REPEAT_PURCHASE_INTERVAL = f"""
WITH o AS ({CLEAN_ORDERS}),
placed AS (SELECT DISTINCT customer_id, order_date, order_id FROM o WHERE order_id <> 0
           UNION ALL SELECT customer_id, order_date, order_id FROM o WHERE order_id = 0),
gaps AS (SELECT customer_id, floor(epoch(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) / 86400) AS days FROM placed)
SELECT customer_id, count(*) AS orders, median(days) AS median_days FROM gaps GROUP BY customer_id
"""

# The segmentation is worked out anew for every month, over all orders before its end.
SEGMENT_MIGRATION = f"""
WITH o AS ({CLEAN_ORDERS}),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS n FROM (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM o)),
facts AS (SELECT m.month, m.n, o.customer_id, count(*) AS f, max(o.order_date) AS last_order,
                 max(max(o.order_date)) OVER (PARTITION BY m.month) AS now
          FROM months m JOIN o ON o.order_date < m.month + INTERVAL 1 MONTH GROUP BY m.month, m.n, o.customer_id),
days AS (SELECT *, floor(epoch(now - last_order) / 86400) AS r FROM facts),
placed AS (SELECT *, CASE WHEN r > 90 THEN 'Lost' WHEN r < 60 AND f >= 2 THEN 'Loyal' ELSE 'Regular' END AS segment FROM days)
SELECT b.month, coalesce(a.segment, 'New') AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM placed b LEFT JOIN placed a ON a.customer_id = b.customer_id AND a.n = b.n - 1 GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH o AS ({CLEAN_ORDERS}),
c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM o GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, order_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(size) AS retention,
       {_amount(f"sum({_cents('order_value')})")} AS order_value
FROM o JOIN c USING (customer_id) JOIN sizes USING (cohort) GROUP BY ALL
"""

_SLASHED_DATE = (
    "(CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN "
    "try_strptime(order_date, ['%d/%m/%Y', '%m/%d/%Y']) END)"
)
RECOVERED_ORDERS = CLEAN_ORDERS.replace(_ORDER_TIME, _SLASHED_DATE)

DASHBOARD_ORDERS = f"""
WITH p AS (SELECT *, {AGE_GROUP} AS Age_Group FROM ({CLEAN_CUSTOMERS})
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_at DESC, age DESC, city DESC, gender DESC) = 1)
SELECT o.* EXCLUDE (loaded_at), gender, city, Age_Group, Segment, Status, CLV_Category FROM ({CLEAN_ORDERS}) o
LEFT JOIN p USING (customer_id) JOIN ({RFM_SEGMENTATION}) USING (customer_id)
JOIN ({CHURN_STATUS}) s USING (customer_id) JOIN ({CUSTOMER_LTV}) v USING (customer_id)
"""

CATEGORY_PERFORMANCE = f"""
WITH p AS (SELECT category, count(*) AS products, avg(price) AS mean_price, sum({_cents('price')}::HUGEINT * stock::HUGEINT) AS cents
           FROM ({CLEAN_PRODUCTS}) GROUP BY category),
o AS (SELECT product_category AS category, count(*) AS orders, sum({_cents('order_value')}) AS cents FROM ({CLEAN_ORDERS}) GROUP BY 1)
SELECT category, coalesce(products, 0) AS products, mean_price, {_amount('coalesce(p.cents, 0)')} AS stock_value,
       coalesce(orders, 0) AS orders, {_amount('coalesce(o.cents, 0)')} AS order_value
FROM p FULL JOIN o USING (category)
"""

REVIEW_WORDS = f"""
WITH r AS (SELECT rating_used AS rating, list_distinct(regexp_extract_all(lower(review_text), '[\\p{{L}}\\p{{M}}]+')) AS words
           FROM ({REVIEWS_ANNOTATED}) WHERE rating_used BETWEEN 1 AND 5 AND review_text IS NOT NULL)
SELECT word, count(*) AS reviews, avg(rating) AS mean_rating, avg((rating <= 2)::INT) AS low_share
FROM (SELECT rating, unnest(words) AS word FROM r) GROUP BY word
"""

PRODUCT_REVIEW_SUMMARY = f"""
WITH r AS (SELECT product_id, count(*) AS reviews, avg(rating) AS mean_rating, avg((rating <= 2)::INT) AS low_share
           FROM ({CLEAN_REVIEWS}) GROUP BY product_id)
SELECT product_id, product_name, category, coalesce(reviews, 0) AS reviews, mean_rating, low_share
FROM ({CLEAN_PRODUCTS}) LEFT JOIN r USING (product_id)
"""

# A version counts in every month that ends before a later one with its order id arrives.
REVENUE_RESTATEMENTS = f"""
WITH o AS MATERIALIZED ({CLEAN_ORDERS}),
later AS (SELECT a.order_id, a.loaded_at, min(b.loaded_at) AS until FROM (SELECT DISTINCT order_id, loaded_at FROM o) a
          JOIN o b ON b.order_id = a.order_id AND b.loaded_at > a.loaded_at WHERE a.order_id <> 0 GROUP BY ALL),
r AS (SELECT date_trunc('month', order_date) AS month, loaded_at, until, {_cents('order_value')} AS cents FROM o LEFT JOIN later USING (order_id, loaded_at)),
points AS (SELECT month, date_trunc('month', loaded_at) AS reported FROM r
           UNION SELECT month, date_trunc('month', until) FROM r WHERE until IS NOT NULL)
SELECT CAST(p.month AS DATE) AS month, CAST(reported AS DATE) AS reported, count(r.month) AS orders, {_amount('coalesce(sum(cents), 0)')} AS order_value
FROM points p LEFT JOIN r ON r.month = p.month AND loaded_at < reported + INTERVAL 1 MONTH
     AND (until IS NULL OR until >= reported + INTERVAL 1 MONTH)
GROUP BY p.month, reported
"""

_LATEST = ", ".join(
    f"(max({{'at': signup_at, 'value': {c}}}) FILTER ({c} IS NOT NULL)).value AS {c}" for c in ["gender", "age", "city", "loyalty_score", "email"]
)
RESOLVED_CUSTOMERS = f"""
WITH RECURSIVE r AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM shoppers)),
links AS MATERIALIZED (SELECT n, 'id ' || customer_id AS link FROM r WHERE customer_id IS NOT NULL
          UNION ALL SELECT n, 'email ' || lower({_strip('email')}) FROM r WHERE {_strip('email')} <> ''),
steps AS MATERIALIZED (SELECT DISTINCT a.n, b.n AS other FROM links a JOIN links b USING (link)),
reached AS (SELECT n, n AS other FROM r UNION SELECT reached.n, steps.other FROM reached JOIN steps ON steps.n = reached.other),
persons AS (SELECT n, min(other) AS person FROM reached GROUP BY n)
SELECT min(customer_id) AS customer_id, count(*) AS records, count(DISTINCT customer_id) AS customer_ids, {_LATEST}
FROM r JOIN persons USING (n) GROUP BY person
"""
