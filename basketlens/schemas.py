"""Table names, raw and cleaned schemas, and the columns each rule set needs."""

from __future__ import annotations

from pyspark.sql import types as T

# Logical table names of a dataset, in the order jobs handle them.
TABLES = ["customers", "products", "orders", "reviews"]

# Columns each cleaning rule set reads; a table without one of them cannot be cleaned.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "gender", "age", "city", "loyalty_score"],
    "products": ["product_id", "product_name", "category", "price", "stock"],
    "orders": [
        "order_id",
        "customer_id",
        "order_date",
        "product_category",
        "order_value",
        "payment_method",
        "delivered",
    ],
    "reviews": ["review_id", "customer_id", "product_id", "rating", "review_text"],
}

# Types of the raw sheet columns as the back office exports them. Workbook sheets are
# decoded to these types; extra columns are kept as text.
RAW_TYPES = {
    "customers": {
        "customer_id": T.LongType(),
        "gender": T.StringType(),
        "age": T.DoubleType(),
        "city": T.StringType(),
        "loyalty_score": T.DoubleType(),
        "email": T.StringType(),
        "signup_at": T.TimestampNTZType(),
    },
    "products": {
        "product_id": T.LongType(),
        "product_name": T.StringType(),
        "category": T.StringType(),
        "price": T.DoubleType(),
        "stock": T.DoubleType(),
    },
    "orders": {
        "order_id": T.LongType(),
        "customer_id": T.LongType(),
        "order_date": T.StringType(),
        "product_category": T.StringType(),
        "order_value": T.DoubleType(),
        "payment_method": T.StringType(),
        "delivered": T.StringType(),
        "loaded_at": T.TimestampNTZType(),
    },
    "reviews": {
        "review_id": T.LongType(),
        "customer_id": T.LongType(),
        "product_id": T.LongType(),
        "rating": T.DoubleType(),
        "review_text": T.StringType(),
        "created_at": T.TimestampNTZType(),
    },
}
