"""One record per person, from customer rows that share a customer number or an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import strip_space
from basketlens.operators.components import connected_components
from basketlens.operators.dedup import distinct_rows
from basketlens.session import reliable_checkpoint

#: What is known of a person; each comes from their latest record that has it.
DETAILS = ["gender", "age", "city", "loyalty_score", "email"]


def linked_records(customers: DataFrame) -> DataFrame:
    """The distinct raw customer rows with ``person``, equal for all records linked by number or email.

    Emails are compared in lower case without white space at the ends; null and empty ones
    link nothing. ``person`` is null for a record with neither, which stands alone. Only the
    pairs of a number and an email take part in the search for groups, not the records.
    """
    email = F.lower(strip_space("email"))
    rows = reliable_checkpoint(
        distinct_rows(customers)
        .withColumn("by_id", F.concat(F.lit("id "), F.col("customer_id").cast("string")))
        .withColumn("by_email", F.when(email != "", F.concat(F.lit("email "), email)))
    )
    pairs = rows.where("by_id IS NOT NULL AND by_email IS NOT NULL").select(F.col("by_id").alias("a"), F.col("by_email").alias("b"))
    groups = connected_components(pairs).withColumnRenamed("node", "link")
    linked = rows.withColumn("link", F.coalesce("by_id", "by_email")).join(groups, "link", "left")
    return linked.withColumn("person", F.coalesce("root", "link")).select(*customers.columns, "person")


def resolve_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The people behind the raw customer rows, and which customer number belongs to whom.

    People have the smallest of their numbers as ``customer_id`` (null without any), how many
    ``records`` and different ``customer_ids`` they have, and their details. Among details
    of the same time the largest value counts. The second table has one row per number:
    ``customer_id`` and ``person_id``, the ``customer_id`` of its person.
    """
    records = reliable_checkpoint(linked_records(customers))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("signup_at", c)))[c].alias(c) for c in DETAILS]
    # Numbers are counted in two steps, so that a person with very many records is spread out.
    numbers = records.where("customer_id IS NOT NULL").select("person", "customer_id").distinct()
    counted = numbers.groupBy("person").agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("customer_ids"))
    people = records.where("person IS NOT NULL").groupBy("person").agg(F.count("*").alias("records"), *latest)
    people = people.join(counted, "person", "left").withColumn("customer_ids", F.coalesce("customer_ids", F.lit(0)))
    alone = records.where("person IS NULL").withColumns({"records": F.lit(1).cast("long"), "customer_ids": F.lit(0).cast("long")})
    columns = ["customer_id", "records", "customer_ids", *DETAILS]
    owners = numbers.join(counted.select("person", F.col("customer_id").alias("person_id")), "person").drop("person")
    return people.select(*columns).unionByName(alone.select(*columns)), owners
