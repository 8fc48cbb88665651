"""Forecast which customers will stop ordering, with a model trained on past outcomes.

Customers are described by their orders up to a day. Whether they ordered in the 91 days
after it is known for days that lie far enough back, and a logistic regression learns from
several of those. It is then applied to the customers as they are today.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import to_cents
from basketlens.session import reliable_checkpoint

#: Days without an order after which a customer counts as lost.
HORIZON = 91
#: Days to learn from: the latest with a known outcome, and those so many horizons before it.
LESSONS = 3
FEATURES = ["frequency", "recency", "tenure", "pace", "spend", "recent"]


def customer_features(orders: DataFrame, day: Column) -> DataFrame:
    """One row per customer with an order up to ``day``, described by those orders only."""
    days = lambda time: (F.unix_timestamp(day) - F.unix_timestamp(time)) / 86400.0
    seen = orders.where(F.col("order_date") <= day)
    facts = seen.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        days(F.max("order_date")).alias("since_last"),
        days(F.min("order_date")).alias("since_first"),
        F.sum(F.abs(to_cents("order_value"))).alias("cents"),
        F.count(F.when(days(F.col("order_date")) < HORIZON, 1)).alias("lately"),
    )
    return facts.select(
        "customer_id",
        F.log1p("orders").alias("frequency"),
        F.log1p("since_last").alias("recency"),
        F.log1p("since_first").alias("tenure"),
        F.log1p(F.col("orders") * HORIZON / (F.col("since_first") + HORIZON)).alias("pace"),
        F.log1p(F.col("cents") / F.col("orders")).alias("spend"),
        F.log1p("lately").alias("recent"),
    )


def _lesson(orders: DataFrame, day: Column) -> DataFrame:
    """Features of customers as of ``day``, and whether they placed no order in the horizon after it."""
    after = orders.where((F.col("order_date") > day) & (F.col("order_date") <= day + F.make_dt_interval(F.lit(HORIZON))))
    came_back = after.select("customer_id").distinct().withColumn("back", F.lit(True))
    lost = F.when(F.col("back"), 0.0).otherwise(1.0)
    return customer_features(orders, day).join(came_back, "customer_id", "left").withColumn("lost", lost).drop("back")


def train(orders: DataFrame, day: Column) -> PipelineModel | None:
    """A model of who is lost within the horizon, from orders up to ``day``; None without any outcome."""
    known = orders.where(F.col("order_date") <= day)
    back = [day - F.make_dt_interval(F.lit(HORIZON * i)) for i in range(1, LESSONS + 1)]
    lessons = reliable_checkpoint(reduce(DataFrame.unionByName, [_lesson(known, lesson_day) for lesson_day in back]))
    if lessons.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="lost", regParam=0.001, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(lessons)


def churn_forecast(orders: DataFrame, model_path: str) -> DataFrame:
    """Per customer of cleaned orders: the probability that they place no order in the last 91 days.

    The forecast is made as of 91 days before the latest order, from orders up to then alone,
    so it can be held against what happened since. The trained model is saved to ``model_path``. Where
    the orders are too few to know any outcome, every probability is one half.
    """
    orders = reliable_checkpoint(orders.select("customer_id", "order_date", "order_value"))
    latest = orders.agg(F.max("order_date")).first()[0]
    day = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(HORIZON))
    customers = customer_features(orders, day)
    model = train(orders, day)
    if model is None:
        return customers.select("customer_id", F.lit(0.5).alias("churn_probability"))
    model.write().overwrite().save(model_path)
    # As saved, the model leaves out its training summary. That refers to the session, which
    # cannot be sent to tasks once any query in it has observed metrics.
    saved = PipelineModel.load(model_path)
    lost = vector_to_array("probability")[1]
    return saved.transform(customers).select("customer_id", lost.alias("churn_probability"))
