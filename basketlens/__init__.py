"""basketlens: retail customer analytics on Spark.

Load the shop's customer, product, order and review sheets (as Parquet tables or as
exported workbooks), clean them, and report on customer segments, category revenue,
spend by demographic group, loyalty tiers, ratings, lifetime value and churn. Every
step is a DataFrame transformation, so the same code runs on a laptop and a cluster.
"""

__version__ = "0.1.0"
