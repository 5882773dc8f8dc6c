"""tillroll: retail sales analytics on Spark.

Sale events are decoded, validated and folded into customer, product and
order-line tables; each day is exported and loaded into a star schema with
stable surrogate keys; dashboards and historical reports read those tables.
"""

__version__ = "0.1.0"
