"""cartwheel: e-commerce analytics on Apache Spark.

Raw CSV drops are loaded incrementally into bronze tables, cleaned and
quality-checked into silver tables, and summarised into gold metric tables
(active users, product and category sales, retention, funnels, KPIs).
Everything is expressed with the DataFrame and Structured Streaming APIs so
that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["ENTITIES"]

# The seven source entities, in the order reports list them.
ENTITIES = ("events", "orders", "users", "products", "payments", "inventory", "reviews")
