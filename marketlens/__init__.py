"""Marketplace analytics on Spark.

Turns the raw feeds of a vehicle marketplace (users, dealers, listings, searches,
contacts, sales and charges) into a typed layer, monthly reporting marts, KPI growth
tables, filterable reports, data-quality rules and published exports. Every operator
is a DataFrame -> DataFrame function built from Spark's own expressions, so the same
code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
