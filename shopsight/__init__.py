"""Clickstream and ad-click analytics for an online shop, built on Spark DataFrames.

Batch jobs rank product categories, products and sessions, and measure page-to-page
conversion over the warehouse action table. Streaming jobs keep running ad-click totals,
block users who click one ad too often in a day, and publish results to tables, JDBC
databases or a key-value store.
"""

__version__ = "0.1.0"
