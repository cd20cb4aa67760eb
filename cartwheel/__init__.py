"""cartwheel: shopping-cart analytics on Spark.

Prices nested carts against product and user tables, lands them as JSON
batches, keeps the latest version of every cart through an audited upsert,
cleans and scores the stored carts and reports on conversion, lost revenue
and recovery opportunities. Everything is expressed with DataFrames, so
Catalyst plans the scans, joins and aggregations.
"""

__all__ = ["schemas"]
