"""shopstream: a PySpark clickstream pipeline for an online shop.

Landed JSON Lines become a raw *bronze* log, a deduplicated and enriched
*silver* event table, and *gold* reports on revenue, products, categories,
users and the purchase funnel. Every step is a DataFrame transformation, so
Catalyst plans the scans, shuffles and aggregations and the same code runs on a
laptop or a large cluster.
"""

__version__ = "0.1.0"
