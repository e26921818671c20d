"""deskstar: a Spark-native analytics library for a shop's support desk and product catalogue.

It lands ticket exports, product snapshots, API feeds and product messages, cleans and types them,
builds two star schemas (product/ticket and service desk), computes dashboard KPIs and window
aggregates, masks personal data and checks the results with data-quality rules, all through
DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session"]
