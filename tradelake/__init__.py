"""tradelake: a Spark-native bronze/silver/gold flow for trading revenue and customer segmentation.

Customers, Bitcoin and commodity trades and hourly price quotes are landed raw in bronze,
conformed and validated with named data-quality rules in silver, priced against the quotes
of their clock hour, and summarised into a customer ranking in gold.  Every step is a plain
``DataFrame -> DataFrame`` function, so the same code runs in batch and in Structured Streaming.
"""

__version__ = "0.4.0"
