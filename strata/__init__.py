"""strata: a Spark-native retail warehouse.

Raw CRM and ERP extracts are parsed into typed raw tables, cleansed into a
second layer (deduplication, code decoding, key repair, validity intervals,
date and amount repair), shaped into a star schema (customer and product
dimensions, a sales fact) and checked by data-quality queries at every layer.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst can prune, push down and plan it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
