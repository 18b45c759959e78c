"""lakeledger: a Spark-native ELT engine for retail-banking customer exports.

Raw JSON customer records land in a bronze table, are flattened into four
all-text staging tables, cleaned into a typed star schema (silver) with
amounts in US dollars, and summarised into marts (gold) and reports.
Every step is a DataFrame transformation built from Spark's own
expressions, so Catalyst plans it and it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
