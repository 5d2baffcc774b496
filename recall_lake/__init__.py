"""recall_lake: a Spark-native lake for product-recall feeds.

Raw JSON batches ("bronze") are reduced to one typed, hazard-labelled row per
recall ("silver"), from which dashboard summaries ("gold"), data-quality checks
and audits are derived.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
