"""lexiflow: term-weight analytics on Spark.

Turns large text corpora and delimited message logs into ranked term weights,
the data behind word clouds and keyword reports. Every job is a Spark plan:
segmentation is a JVM regular expression, stop words and lexicons are
size-checked side inputs, counts are partial-then-final aggregates and
rankings are top-k or per-group window limits.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
