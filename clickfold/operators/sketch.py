"""Approximate distinct counts per key with mergeable sketches.

A sketch has a fixed upper size however many distinct items its key has, and
is exact while it holds fewer items than it has room for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Room of a sketch as log2 of its entries; beyond it the relative standard error is 1 / sqrt(2^14), 0.8%.
DEFAULT_LG_K = 14


def approx_distinct(events: DataFrame, key: str, item: str, name: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``item`` values per ``key``; the empty string is a value."""
    # A sketch skips empty text, so every item gets a prefix.
    sketches = events.groupBy(key).agg(F.theta_sketch_agg(F.concat(F.lit("="), F.col(item)), lg_k).alias("sketch"))
    return sketches.select(key, F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("double").alias(name))
