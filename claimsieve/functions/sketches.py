"""Approximate aggregations with bounded memory usage."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# 2 ** 14 registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def approx_distinct_count(value: str) -> Column:
    """Estimate the number of distinct non-null values with a HyperLogLog sketch."""
    # Hash the values first, because the sketch does not support doubles and ignores empty strings.
    digest = f"IF({value} IS NULL, NULL, xxhash64({value}))"
    return expr(f"hll_sketch_estimate(hll_sketch_agg({digest}, {SKETCH_BITS}))")
