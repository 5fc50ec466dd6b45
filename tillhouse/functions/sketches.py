"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: 16 KB per sketch and a standard error of 0.8%.
PRECISION_BITS = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values of any type into a HyperLogLog sketch, including nulls and empty strings."""
    return F.hll_sketch_agg(F.xxhash64(values), PRECISION_BITS)
