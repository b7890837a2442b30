"""Approximate distinct counts using fixed-size HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^15 HyperLogLog registers: at most 32 KB per sketch and a standard error of about 0.6%.
_REGISTER_BITS = 15


def distinct_sketch(text: Column) -> Column:
    """Aggregate function: build a mergeable sketch of the distinct non-null strings."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), _REGISTER_BITS)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Aggregate function: merge the sketches and estimate the number of distinct values."""
    return hll_sketch_estimate(hll_union_agg(sketches))
