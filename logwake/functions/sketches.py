"""Bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def hll_sketch(column: str) -> Column:
    """Aggregate a column's distinct values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip the empty string, which is a valid user id.
    """
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_PRECISION)
