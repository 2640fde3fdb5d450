"""Sample standard deviation that knows a constant column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_spread(value: Column) -> Column:
    """Sample standard deviation; null for fewer than two values or equal ones.

    Merged partial results can leave a tiny deviation where all values are equal,
    so that case is told by the extremes.
    """
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value))
