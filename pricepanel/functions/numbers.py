"""Numeric column helpers for missing values and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are treated as floating-point noise.
ZERO_TOLERANCE = 1e-9
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return a predicate that excludes null, NaN and infinities, written as a range to allow Parquet pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null; Spark would otherwise sort NaN above every number."""
    return F.when(is_finite(value), as_column(value))


def parse_decimal(text: Column) -> Column:
    """Parse a string to a finite double, or null. A plain cast would also accept spaces, "1d" and hexadecimal."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round the scaled double half to even, as NumPy does. Spark's ``round`` rounds half up."""
    scale = float(10**digits)
    return F.rint(as_column(value) * scale) / scale


def to_cents(price: Column | str) -> Column:
    """Convert a price to whole cents. Sums and comparisons of the resulting doubles are exact."""
    return F.rint(as_column(price) * 100.0)


def zero_if_negligible(value: Column | str) -> Column:
    value = as_column(value)
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def sample_stddev(value: Column | str) -> Column:
    """Return a sample standard deviation aggregate: null for a single value, exactly 0 for identical values."""
    return F.when((F.count(value) > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(
        F.stddev_samp(value)
    )
