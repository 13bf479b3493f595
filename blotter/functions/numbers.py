"""Numeric parsing, ratio and binning helpers shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim, try_divide, when
from pyspark.sql.types import DataType, DoubleType, FractionalType, IntegralType

# (label, lower bound, upper bound). Bounds are inclusive, and None means unbounded.
Band = tuple[str, float | None, float | None]

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, or return null. Unlike a cast, reject 'NaN', '1d' and ' 7'."""
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(INTEGER_PATTERN), text)
    elif isinstance(data_type, FractionalType):
        text = when(text.rlike(DECIMAL_PATTERN), text)
    return text.try_cast(data_type)


def clean_currency(text: Column) -> Column:
    """Parse an amount such as '$52,300.50'. Return null for values like '---' or '$200,000+'."""
    return parse_strict(trim(translate(text, "$,", "")), DoubleType())


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part, total) * 100


def per_capita(value: Column, units: Column, population: Column) -> Column:
    """Convert a per-unit value to a per-capita value. Return 0 if no population is recorded."""
    return when(population > 0, value * units / population).otherwise(0.0)


def assign_band(
    value: Column, bands: Sequence[Band], default: str = "Unknown"
) -> Column:
    """Return the label of the first band containing the value, or `default` if none matches."""

    def label_if_in_range(
        label: str, lower: float | None, upper: float | None
    ) -> Column:
        in_range = value.isNotNull()
        if lower is not None:
            in_range &= value >= lower
        if upper is not None:
            in_range &= value <= upper
        return when(in_range, label)

    return coalesce(*(label_if_in_range(*band) for band in bands), lit(default))
