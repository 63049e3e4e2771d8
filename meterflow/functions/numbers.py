"""Column expressions for cleaning, comparing, parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare sums and means at six decimal places so summation order does not affect results.
DECIMALS = 6
TOLERANCE = 1e-6

_RELIABLE_DECIMALS = 12

# Matches an entire field as a decimal number with an optional exponent.
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is not NaN or infinite, using a range for Parquet predicate pushdown."""
    return (as_column(value) > float("-inf")) & (as_column(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def round_for_comparison(value: Column | str) -> Column:
    """Round a sum or mean to remove floating-point noise."""
    return F.round(value, DECIMALS)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator exceeds ``TOLERANCE``."""
    return F.when(
        as_column(denominator) > TOLERANCE, F.try_divide(numerator, denominator)
    )


def pooled_mean(mean: str, count: str) -> Column:
    """Aggregate partial means into an overall mean, weighted by their counts."""
    return F.try_divide(F.sum(F.col(mean) * F.col(count)), F.sum(count))


def parse_number(text: Column) -> Column:
    """Strictly parse a decimal string as a double, returning null if malformed or non-finite."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def format_decimal(number: Column, decimals: int) -> Column:
    """Format a number or numeric string to fixed decimal places, rounding half away from zero.

    Strings are cast directly to decimal to avoid floating-point error. Magnitudes outside the
    decimal range fall back to double formatting.
    """
    value = number.try_cast("double")
    return F.when(
        F.abs(value).between(1e-30, 1e30),
        number.cast(f"decimal(38, {decimals})").cast("string"),
    ).when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", F.round(value, decimals))
    )


def format_kwh(number: Column | str) -> Column:
    """Format a consumption value for the dashboard, e.g. "3.25 kWh"."""
    return F.concat(format_decimal(as_column(number), 2), F.lit(" kWh"))


def format_mean_kwh(mean: Column | str) -> Column:
    """Format a mean for the dashboard, pre-rounding so floating-point noise cannot affect ties."""
    return format_kwh(F.round(mean, _RELIABLE_DECIMALS))
