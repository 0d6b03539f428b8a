"""Column expressions for billing months, monetary amounts, and time series stored as arrays."""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError

# Billing months. Tables store them as yyyyMM strings or numbers; jobs use the first day of the month.

# Six ASCII digits from 190001 to 219912. The range also bounds a series to 3,600 values.
MONTH_PATTERN = "(19|20|21)[0-9]{2}(0[1-9]|1[0-2])"
FIRST_YEAR, LAST_YEAR = 1900, 2199


def first_day(month: str, offset: int = 0) -> date:
    """Add ``offset`` months to a ``yyyyMM`` month and return the first day of the resulting month."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise SettingsError(f"Expected a month as yyyyMM, not {month!r}")
    year, month_of_year = divmod(int(month[:4]) * 12 + int(month[4:]) - 1 + offset, 12)
    return date(year, month_of_year + 1, 1)


def month_text(month: str, offset: int = 0) -> str:
    """Add ``offset`` months to a ``yyyyMM`` month and return the result as ``yyyyMM``."""
    return f"{first_day(month, offset):%Y%m}"


def is_valid_month(month: Column) -> Column:
    """Check whether a month matches ``yyyyMM``. Return null for a null month, which is neither valid nor malformed."""
    return month.cast("string").rlike(rf"\A{MONTH_PATTERN}\z")


def to_month_number(date_col: Column) -> Column:
    """Convert a date to the number of months since January 1900."""
    return (F.year(date_col) - FIRST_YEAR) * 12 + F.month(date_col) - 1


def from_month_number(month_number: Column) -> Column:
    """Convert a :func:`to_month_number` value to the first day of that month."""
    return F.add_months(F.lit(f"{FIRST_YEAR}-01-01").cast("date"), month_number)


def month_start(month: Column) -> Column:
    """Convert a validated ``yyyyMM`` month to its first day.

    This never raises, so it is safe even if the optimizer evaluates it before the validity filter.
    """
    month_str = month.cast("string")
    year = month_str.substr(1, 4).try_cast("int")
    month_of_year = month_str.substr(5, 2).try_cast("int")
    return from_month_number((year - FIRST_YEAR) * 12 + month_of_year - 1)


def format_month(date_col: Column) -> Column:
    """Format a date as ``yyyyMM``. Arithmetic is several times faster than ``date_format`` and timezone-independent."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("string")


def months_apart(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; negative if ``end`` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


# Monetary amounts


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinite amounts with null."""
    return F.when(F.abs(amount) < float("inf"), amount)


def exact_sum(amount: Column) -> Column:
    """Aggregate decimal amounts into an exact sum, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount).cast("decimal(38,6)"), F.lit(0))


def round_cents(amount: Column) -> Column:
    """Round to whole cents using half-even (banker's) rounding.

    Models fitted to whole cents often produce half-cent ties, which floating-point error would break. Rounding to
    six decimals first makes the result deterministic. Adding zero normalizes -0 to 0.
    """
    return F.rint(F.round(amount, 6) * 100) / 100 + 0.0


def parse_cost(raw_cost: Column) -> Column:
    """Parse a cost string as a decimal, rounding half away from zero. Return null on invalid input or overflow.

    Valid input has an optional sign, digits with at most one decimal point, and an optional exponent. Exponents that
    guarantee overflow or underflow bypass the cast, which would otherwise have to compute that power of ten.
    """
    trimmed = F.trim(raw_cost)
    amount = trimmed.try_cast("decimal(18,6)")
    exponent = F.substring_index(F.lower(trimmed), "e", -1).try_cast("double")
    max_exponent = F.length(trimmed) + 18
    return (
        F.when(
            ~trimmed.rlike(
                r"\A[+-]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][+-]?[0-9]++)?\z"
            ),
            None,
        )
        .when(~F.lower(trimmed).contains("e"), amount)
        .when(trimmed.rlike("^[+-]?[0.]+[eE]") | (exponent < -max_exponent), 0)
        .when(exponent <= max_exponent, amount)
    )


# Arrays


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates expressions inside a lambda for every element, and inlines a column that is used only
    there. An expensive operand therefore has to be bound outside the lambda.
    """
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of doubles."""
    return let(values, lambda arr: array_sum(arr) / F.size(arr))
