"""Parsing, aggregation and formatting of money. Amounts stay exact decimals; only ratios and means are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
# Validates input before casting: Spark's cast accepts non-ASCII digits and stalls on exponents in the millions.
_NUMBER = rf"\A\s*+[+-]?+{_MANTISSA}(?:[eE][+-]?+0*\d{{1,4}})?\s*+\z"
# Values that round to zero but that the guarded cast rejects: zero with any exponent, and numbers that underflow.
_ZERO_OR_UNDERFLOW = rf"\A\s*+[+-]?+(?:(?:0++\.?+0*+|\.0++)[eE]\+?|{_MANTISSA}[eE]-0*+(?=\d{{5}}))\d++\s*+\z"


def plain_amount(text: Column | str) -> Column:
    """Parse text such as ``-1234.5`` or ``2.5e3``, rounded to cents. Returns null on invalid input or overflow."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.when(text.rlike(_NUMBER), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW), F.lit(0).cast(AMOUNT_TYPE)),
    )


def brazilian_amount(text: Column | str) -> Column:
    """Parse text such as ``1.234,56``. A dot is always a thousands separator, so ``12.5`` parses as 125."""
    return plain_amount(
        F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    )


def total(amount: Column | str = "amount") -> Column:
    """Aggregate the non-null amounts to an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def safe_mean(total_amount: Column, count: Column) -> Column:
    """Divide an exact total by a count without rounding. Returns null if the count is 0."""
    return F.try_divide(total_amount.cast("double"), count)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts in whole cents, so equal ratios yield equal doubles. Returns null if ``denominator`` is 0."""
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def growth_percent(first: Column, last: Column) -> Column:
    """Compute the percentage change from ``first`` to ``last``. Returns null unless ``first`` is positive."""
    return F.when(first > 0, safe_ratio(last - first, first) * 100)


def format_currency(amount: Column | str, prefix: str = "R$ ") -> Column:
    """Format an amount as ``R$ -1.234,50`` regardless of locale, with a third decimal place only if it is nonzero."""
    us_formatted = F.call_function(
        "format_number", F.round(amount, 3), F.lit("#,##0.00#")
    )
    return F.concat(F.lit(prefix), F.translate(us_formatted, ",.", ".,"))
