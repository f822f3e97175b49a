"""Exact monetary arithmetic and safe division.

Amounts are summed as integer cents. Floating-point sums depend on task completion order, which
would make ranks, ties and cutoffs non-deterministic.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute values below this tolerance are treated as floating-point noise around zero.
EPSILON = 1e-9


def cents(amount_col: str) -> Column:
    return F.rint(F.col(amount_col) * 100).cast("long")


def from_cents(cents_col: str) -> Column:
    return F.col(cents_col) / 100


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def sum_cents(amount_col: str) -> Column:
    """Return the exact sum of a monetary column in cents, treating nulls as 0."""
    return sum_or_zero(cents(amount_col))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is within ``EPSILON`` of zero."""
    return F.when(F.abs(denominator) >= EPSILON, numerator / denominator)


def excess_over_share(part: Column, total: Column, share: float) -> Column:
    """Return a value with the exact sign of ``part - share * total``, for integer columns."""
    ratio = Fraction(str(share))
    return (
        part.cast("decimal(19,0)") * ratio.denominator
        - total.cast("decimal(19,0)") * ratio.numerator
    )


def fraction_sort_key(numerator_col: str, denominator_col: str) -> Column:
    """Return a sort key that compares integer fractions exactly, preserving ties.

    Doubles lack the precision to distinguish close fractions of large integers. Long division to
    36 decimal places is sufficient for all positive denominators below 10**18.
    """
    denominator = F.col(denominator_col).cast("decimal(19,0)")
    remainder = F.col(numerator_col).cast("decimal(19,0)")
    digit_groups = []
    for name in ("units", "high", "low"):
        digit_groups.append(F.call_function("div", remainder, denominator).alias(name))
        remainder = (remainder % denominator).cast("decimal(18,0)") * F.lit(
            10**18
        ).cast("decimal(19,0)")
    return F.struct(*digit_groups)
