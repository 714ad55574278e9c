"""Exact ratio rounding in integer arithmetic.

Scores are 100 x part / whole. Decimal division in Spark rounds its quotient
to a fixed scale first, and a second rounding of that quotient can land on the
wrong side of a tie when the whole is large (a continuous sensor export has
tens of thousands of results). Working on the integer remainder avoids double
rounding for any count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quotient(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    # A non-positive denominator becomes NULL, so nothing below can divide by zero.
    denominator = F.when(denominator > 0, denominator)
    remainder = F.pmod(numerator, denominator)
    quotient = ((numerator - remainder) / denominator).cast("long")
    return quotient, remainder


def percent_half_even(part: Column, whole: Column, places: int, precision: int) -> Column:
    """round_half_even(100 x part / whole, places) as decimal(precision, places); NULL when whole is 0."""
    scale = 10**places
    n = part.cast("long") * F.lit(100 * scale)
    d = whole.cast("long")
    q, r = _quotient(n, d)
    bump = F.when(r * 2 > d, 1).when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    units = q + bump
    return F.when(d > 0, (units.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})"))


def percent_half_up(part: Column, whole: Column, places: int, precision: int) -> Column:
    """round_half_up(100 x part / whole, places) as decimal(precision, places); NULL when whole is 0."""
    scale = 10**places
    n = part.cast("long") * F.lit(200 * scale) + whole.cast("long")
    d = whole.cast("long") * 2
    q, _ = _quotient(n, d)
    return F.when(d > 0, (q.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})"))


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def round4(value: Column) -> Column:
    """Round a double half-up to 4 places and store it as decimal(12,4)."""
    return F.round(value, 4).try_cast("decimal(12,4)")
