"""Classification of a measured value against a rule's bands and bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE = "decimal(12,4)"

BELOW = "BELOW_OPTIMAL"
ABOVE = "ABOVE_OPTIMAL"
OPTIMAL = "OPTIMAL"

# Values whose magnitude reaches this bound do not fit decimal(12,4).
VALUE_LIMIT = 10**8


def effective_band(optimal_min: Column, optimal_max: Column) -> tuple[Column, Column]:
    """Band used for classification: a missing minimum is 0, a missing maximum is minimum + 1."""
    lo = F.coalesce(optimal_min, F.lit(0).cast(MEASURE))
    hi = F.coalesce(optimal_max, (lo + F.lit(1)).try_cast(MEASURE))
    return lo.cast(MEASURE), hi.cast(MEASURE)


def optimality_status(value: Column, lo: Column, hi: Column) -> Column:
    """BELOW_OPTIMAL below ``lo``, ABOVE_OPTIMAL above ``hi``, else OPTIMAL; both edges are optimal.

    A NULL value gets a NULL status.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value < lo, F.lit(BELOW))
        .when(value > hi, F.lit(ABOVE))
        .otherwise(F.lit(OPTIMAL))
    )


def red_flag(value: Column, low: Column, high: Column) -> Column:
    """True when the value is strictly outside a safety bound; NULL bounds never fire, never NULL."""
    return F.coalesce(value < low, F.lit(False)) | F.coalesce(value > high, F.lit(False))


def optimality_gap(value: Column, optimal_min: Column, optimal_max: Column) -> Column:
    """Unsigned distance to the raw band; a NULL edge never applies and a NULL value gives 0."""
    return (
        F.when(value < optimal_min, optimal_min - value)
        .when(value > optimal_max, value - optimal_max)
        .otherwise(F.lit(0))
        .try_cast(MEASURE)
    )


def lab_status(value: Column, lab_min: Column, lab_max: Column) -> Column:
    """LOW / NORMAL / HIGH against the lab reference range; strict, a NULL side is open."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value < lab_min, F.lit("LOW"))
        .when(value > lab_max, F.lit("HIGH"))
        .otherwise(F.lit("NORMAL"))
    )


def flag01(condition: Column) -> Column:
    """Additive 0/1 smallint flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("smallint")


def is_true(column: Column) -> Column:
    """NULL-safe truth test: NULL counts as false."""
    return F.coalesce(column, F.lit(False))
