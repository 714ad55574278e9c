"""Rule catalogue lookups: active rules, safety bounds and rule attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labstar.functions.classify import effective_band, is_true
from labstar.operators.rows import broadcast_if_small, distinct_rows


def active_rules(thresholds: DataFrame) -> DataFrame:
    """Rules with is_active true; a NULL flag counts as inactive."""
    return thresholds.filter(is_true(F.col("is_active")))


def red_flag_bounds(red_flags: DataFrame) -> DataFrame:
    """Per exact name, the bounds that fire when *any* same-named row fires.

    value < low for some row  <=>  value < max(low); likewise for min(high).
    NULL bounds are ignored by the aggregates and never fire. The rows'
    is_active flag is not consulted.
    """
    return red_flags.groupBy(F.col("biomarker_name").alias("name")).agg(
        F.max("red_flag_low").alias("red_flag_low"), F.min("red_flag_high").alias("red_flag_high")
    )


def rule_lookup(thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """One row per active rule and same-named red-flag row, with the effective band."""
    rules = active_rules(thresholds)
    lo, hi = effective_band(F.col("optimal_min"), F.col("optimal_max"))
    flags = red_flags.select(
        F.col("biomarker_name").alias("name"),
        F.col("id").alias("red_flag_id"),
        "red_flag_low",
        "red_flag_high",
    )
    return rules.join(flags, "name", "left").select(
        "name",
        "unit",
        "category",
        "optimal_min",
        "optimal_max",
        lo.alias("effective_min"),
        hi.alias("effective_max"),
        "red_flag_id",
        "red_flag_low",
        "red_flag_high",
    )


def classification_rules(thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """One row per active rule name, with effective band, raw band, unit and combined bounds.

    This is what ingest and re-classification join against; it has at most one
    row per catalogue name, so it is safe (and checked) to broadcast.
    """
    rules = active_rules(thresholds)
    one = rules.groupBy("name").agg(
        F.min(F.struct("id", "unit", "category", "optimal_min", "optimal_max", "lab_ref_min", "lab_ref_max")).alias("r")
    )
    lo, hi = effective_band(F.col("r.optimal_min"), F.col("r.optimal_max"))
    lookup = one.join(red_flag_bounds(red_flags), "name", "left").select(
        "name",
        F.col("r.id").alias("rule_id"),
        F.col("r.unit").alias("rule_unit"),
        F.col("r.category").alias("category"),
        F.col("r.optimal_min").alias("optimal_min"),
        F.col("r.optimal_max").alias("optimal_max"),
        F.col("r.lab_ref_min").alias("lab_ref_min"),
        F.col("r.lab_ref_max").alias("lab_ref_max"),
        lo.alias("effective_min"),
        hi.alias("effective_max"),
        "red_flag_low",
        "red_flag_high",
    )
    # At most one row per catalogue rule: the raw rule table bounds its size.
    return broadcast_if_small(lookup, bound_by=thresholds)


def explode_measurements(submissions: DataFrame) -> DataFrame:
    """One row per submitted measurement; NULL or empty lists give no rows."""
    return submissions.select(
        "report_id", "received_at", F.posexplode("measurements").alias("position", "m")
    ).select(
        "report_id",
        "received_at",
        "position",
        F.col("m.id").alias("measurement_id"),
        F.col("m.biomarker_name").alias("biomarker_name"),
        F.col("m.value").alias("value"),
    )


def attach_rules(submissions: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Pair each distinct submitted measurement with its active rule and raw red-flag rows.

    Unmatched measurements are kept with matched = false, so nothing submitted
    disappears; several same-named red-flag rows give several rows.
    """
    measured = explode_measurements(distinct_rows(submissions))
    rules = broadcast_if_small(
        active_rules(thresholds).select(
            F.col("name").alias("biomarker_name"), F.lit(True).alias("matched"), "unit", "optimal_min", "optimal_max"
        )
    )
    flags = broadcast_if_small(red_flags.select("biomarker_name", "red_flag_low", "red_flag_high"))
    return (
        measured.join(rules, "biomarker_name", "left")
        .join(flags, "biomarker_name", "left")
        .select(
            "report_id",
            "measurement_id",
            "biomarker_name",
            "value",
            is_true(F.col("matched")).alias("matched"),
            "unit",
            "optimal_min",
            "optimal_max",
            "red_flag_low",
            "red_flag_high",
        )
    )
