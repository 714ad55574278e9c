"""Per-patient follow-up reports.

"Latest" and "first" rows are picked with ``max``/``min`` over ordered structs
instead of ranking windows: the aggregates combine map-side, so a patient
with a huge share of reports or results (a continuous sensor export) is
never sorted inside a single task. Where a ranking is needed, it is limited
before the shuffle or numbered in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labstar.functions.classify import ABOVE, BELOW, is_true
from labstar.operators.keys import positions
from labstar.operators.rows import broadcast_if_small, once_per_id
from labstar.plans.results import fitting_recommendations


def patient_latest_report(patients: DataFrame, reports: DataFrame) -> DataFrame:
    """Each patient's latest dated report (by date, then created_at, then id) and report count."""
    dated = reports.filter(F.col("report_date").isNotNull() & F.col("patient_id").isNotNull())
    latest = dated.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max(F.struct("report_date", "created_at", "id", "lab_name", "optimality_score", "has_red_flags")).alias("r"),
    )
    return latest.join(patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi").select(
        "patient_id",
        "reports",
        F.col("r.id").alias("report_id"),
        F.col("r.report_date").alias("report_date"),
        F.col("r.lab_name").alias("lab_name"),
        F.col("r.optimality_score").alias("optimality_score"),
        F.col("r.has_red_flags").alias("has_red_flags"),
    )


def patient_score_trend(patients: DataFrame, reports: DataFrame) -> DataFrame:
    """Score change between a patient's first and latest scored report (two or more needed)."""
    scored = reports.filter(
        F.col("patient_id").isNotNull() & F.col("report_date").isNotNull() & F.col("optimality_score").isNotNull()
    ).join(patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    order = F.struct("report_date", "created_at", "id", "optimality_score")
    trend = scored.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("scored_reports"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    return trend.filter(F.col("scored_reports") >= 2).select(
        "patient_id",
        "scored_reports",
        F.col("first.optimality_score").alias("first_score"),
        F.col("last.optimality_score").alias("last_score"),
        (F.col("last.optimality_score") - F.col("first.optimality_score")).cast("decimal(6,2)").alias("change"),
        F.datediff(F.col("last.report_date"), F.col("first.report_date")).alias("days"),
    )


def _results_with_patient(results: DataFrame, reports: DataFrame, patients: DataFrame) -> DataFrame:
    owners = reports.select(F.col("id").alias("report_id"), "patient_id", "report_date").join(
        patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi"
    )
    return once_per_id(results).join(owners, "report_id")


def patient_biomarker_history(results: DataFrame, reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Latest and previous value per (patient, biomarker), ordered by report date, created_at, id.

    Only the two newest rows of a pair are wanted, and Spark applies that limit
    before the shuffle, so a pair holding a third of all results reaches its task
    as a few rows. The measurements are counted in an aggregate of their own.
    """
    rows = (
        _results_with_patient(
            results.filter(F.col("value").isNotNull()).select("id", "report_id", "biomarker_name", "value", "created_at"), reports, patients
        )
        .filter(F.col("report_date").isNotNull())
        .select("patient_id", "biomarker_name", "value", "report_date", "created_at", "id")
    )
    keys = ["patient_id", "biomarker_name"]
    newest = Window.partitionBy(*keys).orderBy(F.desc("report_date"), F.desc("created_at"), F.desc("id"))
    two = rows.withColumn("place", F.row_number().over(newest)).where("place <= 2")
    last, previous = F.col("place") == 1, F.col("place") == 2
    pairs = two.groupBy(*keys).agg(
        F.max(F.when(last, F.col("report_date"))).alias("latest_date"),
        F.max(F.when(last, F.col("value"))).alias("latest_value"),
        F.max(F.when(previous, F.col("value"))).alias("previous_value"),
    )
    counts = rows.groupBy(*keys).agg(F.count("*").alias("measurements"))
    return counts.join(pairs, keys).select(
        *keys,
        "measurements",
        "latest_date",
        "latest_value",
        "previous_value",
        (F.col("latest_value") - F.col("previous_value")).cast("decimal(13,4)").alias("change"),
    )


def latest_findings(
    patients: DataFrame, reports: DataFrame, results: DataFrame, thresholds: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Non-optimal or red-flagged results of each patient's latest report, with priority and actions."""
    latest = patient_latest_report(patients, reports).select("patient_id", "report_id")
    status, refer = F.col("optimality_status"), is_true(F.col("is_red_flag"))
    found = once_per_id(
        results.where(status.isin(BELOW, ABOVE) | refer).select(
            "id", "report_id", "biomarker_name", "value", "optimality_status", refer.alias("refer")
        )
    )
    priorities = thresholds.groupBy(F.col("name").alias("biomarker_name")).agg(F.min("priority").alias("priority"))
    actions = (
        fitting_recommendations(thresholds, recommendations)
        .withColumn("optimality_status", F.explode(F.array(F.lit(BELOW), F.lit(ABOVE))))
        .where("condition IN (optimality_status, 'BOTH')")
        .groupBy("biomarker_name", "optimality_status")
        .agg(F.array_sort(F.collect_list("description")).alias("actions"))
    )
    return (
        found.join(latest, "report_id")
        .join(broadcast_if_small(priorities, bound_by=thresholds), "biomarker_name", "left")
        .join(broadcast_if_small(actions, bound_by=recommendations), ["biomarker_name", "optimality_status"], "left")
        .withColumn("actions", F.coalesce("actions", F.array().cast("array<string>")))
    )


def action_plan(findings: DataFrame) -> DataFrame:
    """Findings in the order to act on: referrals first, then by priority, name and result."""
    ordered = findings.withColumn("later", ~F.col("refer")).withColumn("urgency", F.coalesce(F.col("priority").cast("int"), F.lit(1 << 16)))
    return positions(ordered, "patient_id", ["later", "urgency", "biomarker_name"], "id", "position").select(
        "patient_id",
        "position",
        "report_id",
        F.col("id").alias("result_id"),
        "biomarker_name",
        "value",
        "optimality_status",
        "refer",
        "priority",
        "actions",
    )


def top_red_flag_patients(results: DataFrame, reports: DataFrame, patients: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` patients with most red-flagged results (ties by patient id), ranked 1..limit.

    The per-patient counts are partial aggregates; the top-k is a distributed
    take-ordered, and only ``limit`` rows are ranked at the end.
    """
    flagged = _results_with_patient(results.filter(is_true(F.col("is_red_flag"))).select("id", "report_id"), reports, patients)
    per_patient = flagged.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("red_flags"), F.count_distinct("report_id").alias("reports")
    )
    top = per_patient.orderBy(F.col("red_flags").desc(), F.col("patient_id").asc()).limit(limit)
    # The ranked side holds at most ``limit`` rows, so broadcasting it into a
    # scan of patients is bounded; every ranked patient is a known patient.
    names = patients.select(F.col("id").alias("patient_id"), "pseudonym").join(F.broadcast(top), "patient_id")
    ranked = names.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("red_flags").desc(), F.col("patient_id").asc())).cast("int")
    )
    return ranked.select("rank", "patient_id", "pseudonym", "red_flags", "reports")
