"""Checks and analytics over stored biomarker results.

Stored results may hold exact copies of a row (same id); every query here
counts a result once per id. The rule tables are small and static, so rule
joins broadcast them behind a row-count check; joins against reports shuffle
on report id, where adaptive skew-join splitting handles the report that
holds a large share of all results. Counts per report are partial
aggregates, so that report collapses map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labstar.functions.classify import (
    ABOVE,
    BELOW,
    OPTIMAL,
    effective_band,
    is_true,
    lab_status,
    optimality_gap,
    optimality_status,
    red_flag,
)
from labstar.functions.numeric import percent_half_even
from labstar.operators.rows import broadcast_if_small, once_per_id
from labstar.operators.rules import active_rules, classification_rules


def report_scores(results: DataFrame) -> DataFrame:
    """Per report id of the results: totals, optimal count, red flags and the half-even score."""
    per_report = once_per_id(results.select("id", "report_id", "optimality_status", "is_red_flag")).groupBy("report_id").agg(
        F.count(F.lit(1)).alias("total_biomarkers"),
        F.count_if(F.col("optimality_status") == OPTIMAL).alias("optimal"),
        F.count_if(is_true(F.col("is_red_flag"))).alias("red_flag_count"),
    )
    return per_report.select(
        "report_id",
        "total_biomarkers",
        "optimal",
        "red_flag_count",
        (F.col("red_flag_count") > 0).alias("has_red_flags"),
        percent_half_even(F.col("optimal"), F.col("total_biomarkers"), 2, 5).alias("optimality_score"),
    )


def _with_rules(results: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    rules = classification_rules(thresholds, red_flags).withColumnRenamed("name", "biomarker_name")
    stored = results.select("id", "report_id", "biomarker_name", "value", "optimality_status")
    return once_per_id(stored).join(rules, "biomarker_name")


def reclassify_results(results: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Every result with an active rule, classified again under the current rules."""
    v = F.col("value")
    return _with_rules(results, thresholds, red_flags).select(
        F.col("id").alias("result_id"),
        "report_id",
        "biomarker_name",
        "value",
        optimality_status(v, F.col("effective_min"), F.col("effective_max")).alias("optimality_status"),
        red_flag(v, F.col("red_flag_low"), F.col("red_flag_high")).alias("is_red_flag"),
        optimality_gap(v, F.col("optimal_min"), F.col("optimal_max")).alias("optimality_gap"),
    )


def rule_change_impact(results: DataFrame, reports: DataFrame, old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Per active new rule with results: how their statuses and how many patients a change of rules would alter.

    Results are counted per report first, so only reports with a changed status meet the reports table."""

    def bands(rules: DataFrame, label: str) -> DataFrame:
        low, high = effective_band(F.col("optimal_min"), F.col("optimal_max"))
        return active_rules(rules).select(F.col("name").alias("biomarker_name"), F.struct(low.alias("low"), high.alias("high")).alias(label))

    rules = bands(new_rules, "new").join(bands(old_rules, "old"), "biomarker_name", "left")
    rules = rules.join(old_rules.select(F.col("name").alias("biomarker_name"), F.lit(False).alias("is_new")), "biomarker_name", "left")
    stored = once_per_id(results.select("id", "report_id", "biomarker_name", "value"))
    judged = stored.join(broadcast_if_small(rules, bound_by=new_rules), "biomarker_name")
    for label in ("old", "new"):
        status = optimality_status(F.col("value"), F.col(f"{label}.low"), F.col(f"{label}.high"))
        judged = judged.withColumn(f"{label}_status", F.when(F.col(label).isNotNull(), status))
    changed = ~F.col("old_status").eqNullSafe(F.col("new_status"))
    counts = ["results", *[f"{side}_{label}" for side in ("below", "above") for label in ("old", "new")], "changed"]
    per_report = judged.groupBy("biomarker_name", "report_id", F.coalesce("is_new", F.lit(True)).alias("is_new")).agg(
        F.count("*").alias("results"),
        *[
            F.count_if(F.col(f"{label}_status") == f"{side.upper()}_OPTIMAL").alias(f"{side}_{label}")
            for side in ("below", "above")
            for label in ("old", "new")
        ],
        F.count_if(changed).alias("changed"),
    )
    owners = reports.where("patient_id IS NOT NULL").select(F.col("id").alias("report_id"), "patient_id")
    patients = per_report.where("changed > 0").join(owners, "report_id").groupBy("biomarker_name").agg(F.count_distinct("patient_id").alias("patients"))
    totals = per_report.groupBy("biomarker_name", "is_new").agg(*[F.sum(c).alias(c) for c in counts])
    return totals.join(patients, "biomarker_name", "left").select(
        "biomarker_name", "is_new", *counts, F.coalesce("patients", F.lit(0)).alias("patients")
    )


def restated_results(results: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Stored results, once per id, with status and red flag under the current rules.

    Results whose name has no active rule keep what is stored.
    """
    rules = classification_rules(thresholds, red_flags).select(
        F.col("name").alias("biomarker_name"), "effective_min", "effective_max", "red_flag_low", "red_flag_high", F.lit(True).alias("ruled")
    )
    v, ruled = F.col("value"), F.col("ruled").isNotNull()
    status = optimality_status(v, F.col("effective_min"), F.col("effective_max"))
    flag = red_flag(v, F.col("red_flag_low"), F.col("red_flag_high"))
    restated = once_per_id(results).join(rules, "biomarker_name", "left").withColumns(
        {
            "optimality_status": F.when(ruled, status).otherwise(F.col("optimality_status")),
            "is_red_flag": F.when(ruled, flag).otherwise(F.col("is_red_flag")),
        }
    )
    return restated.select(results.columns)


def score_changes(reports: DataFrame, restated: DataFrame) -> DataFrame:
    """Per report with results, its stored and restated score and red-flag count."""
    moved = reports.select("id", "optimality_score", "red_flag_count").join(
        report_scores(restated).select(
            F.col("report_id").alias("id"),
            F.col("total_biomarkers").alias("results"),
            F.col("optimality_score").alias("new_score"),
            F.col("red_flag_count").alias("new_red_flags"),
        ),
        "id",
    )
    same = F.col("new_score").eqNullSafe(F.col("optimality_score")) & F.col("new_red_flags").eqNullSafe(F.col("red_flag_count"))
    return moved.select(
        F.col("id").alias("report_id"),
        "results",
        F.col("optimality_score").alias("old_score"),
        "new_score",
        F.col("red_flag_count").alias("old_red_flags"),
        "new_red_flags",
        (~same).alias("changed"),
    )


def restated_headers(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Report headers with restated totals; reports without results keep theirs.

    Counts beyond a header's smallint columns are stored as NULL there; the int columns
    results_stored and red_flags_stored beside them hold the exact restated counts."""
    new = changes.select(F.col("report_id").alias("id"), "results", "new_score", "new_red_flags")
    stored, has_new = reports.join(new, "id", "left"), F.col("results").isNotNull()
    values = {
        "total_biomarkers": F.col("results").try_cast("smallint"),
        "optimality_score": F.col("new_score"),
        "red_flag_count": F.col("new_red_flags").try_cast("smallint"),
        "has_red_flags": F.col("new_red_flags") > 0,
    }
    return stored.withColumns({c: F.when(has_new, v).otherwise(F.col(c)) for c, v in values.items()}).select(
        *reports.columns, F.col("results").cast("int").alias("results_stored"), F.col("new_red_flags").cast("int").alias("red_flags_stored")
    )


def classify_lab_status(results: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """LOW / NORMAL / HIGH against the lab reference range of the active rule."""
    return _with_rules(results, thresholds, red_flags).select(
        F.col("id").alias("result_id"),
        "biomarker_name",
        "value",
        lab_status(F.col("value"), F.col("lab_ref_min"), F.col("lab_ref_max")).alias("lab_status"),
    )


def stored_status_drift(results: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Results whose stored status is NULL or differs from the current rule's classification."""
    current = optimality_status(F.col("value"), F.col("effective_min"), F.col("effective_max"))
    rows = _with_rules(results.filter(F.col("value").isNotNull()), thresholds, red_flags).select(
        F.col("id").alias("result_id"),
        "biomarker_name",
        "value",
        F.col("optimality_status").alias("stored_status"),
        current.alias("current_status"),
    )
    return rows.filter(~F.col("stored_status").eqNullSafe(F.col("current_status")))


def unit_mismatch_report(results: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Result counts per (name, result unit, rule unit) where the units differ; units are never converted."""
    rules = broadcast_if_small(thresholds.select(F.col("name").alias("biomarker_name"), F.col("unit").alias("rule_unit")))
    matched = once_per_id(results.select("id", "biomarker_name", F.col("unit").alias("result_unit"))).join(rules, "biomarker_name")
    return (
        matched.filter(~F.col("result_unit").eqNullSafe(F.col("rule_unit")))
        .groupBy("biomarker_name", "result_unit", "rule_unit")
        .agg(F.count(F.lit(1)).alias("results"))
    )


def rule_coverage(results: DataFrame, thresholds: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Per stored biomarker name: result count and whether a rule, an active rule and safety bounds exist."""
    counts = once_per_id(results.select("id", "biomarker_name")).groupBy("biomarker_name").agg(
        F.count(F.lit(1)).alias("results")
    )
    rules = broadcast_if_small(
        thresholds.groupBy(F.col("name").alias("biomarker_name")).agg(
            F.lit(True).alias("has_rule"), F.bool_or(is_true(F.col("is_active"))).alias("active_rule")
        ),
        bound_by=thresholds,
    )
    flags = broadcast_if_small(
        red_flags.select("biomarker_name").distinct().withColumn("has_red_flag_row", F.lit(True)), bound_by=red_flags
    )
    return counts.join(rules, "biomarker_name", "left").join(flags, "biomarker_name", "left").select(
        "biomarker_name",
        "results",
        is_true(F.col("has_rule")).alias("has_rule"),
        is_true(F.col("active_rule")).alias("active_rule"),
        is_true(F.col("has_red_flag_row")).alias("has_red_flag_row"),
    )


def header_result_consistency(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Reports whose stored totals, red-flag count or score disagree with their results."""
    scores = report_scores(results).select(
        F.col("report_id").alias("id"),
        F.col("total_biomarkers").alias("results"),
        F.col("red_flag_count").alias("flagged"),
        F.col("optimality_score").alias("expected_score"),
    )
    joined = reports.select("id", "total_biomarkers", "red_flag_count", "optimality_score").join(scores, "id", "left")
    results_n = F.coalesce(F.col("results"), F.lit(0).cast("bigint"))
    flagged_n = F.coalesce(F.col("flagged"), F.lit(0).cast("bigint"))
    differs = (
        ~F.col("total_biomarkers").cast("bigint").eqNullSafe(results_n)
        | ~F.col("red_flag_count").cast("bigint").eqNullSafe(flagged_n)
        | ~F.col("optimality_score").eqNullSafe(F.col("expected_score"))
        | F.col("optimality_score").isNull()
    )
    return joined.filter(differs).select(
        F.col("id").alias("report_id"),
        "total_biomarkers",
        results_n.alias("results"),
        "red_flag_count",
        flagged_n.alias("flagged"),
        "optimality_score",
        "expected_score",
    )


def fitting_recommendations(thresholds: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Active recommendations with a condition, under the name of their rule."""
    active = recommendations.filter(is_true(F.col("is_active")) & F.col("condition").isNotNull())
    return active.join(thresholds.select(F.col("id").alias("biomarker_id"), F.col("name").alias("biomarker_name")), "biomarker_id")


def match_recommendations(results: DataFrame, thresholds: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Active recommendations that fit each non-optimal result (same condition, or BOTH)."""
    recs = fitting_recommendations(thresholds, recommendations)
    recs = broadcast_if_small(
        recs.select("biomarker_name", F.col("id").alias("recommendation_id"), "type", "description", "product_name", "condition"),
        bound_by=recommendations,
    )
    status = F.col("optimality_status")
    candidates = once_per_id(results.select("id", "report_id", "biomarker_name", "optimality_status")).filter(status.isin(BELOW, ABOVE))
    joined = candidates.join(
        recs,
        (candidates["biomarker_name"] == recs["biomarker_name"]) & ((recs["condition"] == status) | (recs["condition"] == "BOTH")),
    )
    return joined.select(
        F.col("id").alias("result_id"),
        "report_id",
        candidates["biomarker_name"],
        "optimality_status",
        "recommendation_id",
        "type",
        "description",
        "product_name",
    )


def referral_list(results: DataFrame, reports: DataFrame, patients: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Red-flagged results of stored reports, with patient pseudonym and the safety rule's urgency and message."""
    flagged = once_per_id(
        results.filter(is_true(F.col("is_red_flag"))).select("id", "report_id", "biomarker_name", "value")
    )
    owners = reports.select(F.col("id").alias("report_id"), "report_date", "patient_id")
    names = patients.select(F.col("id").alias("patient_id"), "pseudonym")
    rules = broadcast_if_small(
        red_flags.select("biomarker_name", F.col("id").alias("red_flag_id"), "urgency", "message", "validated_by")
    )
    return (
        flagged.join(owners, "report_id")
        .join(names, "patient_id", "left")
        .join(rules, "biomarker_name", "left")
        .select(
            F.col("id").alias("result_id"),
            "report_id",
            "report_date",
            "patient_id",
            "pseudonym",
            "biomarker_name",
            "value",
            "red_flag_id",
            "urgency",
            "message",
            "validated_by",
        )
    )


def biomarker_cooccurrence_deficiency(results: DataFrame) -> DataFrame:
    """Reports in which two biomarkers are both below optimal, per unordered pair.

    Results are first reduced to distinct (report, name) pairs, which also
    collapses a report with many repeats of one biomarker; only then are the
    pairs of one report formed, so the work is proportional to the pairs that
    the answer itself counts.
    """
    below = (
        once_per_id(results.select("id", "report_id", "biomarker_name", "optimality_status"))
        .filter(F.col("optimality_status") == BELOW)
        .select("report_id", "biomarker_name")
        .distinct()
    )
    a = below.select("report_id", F.col("biomarker_name").alias("biomarker_a"))
    b = below.select("report_id", F.col("biomarker_name").alias("biomarker_b"))
    pairs = a.join(b, "report_id").filter(F.col("biomarker_a") < F.col("biomarker_b"))
    return pairs.groupBy("biomarker_a", "biomarker_b").agg(F.count(F.lit(1)).alias("reports"))


def biomarker_value_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of stored values per biomarker.

    percentile_approx keeps a mergeable sketch per group, so a biomarker with
    a huge share of all values is summarised map-side; the rank error is at
    most 1/accuracy of the group size.
    """
    values = once_per_id(results.select("id", "biomarker_name", "value")).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    agg = values.groupBy("biomarker_name").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
    return agg.select(
        "biomarker_name",
        "values",
        *[F.col("q")[i].cast("decimal(12,4)").alias(n) for i, n in enumerate(["p05", "p50", "p95"])],
    )
