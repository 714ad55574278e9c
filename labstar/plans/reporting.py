"""Analytical reports over the operational tables and the star schema.

Report-grain aggregates pre-aggregate per patient before joining patient
attributes, so a patient (or a lab) holding a large share of reports never
sends all its rows through one join task; headline counts are one-row
frames of scalar subqueries rather than joins of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.functions.calendar import age_band, month_start
from labstar.functions.classify import BELOW, is_true
from labstar.functions.numeric import percent_half_up, ratio
from labstar.operators.rows import broadcast_if_small, once_per_id
from labstar.plans.warehouse import known_reports


def _deficiency_shares(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "biomarker",
        "category",
        "measurements",
        "below_optimal",
        percent_half_up(F.col("below_optimal"), F.col("measurements"), 1, 4).alias("pct_below_optimal"),
        "red_flags",
    ).orderBy(F.col("pct_below_optimal").desc_nulls_first(), F.col("biomarker").asc())


def deficiency_frequency(fact_counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per (biomarker, category): measurements, below-optimal count and share, red flags.

    ``fact_counts`` holds measurement-fact measures per (report, biomarker name)
    (see ``warehouse.measurement_fact_counts``); names attach from the rule
    catalogue, active or not, broadcast after a size check. Highest share first,
    then name. The share is rounded half-up: 1 of 16 gives 6.3.
    """
    per_name = fact_counts.groupBy("biomarker_name").agg(
        F.sum("measurements").alias("n"), F.sum("is_below_optimal").alias("below"), F.sum("is_red_flag").alias("red")
    )
    names = broadcast_if_small(
        thresholds.select(F.col("name").alias("biomarker_name"), F.col("name").alias("biomarker"), "category"), bound_by=thresholds
    )
    grouped = per_name.join(names, "biomarker_name").groupBy("biomarker", "category").agg(
        F.sum("n").cast("bigint").alias("measurements"),
        F.sum("below").cast("bigint").alias("below_optimal"),
        F.sum("red").cast("bigint").alias("red_flags"),
    )
    return _deficiency_shares(grouped)


def deficiency_frequency_from_star(measurement_facts: DataFrame, dim_biomarker: DataFrame, rules_bound: DataFrame | None = None) -> DataFrame:
    """The same report over a built or published star: fact rows joined to the biomarker dimension."""
    per_key = measurement_facts.groupBy("biomarker_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_below_optimal").alias("below"),
        F.sum("is_red_flag").alias("red"),
    )
    names = broadcast_if_small(dim_biomarker.select("biomarker_key", F.col("name").alias("biomarker"), "category"), bound_by=rules_bound)
    grouped = per_key.join(names, "biomarker_key").groupBy("biomarker", "category").agg(
        F.sum("n").cast("bigint").alias("measurements"),
        F.sum("below").cast("bigint").alias("below_optimal"),
        F.sum("red").cast("bigint").alias("red_flags"),
    )
    return _deficiency_shares(grouped)


def red_flag_rate(reports: DataFrame) -> DataFrame:
    """Share of reports with a red flag; NULL is unflagged and an empty table gives 0."""
    share = F.avg(F.when(is_true(F.col("has_red_flags")), 1.0).otherwise(0.0))
    return reports.agg(F.coalesce(share, F.lit(0.0)).alias("red_flag_rate"))


def _count(df: DataFrame) -> F.Column:
    return df.select(F.count(F.lit(1))).scalar()


def platform_stats(spark: SparkSession, patients: DataFrame, reports: DataFrame, results: DataFrame) -> DataFrame:
    """Headline counts: patients, analyses, distinct stored results and report facts."""
    return spark.range(1).select(
        _count(patients).alias("patients"),
        _count(reports).alias("analyses"),
        results.select(F.count_distinct("id")).scalar().alias("biomarker_results"),
        _count(known_reports(reports, patients)).alias("warehouse_facts"),
    )


def operational_kpis(spark: SparkSession, patients: DataFrame, reports: DataFrame, results: DataFrame) -> DataFrame:
    """The three operational counts and analyses with red flags, one scan per table."""
    report_counts = reports.agg(
        F.count(F.lit(1)).alias("analyses"), F.count_if(is_true(F.col("has_red_flags"))).alias("flagged")
    )
    return spark.range(1).select(
        _count(patients).alias("patients"),
        report_counts.select("analyses").scalar().alias("analyses"),
        results.select(F.count_distinct("id")).scalar().alias("biomarker_results"),
        report_counts.select("flagged").scalar().alias("analyses_with_red_flags"),
    )


def warehouse_row_counts(
    spark: SparkSession, reports: DataFrame, results: DataFrame, patients: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Load audit computed from the inputs: date dimension and both facts.

    Counting needs no surrogate keys, so the facts are expressed as semi-joins.
    """
    kept = known_reports(reports, patients)
    facts = (
        once_per_id(results.select("id", "report_id", "biomarker_name"))
        .join(kept.select(F.col("id").alias("report_id")), "report_id", "left_semi")
        .join(broadcast_if_small(thresholds.select(F.col("name").alias("biomarker_name")).distinct(), bound_by=thresholds), "biomarker_name", "left_semi")
    )
    return spark.range(1).select(
        reports.select(F.count_distinct("report_date")).scalar().alias("dim_date"),
        _count(kept).alias("fact_analysis"),
        _count(facts).alias("fact_biomarker_measurement"),
    )


def lab_scorecard(reports: DataFrame) -> DataFrame:
    """Per exact lab name (NULL is one group): reports, mean score, red-flag share, mean confidence."""
    return reports.groupBy("lab_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(F.col("optimality_score").cast("double")).alias("mean_score"),
        ratio(F.count_if(is_true(F.col("has_red_flags"))), F.count(F.lit(1))).alias("red_flag_share"),
        F.avg(F.col("extraction_confidence").cast("double")).alias("mean_confidence"),
    )


def red_flag_rate_by_lab_month(reports: DataFrame) -> DataFrame:
    """Red-flag share per (lab, report month) over reports with a report date."""
    return (
        reports.filter(F.col("report_date").isNotNull())
        .groupBy("lab_name", month_start(F.col("report_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(is_true(F.col("has_red_flags"))).alias("flagged"))
        .withColumn("red_flag_rate", ratio(F.col("flagged"), F.col("reports")))
    )


def approx_distinct_patients_by_lab_month(reports: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per (lab, report month).

    The sketch merges map-side, so the estimate costs one small shuffle no
    matter how many reports a lab has.
    """
    return (
        reports.filter(F.col("report_date").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy("lab_name", month_start(F.col("report_date")).alias("month"))
        .agg(F.approx_count_distinct("patient_id", relative_sd).alias("patients"))
    )


def cohort_optimality(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Reports, mean score and red-flag share per (age band, sex, segment) of known patients."""
    per_patient = reports.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("optimality_score").cast("decimal(38,2)")).alias("score_sum"),
        F.count("optimality_score").alias("scored"),
        F.count_if(is_true(F.col("has_red_flags"))).alias("flagged"),
    )
    people = patients.select(F.col("id").alias("patient_id"), age_band(F.col("age")).alias("age_band"), "sex", "segment")
    grouped = per_patient.join(people, "patient_id").groupBy("age_band", "sex", "segment").agg(
        F.sum("n").alias("reports"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scored").alias("scored"),
        F.sum("flagged").alias("flagged"),
    )
    return grouped.select(
        "age_band",
        "sex",
        "segment",
        F.col("reports").cast("bigint").alias("reports"),
        ratio(F.col("score_sum"), F.col("scored")).alias("mean_score"),
        ratio(F.col("flagged"), F.col("reports")).alias("red_flag_share"),
    )


COHORT_ATTRIBUTES = ["age_band", "sex", "segment", "lab_name", "quarter"]


def cohort_cube(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Reports, mean score and red-flag share for every mix of the cohort attributes, with subtotals.

    ``grouped_by`` names the attributes that a row is grouped by; the others are NULL.
    Reports are summed per patient, lab and quarter before patients attach, and per full
    combination before the subtotals, so only those sums are copied into all 32 groupings.
    """
    sums = ["reports", "score_sum", "scored", "flagged"]
    quarter = F.concat(F.year("report_date"), F.lit("-Q"), F.quarter("report_date"))
    per_patient = reports.where("patient_id IS NOT NULL").groupBy("patient_id", "lab_name", quarter.alias("quarter")).agg(
        F.count("*").alias("reports"),
        F.sum(F.col("optimality_score").cast("decimal(28,2)")).alias("score_sum"),
        F.count("optimality_score").alias("scored"),
        F.count_if(is_true(F.col("has_red_flags"))).alias("flagged"),
    )
    people = patients.select(F.col("id").alias("patient_id"), age_band(F.col("age")).alias("age_band"), "sex", "segment")
    combined = per_patient.join(people, "patient_id").groupBy(*COHORT_ATTRIBUTES).agg(*[F.sum(c).alias(c) for c in sums])
    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in COHORT_ATTRIBUTES]
    cube = combined.cube(*COHORT_ATTRIBUTES).agg(F.concat_ws(",", *named).alias("grouped_by"), *[F.sum(c).alias(c) for c in sums])
    return cube.where("reports IS NOT NULL").select(
        "grouped_by",
        *COHORT_ATTRIBUTES,
        "reports",
        ratio(F.col("score_sum"), F.col("scored")).alias("mean_score"),
        ratio(F.col("flagged"), F.col("reports")).alias("red_flag_share"),
    )


def biomarker_monthly_trend(results: DataFrame, reports: DataFrame) -> DataFrame:
    """Per biomarker and report month: results, mean stored value, below-optimal count and share.

    Results are summed per (report, biomarker) before the report join, so a
    report with very many readings reaches the join as one row.
    """
    stored = once_per_id(results.select("id", "report_id", "biomarker_name", "value", "optimality_status"))
    per_pair = stored.groupBy("report_id", "biomarker_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("valued"),
        F.sum(F.col("value").cast("decimal(38,4)")).alias("total"),
        F.count_if(F.col("optimality_status") == "BELOW_OPTIMAL").alias("below"),
    )
    months = reports.filter(F.col("report_date").isNotNull()).select(
        F.col("id").alias("report_id"), month_start(F.col("report_date")).alias("month")
    )
    grouped = per_pair.join(months, "report_id").groupBy("biomarker_name", "month").agg(
        F.sum("n").alias("results"), F.sum("valued").alias("valued"), F.sum("total").alias("total"), F.sum("below").alias("below_optimal")
    )
    return grouped.select(
        "biomarker_name",
        "month",
        F.col("results").cast("bigint").alias("results"),
        ratio(F.col("total"), F.col("valued")).alias("mean_value"),
        F.col("below_optimal").cast("bigint").alias("below_optimal"),
        ratio(F.col("below_optimal"), F.col("results")).alias("below_share"),
    )


def deficiency_by_cohort(fact_counts: DataFrame, reports: DataFrame, patients: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Below-optimal share per biomarker, age band and sex over the measurement facts.

    ``fact_counts`` are measurement-fact measures per (report, biomarker name);
    reports attach their patient, patients their cohort, and the catalogue
    restricts to rule names, as the fact does.
    """
    owners = reports.select(F.col("id").alias("report_id"), "patient_id")
    people = patients.select(F.col("id").alias("patient_id"), age_band(F.col("age")).alias("age_band"), "sex")
    names = broadcast_if_small(thresholds.select(F.col("name").alias("biomarker_name")).distinct(), bound_by=thresholds)
    grouped = (
        fact_counts.join(owners, "report_id")
        .join(people, "patient_id")
        .join(names, "biomarker_name", "left_semi")
        .groupBy(F.col("biomarker_name").alias("biomarker"), "age_band", "sex")
        .agg(F.sum("measurements").cast("bigint").alias("measurements"), F.sum("is_below_optimal").cast("bigint").alias("below_optimal"))
    )
    return grouped.select(
        "biomarker",
        "age_band",
        "sex",
        "measurements",
        "below_optimal",
        percent_half_up(F.col("below_optimal"), F.col("measurements"), 1, 4).alias("pct_below_optimal"),
    )


def biological_risk_score(results: DataFrame, reports: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per patient: biomarkers tested, measurements, below-optimal and red-flag counts, risk score.

    The score (0 to 100) averages the patient's own below-optimal share per
    catalogue biomarker, weighting each biomarker by its population deficiency
    frequency, so the deficiencies that are most common across all patients
    drive it most; a patient tested only on biomarkers that nobody is deficient
    in scores 0. Results count once per id and belong to the patient of their
    report. Results are aggregated per (report, biomarker) before the report
    join, so a hot report reaches that join as a few rows; the population
    frequencies have at most one row per catalogue name and are broadcast
    behind that bound.
    """
    names = broadcast_if_small(thresholds.select(F.col("name").alias("biomarker_name")).distinct(), bound_by=thresholds)
    stored = once_per_id(results.select("id", "report_id", "biomarker_name", "optimality_status", "is_red_flag"))
    per_report = (
        stored.join(names, "biomarker_name", "left_semi")
        .groupBy("report_id", "biomarker_name")
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.count_if(F.col("optimality_status") == BELOW).alias("below"),
            F.count_if(is_true(F.col("is_red_flag"))).alias("red"),
        )
    )
    owners = once_per_id(reports.filter(F.col("patient_id").isNotNull()).select("id", "patient_id")).withColumnRenamed("id", "report_id")
    per_pair = (
        per_report.join(owners, "report_id")
        .groupBy("patient_id", "biomarker_name")
        .agg(F.sum("measurements").alias("measurements"), F.sum("below").alias("below"), F.sum("red").alias("red"))
    )
    population = per_pair.groupBy("biomarker_name").agg(ratio(F.sum("below"), F.sum("measurements")).alias("frequency"))
    weighted = per_pair.join(broadcast_if_small(population, bound_by=thresholds), "biomarker_name").withColumn(
        "share", ratio(F.col("below"), F.col("measurements"))
    )
    per_patient = weighted.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("biomarkers_tested"),
        F.sum("measurements").cast("bigint").alias("measurements"),
        F.sum("below").cast("bigint").alias("below_optimal"),
        F.sum("red").cast("bigint").alias("red_flags"),
        F.sum(F.col("share") * F.col("frequency")).alias("weighted"),
        F.sum("frequency").alias("weight"),
    )
    return per_patient.select(
        "patient_id",
        "biomarkers_tested",
        "measurements",
        "below_optimal",
        "red_flags",
        F.coalesce(F.lit(100.0) * ratio(F.col("weighted"), F.col("weight")), F.lit(0.0)).alias("risk_score"),
    )
