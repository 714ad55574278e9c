"""Runnable jobs: one function per query, each taking (spark, base) and returning a DataFrame.

``base`` is the folder holding the tables as ``{name}.parquet``. Every job
reads its inputs with declared schemas, pins the session to UTC with
adaptive execution on, and leaves collection to the caller. Jobs that must
write (loads, deletes, merges, streams) write under the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.operators import rules as rule_ops
from labstar.operators.rows import once_per_id
from labstar.plans import biological_age as age_model
from labstar.plans import catalog
from labstar.plans import ingest as ingest_plan
from labstar.plans import lifecycle
from labstar.plans import loading
from labstar.plans import patients as patient_plans
from labstar.plans import quality
from labstar.plans import report_files
from labstar.plans import reporting
from labstar.plans import results as result_plans
from labstar.plans import telemetry
from labstar.plans import warehouse as wh
from labstar.session import apply_defaults, disk_backed_state, fresh_dir, home_dir
from labstar.sources import defaults, store
from labstar.sources.tables import Tables, read_stream
from labstar.streaming import counters as stream_counters
from labstar.streaming import ingest as stream_ingest
from labstar.streaming import requests as stream_requests
from labstar.streaming import sink


def _tables(spark: SparkSession, base: str) -> Tables:
    apply_defaults(spark)
    return Tables(spark, base)


# --- warehouse -------------------------------------------------------------


def deficiency_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Which biomarkers are most often below optimal, from the measurement facts built over the tables."""
    t = _tables(spark, base)
    facts = wh.measurement_fact_counts(t.biomarker_results, t.analysis_reports, t.patients)
    return reporting.deficiency_frequency(facts, t.biomarker_thresholds)


def deficiency_frequency_published(spark: SparkSession, base: str) -> DataFrame:
    """The same report from the newest published warehouse of these tables; builds one only if there is none."""
    t = _tables(spark, base)
    home = home_dir(spark, "warehouse", base)
    if store.latest_run(spark, home) is None:
        wh.full_refresh(spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, home)
    return _published_report(spark, home)


def _published_report(spark: SparkSession, home: str) -> DataFrame:
    star = wh.read_published(spark, home)
    return reporting.deficiency_frequency_from_star(star["fact_biomarker_measurement"], star["dim_biomarker"], star["dim_biomarker"])


def check_warehouse_keys(spark: SparkSession, base: str) -> DataFrame:
    """Audit of every unique and foreign key of a freshly built star schema."""
    t = _tables(spark, base)
    run, _ = wh.full_refresh(
        spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, fresh_dir(spark, "warehouse")
    )
    return wh.check_keys(wh.read_run(spark, run))


def _staged(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """The rows written once, for plans that read them more than once."""
    path = fresh_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def dim_date_build(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_date(_tables(spark, base).analysis_reports)


def dim_lab_build(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_lab(_tables(spark, base).analysis_reports)


def dim_biomarker_build(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_biomarker(_tables(spark, base).biomarker_thresholds)


def dim_patient_build(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_patient(_tables(spark, base).patients)


FACT_ANALYSIS_COLUMNS = [
    "analysis_key", "analysis_uuid", "date_key", "patient_key", "lab_key", "optimality_score",
    "biological_age", "total_biomarkers", "red_flag_count", "has_red_flags", "extraction_confidence",
]
FACT_MEASUREMENT_COLUMNS = [
    "measurement_key", "date_key", "patient_key", "biomarker_key", "lab_key", "analysis_uuid", "value",
    "optimality_gap", "is_below_optimal", "is_above_optimal", "is_optimal", "is_red_flag",
]


def fact_analysis_build(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    rows = wh.report_keys(t.analysis_reports, wh.dim_patient(t.patients), wh.dim_lab(t.analysis_reports))
    return wh.fact_analysis(_staged(spark, rows, "facts")).select(*FACT_ANALYSIS_COLUMNS)


def fact_measurement_build(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    rows = wh.report_keys(t.analysis_reports, wh.dim_patient(t.patients), wh.dim_lab(t.analysis_reports))
    measured = wh.measurement_rows(t.biomarker_results, rows, wh.dim_biomarker(t.biomarker_thresholds), rules_bound=t.biomarker_thresholds)
    return wh.fact_measurement(_staged(spark, measured, "facts")).select(*FACT_MEASUREMENT_COLUMNS)


def warehouse_full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the star schema as the newest published run of these tables; returns rows per table."""
    t = _tables(spark, base)
    _, audit = wh.full_refresh(
        spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, home_dir(spark, "warehouse", base)
    )
    return audit


def warehouse_row_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return reporting.warehouse_row_counts(spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds)


# --- report-level analytics ------------------------------------------------


def red_flag_rate(spark: SparkSession, base: str) -> DataFrame:
    return reporting.red_flag_rate(_tables(spark, base).analysis_reports)


def platform_stats(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return reporting.platform_stats(spark, t.patients, t.analysis_reports, t.biomarker_results)


def operational_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return reporting.operational_kpis(spark, t.patients, t.analysis_reports, t.biomarker_results)


def lab_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return reporting.lab_scorecard(_tables(spark, base).analysis_reports)


def red_flag_rate_by_lab_month(spark: SparkSession, base: str) -> DataFrame:
    return reporting.red_flag_rate_by_lab_month(_tables(spark, base).analysis_reports)


def approx_distinct_patients_by_lab_month(spark: SparkSession, base: str) -> DataFrame:
    return reporting.approx_distinct_patients_by_lab_month(_tables(spark, base).analysis_reports)


def cohort_optimality(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return reporting.cohort_optimality(t.analysis_reports, t.patients)


def cohort_cube(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return reporting.cohort_cube(t.analysis_reports, t.patients)


def patient_latest_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return patient_plans.patient_latest_report(t.patients, t.analysis_reports)


def patient_score_trend(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return patient_plans.patient_score_trend(t.patients, t.analysis_reports)


def patient_biomarker_history(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return patient_plans.patient_biomarker_history(t.biomarker_results, t.analysis_reports, t.patients)


def patient_action_plan(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's latest findings in the order to act on, with the recommended actions."""
    t = _tables(spark, base)
    findings = patient_plans.latest_findings(
        t.patients, t.analysis_reports, t.biomarker_results, t.biomarker_thresholds, t.recommendations
    )
    return patient_plans.action_plan(_staged(spark, findings, "findings"))


def biological_age_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Phenotypic age per report, beside the biological age stored with it."""
    t = _tables(spark, base)
    return age_model.biological_age(t.biomarker_results, t.extended_results, t.analysis_reports, t.patients)


def top_red_flag_patients(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return patient_plans.top_red_flag_patients(t.biomarker_results, t.analysis_reports, t.patients)


# --- ingest ----------------------------------------------------------------



def _plan_ingest(t: Tables) -> ingest_plan.IngestPlan:
    return ingest_plan.plan_ingest(
        t.submissions, t.biomarker_thresholds, t.red_flag_thresholds, t.patients, t.analysis_reports
    )


def ingest_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Ingest all submissions into a fresh published run; returns the receipts."""
    t = _tables(spark, base)
    run = store.new_run(fresh_dir(spark, "ingest"))
    written = ingest_plan.ingest_to_run(spark, _plan_ingest(t), run)
    return written["receipts"]


def ingest_to_report(spark: SparkSession, base: str) -> DataFrame:
    """Store new submissions, rebuild the warehouse over all stored data, and report deficiencies from it.

    Every run adds to the tables what earlier runs stored, so a report is stored once."""
    t = _tables(spark, base)
    home = home_dir(spark, "ingested", base)
    names = ("analysis_reports", "biomarker_results", "patients_added")

    def added() -> dict[str, DataFrame]:
        runs = store.published_runs(spark, f"{home}/runs")
        schemas = dict(zip(names, (t.analysis_reports.schema, t.biomarker_results.schema, t.patients.schema), strict=True))
        return {
            name: spark.read.schema(schemas[name]).parquet(*[f"{run}/{name}" for run in runs]) if runs else spark.createDataFrame([], schemas[name])
            for name in names
        }

    before = added()
    plan = ingest_plan.plan_ingest(
        t.submissions, t.biomarker_thresholds, t.red_flag_thresholds, t.patients,
        t.analysis_reports.unionByName(before["analysis_reports"]), before["patients_added"],
    )
    run = store.new_run(f"{home}/runs")
    newcomers = ingest_plan.new_patient_rows(t.submissions, t.patients.unionByName(before["patients_added"]))
    store.write_tables(run, {"patients_added": newcomers})
    ingest_plan.ingest_to_run(spark, plan, run)
    stored = added()
    wh.full_refresh(
        spark,
        t.analysis_reports.unionByName(stored["analysis_reports"]),
        t.biomarker_results.unionByName(stored["biomarker_results"]),
        t.patients.unionByName(stored["patients_added"]),
        t.biomarker_thresholds,
        f"{home}/warehouse",
    )
    return _published_report(spark, f"{home}/warehouse")


def report_pdf_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Submissions read from the text of uploaded lab report files."""
    t = _tables(spark, base)
    return report_files.extract_submissions(t.report_files, t.object_manifest, t.biomarker_thresholds)


def append_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Extended panel results appended twice to the stored results, without ids; a replay of the first append adds nothing."""
    t = _tables(spark, base)
    home, table = fresh_dir(spark, "appends"), "biomarker_results"
    rows = once_per_id(t.extended_results).drop("id", "created_at")
    for name in ("first", "second", "first"):
        defaults.append_with_defaults(spark, rows, table, home, name, AS_OF)
    first, second = (defaults.read_append(spark, table, home, name).select(F.lit(name).alias("append"), "*") for name in ("first", "second"))
    return first.unionByName(second)


def upload_to_report(spark: SparkSession, base: str) -> DataFrame:
    """Store every uploaded report file as a classified and scored report; returns all reports stored so far.

    Each run takes only files that no earlier run stored. Beside the reports it writes the lines and
    files that it refused and the files that it stored, which may then be deleted."""
    t = _tables(spark, base)
    home = home_dir(spark, "uploads", base)

    def stored(name: str, schema: str) -> DataFrame:
        runs = store.published_runs(spark, home)
        return spark.read.schema(schema).parquet(*[f"{run}/{name}" for run in runs]) if runs else spark.createDataFrame([], schema)

    run = store.new_run(home)
    new = t.report_files.join(stored("processed_files", "object_id STRING"), "object_id", "left_anti")
    report_files.read_results(new, t.biomarker_thresholds).write.parquet(f"{run}/_read")
    read = spark.read.parquet(f"{run}/_read")
    nothing = t.analysis_reports.limit(0)
    plan = ingest_plan.plan_ingest(
        report_files.as_submissions(read), t.biomarker_thresholds, t.red_flag_thresholds, t.patients, nothing
    )
    receipts = ingest_plan.write_ingest(spark, plan, lambda name: f"{run}/{name}")["receipts"]
    refused = F.size(F.filter("results", lambda r: r["reason"].isNotNull())).alias("refused")
    heads = read.select(F.col("object_id").alias("report_id"), "report_date", refused)
    uploads = receipts.join(heads, "report_id").select(
        "report_id", "lab_name", "report_date", "optimality_score", "biomarkers", "red_flags", "refused"
    )
    processed = receipts.select(F.col("report_id").alias("object_id"))
    store.write_tables(run, {"uploads": uploads, "processed_files": processed, "refused": report_files.refused_results(read)})
    store.publish(spark, run)
    return stored("uploads", "report_id STRING, lab_name STRING, report_date DATE, optimality_score DECIMAL(5,2), biomarkers INT, red_flags INT, refused INT")


def submission_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected submission and measurement with its reason, written as its own table."""
    t = _tables(spark, base)
    plan = _plan_ingest(t)
    out = f"{fresh_dir(spark, 'quarantine')}/quarantine"
    plan.quarantine.write.parquet(out)
    return spark.read.parquet(out)


def register_new_patients(spark: SparkSession, base: str) -> DataFrame:
    """Subjects first seen in submissions, and the patients table with them, in a fresh run."""
    t = _tables(spark, base)
    rows = ingest_plan.new_patient_rows(t.submissions, t.patients)
    run = store.new_run(fresh_dir(spark, "patients"))
    rows.write.parquet(f"{run}/patients_added")
    added = spark.read.parquet(f"{run}/patients_added")
    t.patients.unionByName(added).write.parquet(f"{run}/patients")
    store.publish(spark, run)
    return added.select("id", "pseudonym", "age", "sex", "segment")


def attach_rules(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return rule_ops.attach_rules(t.submissions, t.biomarker_thresholds, t.red_flag_thresholds)


def rule_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return rule_ops.rule_lookup(t.biomarker_thresholds, t.red_flag_thresholds)


def duplicate_submissions(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ingest_plan.duplicate_submissions(t.submissions, t.analysis_reports)


def submission_lateness(spark: SparkSession, base: str) -> DataFrame:
    return ingest_plan.submission_lateness(_tables(spark, base).submissions)


# --- stored results ----------------------------------------------------------


def report_scores(spark: SparkSession, base: str) -> DataFrame:
    return result_plans.report_scores(_tables(spark, base).biomarker_results)


def reclassify_results(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.reclassify_results(t.biomarker_results, t.biomarker_thresholds, t.red_flag_thresholds)


def rule_sheet_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many stored results and patients the rule sheet would reclassify, before it is adopted."""
    t = _tables(spark, base)
    updated = lifecycle.update_thresholds(t.rule_sheet, t.biomarker_thresholds, AS_OF)
    new_rules = updated.unionByName(catalog.new_threshold_rows(t.rule_sheet, t.biomarker_thresholds, AS_OF))
    return result_plans.rule_change_impact(t.biomarker_results, t.analysis_reports, t.biomarker_thresholds, new_rules)


def restate_reports(spark: SparkSession, base: str) -> DataFrame:
    """Results and report headers restated under the current rules, published together; returns what moved."""
    t = _tables(spark, base)
    run = store.new_run(fresh_dir(spark, "restated"))
    store.write_tables(run, {"biomarker_results": result_plans.restated_results(t.biomarker_results, t.biomarker_thresholds, t.red_flag_thresholds)})
    restated = spark.read.parquet(f"{run}/biomarker_results")
    store.write_tables(run, {"_changes": result_plans.score_changes(t.analysis_reports, restated)})
    changes = spark.read.parquet(f"{run}/_changes")
    store.write_tables(run, {"analysis_reports": result_plans.restated_headers(t.analysis_reports, changes)})
    store.publish(spark, run)
    return changes


def classify_lab_status(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.classify_lab_status(t.biomarker_results, t.biomarker_thresholds, t.red_flag_thresholds)


def stored_status_drift(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.stored_status_drift(t.biomarker_results, t.biomarker_thresholds, t.red_flag_thresholds)


def unit_mismatch_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.unit_mismatch_report(t.biomarker_results, t.biomarker_thresholds)


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.rule_coverage(t.biomarker_results, t.biomarker_thresholds, t.red_flag_thresholds)


def header_result_consistency(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.header_result_consistency(t.analysis_reports, t.biomarker_results)


def match_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.match_recommendations(t.biomarker_results, t.biomarker_thresholds, t.recommendations)


def referral_list(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return result_plans.referral_list(t.biomarker_results, t.analysis_reports, t.patients, t.red_flag_thresholds)


def biomarker_cooccurrence_deficiency(spark: SparkSession, base: str) -> DataFrame:
    return result_plans.biomarker_cooccurrence_deficiency(_tables(spark, base).biomarker_results)


def biomarker_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return result_plans.biomarker_value_quantiles(_tables(spark, base).biomarker_results)


# --- telemetry -----------------------------------------------------------------

# Range of the dashboard's stat panels over the sample tables.
GAUGE_START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
GAUGE_END = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)


def request_counts(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.request_counts(_tables(spark, base).request_log)


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.latency_histogram(_tables(spark, base).request_log)


def request_rate(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.request_rate(_tables(spark, base).request_log)


def latency_quantile(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.latency_quantile(_tables(spark, base).request_log)


def error_rate_by_path(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.error_rate_by_path(_tables(spark, base).request_log)


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.approx_latency_quantiles(_tables(spark, base).request_log)


def late_log_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.late_log_arrivals(_tables(spark, base).request_log)


def counter_rate(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.counter_rate(_tables(spark, base).metric_samples)


def scraped_latency_quantile(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.scraped_latency_quantile(_tables(spark, base).metric_samples)


def latest_gauge(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.latest_gauge(_tables(spark, base).metric_samples, GAUGE_START, GAUGE_END)


def threshold_status(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.threshold_status(_tables(spark, base).metric_samples)


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """When the red-flag rate or an instance's availability left its normal state, and for how long."""
    return telemetry.alert_episodes(_tables(spark, base).metric_samples)


def instance_restarts(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.instance_restarts(_tables(spark, base).metric_samples)


def ingestion_counters(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return telemetry.ingestion_counters(t.analysis_reports, t.biomarker_results)


def volume_over_time(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return telemetry.volume_over_time(t.analysis_reports, t.biomarker_results)


# --- data quality ----------------------------------------------------------------

OPERATIONAL = ["patients", "analysis_reports", "biomarker_results", "biomarker_thresholds", "red_flag_thresholds", "recommendations"]


def _operational(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in OPERATIONAL}


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_constraints(_operational(_tables(spark, base)))


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique_keys(_operational(_tables(spark, base)))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_foreign_keys(_operational(_tables(spark, base)))


def load_with_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Load the operational tables under their constraints; returns loaded and refused rows per table."""
    return loading.load_tables(spark, _operational(_tables(spark, base)), store.new_run(fresh_dir(spark, "loaded")))


# --- lifecycle -------------------------------------------------------------------

# Fixed evaluation time of the update and retention jobs over the sample tables.
AS_OF = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)
PSEUDONYM_SALT = "lab-salt-01"


def cascade_delete_patients(spark: SparkSession, base: str) -> DataFrame:
    """Erase requested patients with their reports and results into a fresh run; returns per-table counts."""
    t = _tables(spark, base)
    marked = lifecycle.mark_erased(t.patient_updates, t.patients, t.analysis_reports, t.biomarker_results)
    return lifecycle.write_remaining(spark, marked, store.new_run(fresh_dir(spark, "erasure")))


def retire_inactive_rules(spark: SparkSession, base: str) -> DataFrame:
    """Delete retired rules and their recommendations into a fresh run; returns per-table counts."""
    t = _tables(spark, base)
    kept = lifecycle.retire_inactive_rules(t.biomarker_thresholds, t.recommendations)
    run = store.new_run(fresh_dir(spark, "rules"))
    store.write_tables(run, kept)
    store.publish(spark, run)

    def counts(name: str) -> DataFrame:
        left = spark.read.parquet(f"{run}/{name}").agg(F.count("*").alias("remaining"))
        before = getattr(t, name).select(F.count("*")).scalar()
        return left.select(F.lit(name).alias("table_name"), (before - F.col("remaining")).alias("deleted"), "remaining")

    return counts("biomarker_thresholds").unionByName(counts("recommendations"))


def update_patients_with_touch(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    out = f"{fresh_dir(spark, 'patients')}/patients"
    lifecycle.update_patients(t.patient_updates, t.patients, AS_OF).write.parquet(out)
    return spark.read.parquet(out)


def update_thresholds_with_touch(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    out = f"{fresh_dir(spark, 'thresholds')}/biomarker_thresholds"
    lifecycle.update_thresholds(t.rule_sheet, t.biomarker_thresholds, AS_OF).write.parquet(out)
    return spark.read.parquet(out).select(
        "id", "name", "unit", "category", "optimal_min", "optimal_max", "lab_ref_min", "lab_ref_max", "priority", "is_active", "updated_at"
    )


def dim_patient_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each patient's cohort attributes, with the reports stored while it held."""
    t = _tables(spark, base)
    versions = _staged(spark, lifecycle.patient_versions(t.patient_updates, t.patients), "patient-history")
    return lifecycle.reports_per_version(versions, t.analysis_reports)


def deidentified_release(spark: SparkSession, base: str) -> DataFrame:
    """Report scores for research, in groups of at least five patients, written as a table of their own."""
    t = _tables(spark, base)
    return _staged(spark, lifecycle.deidentified_release(t.patients, t.analysis_reports), "release")


def retention_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Objects split into kept and expired, written as two outputs; each reads only its own days."""
    t = _tables(spark, base)
    run = fresh_dir(spark, "retention")
    manifest = lifecycle.store_by_day(t.object_manifest, f"{run}/manifest")
    for name, objects in lifecycle.retention_sweep(manifest, AS_OF, days=1).items():
        objects.write.parquet(f"{run}/{name}")
    return spark.read.schema(objects.schema).parquet(f"{run}/kept", f"{run}/expired")


def pseudonymise_patients(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.pseudonymise_patients(_tables(spark, base).patients, PSEUDONYM_SALT)


# --- rule catalogue ----------------------------------------------------------------


def merge_rule_sheet_thresholds(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return catalog.merge_rule_sheet_thresholds(t.rule_sheet, t.biomarker_thresholds, AS_OF)


def merge_rule_sheet_red_flags(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return catalog.merge_rule_sheet_red_flags(t.rule_sheet, t.red_flag_thresholds, AS_OF)


def default_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return catalog.default_recommendations(t.biomarker_thresholds, t.recommendations, AS_OF).select(
        "biomarker_id", "type", "condition", "is_active", "description", "product_name"
    )


def refresh_rule_catalog(
    spark: SparkSession,
    sheet: DataFrame,
    thresholds: DataFrame,
    red_flags: DataFrame,
    recommendations: DataFrame,
    out_base: str,
    now: dt.datetime = AS_OF,
) -> tuple[str, DataFrame]:
    """Merge the sheet into all three rule tables and publish them together.

    Returns the run folder and rows inserted per table. Running it again on
    the published tables inserts nothing.
    """
    new_rules = catalog.new_threshold_rows(sheet, thresholds, now)
    merged_rules = thresholds.unionByName(new_rules)
    new_flags = catalog.new_red_flag_rows(sheet, red_flags, now)
    new_recs = catalog.default_recommendations(merged_rules, recommendations, now)
    run = store.new_run(out_base)
    store.write_tables(
        run,
        {
            "biomarker_thresholds": merged_rules,
            "red_flag_thresholds": red_flags.unionByName(new_flags),
            "recommendations": recommendations.unionByName(new_recs),
        },
    )
    written = {n: spark.read.parquet(f"{run}/{n}") for n in ("biomarker_thresholds", "red_flag_thresholds", "recommendations")}
    inserted = spark.range(1).select(
        F.inline(
            F.array(
                F.struct(F.lit("biomarker_thresholds").alias("table_name"), (written["biomarker_thresholds"].select(F.count(F.lit(1))).scalar() - thresholds.select(F.count(F.lit(1))).scalar()).alias("rows_inserted")),
                F.struct(F.lit("red_flag_thresholds").alias("table_name"), (written["red_flag_thresholds"].select(F.count(F.lit(1))).scalar() - red_flags.select(F.count(F.lit(1))).scalar()).alias("rows_inserted")),
                F.struct(F.lit("recommendations").alias("table_name"), (written["recommendations"].select(F.count(F.lit(1))).scalar() - recommendations.select(F.count(F.lit(1))).scalar()).alias("rows_inserted")),
            )
        )
    )
    inserted.write.parquet(f"{run}/_inserted")
    store.publish(spark, run)
    return run, spark.read.parquet(f"{run}/_inserted")


def rule_catalog_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    _, inserted = refresh_rule_catalog(
        spark, t.rule_sheet, t.biomarker_thresholds, t.red_flag_thresholds, t.recommendations, fresh_dir(spark, "rules")
    )
    return inserted


# --- streams ---------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fresh_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def ingest_submissions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the submissions read as a file stream; returns the receipts committed by all micro-batches."""
    apply_defaults(spark)
    out, checkpoint = _stream_dirs(spark, "ingest-stream")
    stream_ingest.run_ingest_stream(spark, read_stream(spark, base, "submissions"), base, base, out, checkpoint)
    return stream_ingest.stream_receipts(spark, out)


def _complete(spark: SparkSession, query: DataFrame, label: str, transform=None) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, label)
    # These totals remember every row ever seen, so their state must not live in memory.
    with disk_backed_state(spark):
        sink.run_to_completion(query, checkpoint, sink.batch_writer(out, transform), "complete")
    return sink.read_last_batch(spark, out)


def _updates(spark: SparkSession, query: DataFrame, label: str, keys: list[str]) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, label)
    sink.run_to_completion(query, checkpoint, sink.batch_writer(out), "update")
    return sink.read_latest_per_key(spark, out, keys)


def request_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    return _complete(spark, stream_requests.request_counts_stream(read_stream(spark, base, "request_log")), "request-counts")


def latency_histogram_stream(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    query = stream_requests.latency_histogram_stream(read_stream(spark, base, "request_log"))
    return _complete(spark, query, "latency-histogram", stream_requests.explode_histogram)


def request_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    query = stream_requests.request_slots_stream(read_stream(spark, base, "request_log"))
    return telemetry.rate_windows(_updates(spark, query, "request-rate", ["slot", "path"]))


def latency_quantile_stream(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    query = stream_requests.latency_slots_stream(read_stream(spark, base, "request_log"))
    return telemetry.quantile_windows(_updates(spark, query, "latency-quantile", ["slot", "path"]))


def ingestion_counters_stream(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    query = stream_counters.ingestion_counters_stream(
        read_stream(spark, base, "analysis_reports"), read_stream(spark, base, "biomarker_results")
    )
    return _complete(spark, query, "ingestion-counters")


# --- further analyses --------------------------------------------------------------


def patient_erasure_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per erased patient, the report and result rows the erasure removes, for the erasure record."""
    t = _tables(spark, base)
    return lifecycle.erasure_audit(t.patient_updates, t.patients, t.analysis_reports, t.biomarker_results)


def biomarker_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly results, mean value and below-optimal share per biomarker, for trend charts."""
    t = _tables(spark, base)
    return reporting.biomarker_monthly_trend(t.biomarker_results, t.analysis_reports)


def biological_risk_score(spark: SparkSession, base: str) -> DataFrame:
    """Per-patient risk score: own below-optimal shares weighted by population deficiency frequencies."""
    t = _tables(spark, base)
    return reporting.biological_risk_score(t.biomarker_results, t.analysis_reports, t.biomarker_thresholds)


def deficiency_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Below-optimal share per biomarker within each age band and sex, from the measurement facts."""
    t = _tables(spark, base)
    facts = wh.measurement_fact_counts(t.biomarker_results, t.analysis_reports, t.patients)
    return reporting.deficiency_by_cohort(facts, t.analysis_reports, t.patients, t.biomarker_thresholds)
