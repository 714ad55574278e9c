"""Submission ingest: validate, attach rules, classify, red-flag, score, store.

A submission row carries one report header and its whole measurement list,
so a report never spans two batches. The steps are:

1. one submission per report_id (earliest received_at wins), skipping ids
   already stored;
2. the subject check: a report for an unknown patient needs a valid subject
   (age 0..120, sex M or F; NULL passes);
3. measurements are exploded and joined to the broadcast rule table; values
   without an active rule, with a NULL name or with magnitude 10^8 or more
   are dropped (and quarantined with a reason);
4. kept values are classified on decimal(12,4) against the effective band and
   red-flagged against the combined safety bounds;
5. per report: result count, red flags and the half-even optimality score;
   a report with nothing kept is rejected.

Result ids derive from the report id, the position in the list and the
submitted measurement id: unique per stored row even when a submitted
measurement id recurs in another report, and identical when a submission is
replayed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.functions.classify import MEASURE, OPTIMAL, VALUE_LIMIT, optimality_status, red_flag
from labstar.functions.ids import stable_id
from labstar.functions.numeric import percent_half_even
from labstar.operators.rows import distinct_rows
from labstar.operators.rules import active_rules, classification_rules, explode_measurements
from labstar.plans.quality import check_constraints, require_valid
from labstar.sources import store

SUBMISSION_COLUMNS = [
    "report_id", "patient_id", "patient", "lab_name", "report_date", "received_at",
    "biological_age", "extraction_confidence", "measurements",
]


def valid_subject(subject: F.Column) -> F.Column:
    """A subject struct that passes the age and sex checks (NULL fields pass)."""
    age = subject.getField("age")
    sex = subject.getField("sex")
    return subject.isNotNull() & (age.isNull() | age.between(0, 120)) & (sex.isNull() | sex.isin("M", "F"))


def first_per_report(submissions: DataFrame) -> DataFrame:
    """One submission per report_id: the earliest received_at wins; ties fall to the
    smallest row, so the choice is deterministic. An aggregate, not a window, so
    a report id replayed very often is reduced map-side."""
    rest = [c for c in SUBMISSION_COLUMNS if c not in ("report_id", "received_at")]
    first = submissions.groupBy("report_id").agg(F.min(F.struct("received_at", *rest)).alias("s"))
    return first.select("report_id", *[F.col(f"s.{c}").alias(c) for c in ["received_at", *rest]]).select(*SUBMISSION_COLUMNS)


def with_subject_check(submissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds ``known_patient`` and ``subject_ok`` to each submission."""
    known = patients.select(F.col("id").alias("patient_id")).distinct().withColumn("known_patient", F.lit(True))
    joined = submissions.join(known, "patient_id", "left")
    known_col = F.coalesce(F.col("known_patient"), F.lit(False))
    ok = F.col("patient_id").isNull() | known_col | valid_subject(F.col("patient"))
    return joined.withColumn("known_patient", known_col).withColumn("subject_ok", ok)


def classified_measurements(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """Every measurement with its rule, keep decision, reject reason and classification."""
    measured = explode_measurements(submissions)
    matched = measured.join(
        rules.withColumnRenamed("name", "biomarker_name").withColumn("has_rule", F.lit(True)),
        "biomarker_name",
        "left",
    )
    has_rule = F.col("biomarker_name").isNotNull() & F.coalesce(F.col("has_rule"), F.lit(False))
    in_range = F.col("value").isNull() | (F.abs(F.col("value")) < F.lit(float(VALUE_LIMIT)))
    stored_value = F.col("value").try_cast(MEASURE)
    reason = F.when(~has_rule, F.lit("unknown_biomarker")).when(~in_range, F.lit("value_out_of_range"))
    return matched.select(
        "report_id",
        "received_at",
        "position",
        "measurement_id",
        "biomarker_name",
        "value",
        stored_value.alias("stored_value"),
        "rule_unit",
        (has_rule & in_range).alias("kept"),
        reason.alias("reason"),
        optimality_status(stored_value, F.col("effective_min"), F.col("effective_max")).alias("optimality_status"),
        red_flag(stored_value, F.col("red_flag_low"), F.col("red_flag_high")).alias("is_red_flag"),
    )


def result_rows(accepted: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored result rows for the kept measurements of accepted submissions."""
    heads = accepted.select("report_id", "received_at", "measurements")
    return classified_measurements(heads, rules).filter("kept").select(
        stable_id("result", F.col("report_id"), F.col("position"), F.col("measurement_id")).alias("id"),
        "report_id",
        "biomarker_name",
        F.col("stored_value").alias("value"),
        F.col("rule_unit").alias("unit"),
        F.lit(None).cast("string").alias("lab_status"),
        "optimality_status",
        "is_red_flag",
        F.col("received_at").alias("created_at"),
    )


def report_totals(results: DataFrame) -> DataFrame:
    """Per report: kept results, red flags and the half-even optimality score."""
    agg = results.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("biomarkers"),
        F.count_if(F.col("is_red_flag")).alias("red_flags"),
        F.count_if(F.col("optimality_status") == OPTIMAL).alias("optimal"),
    )
    return agg.withColumn("optimality_score", percent_half_even(F.col("optimal"), F.col("biomarkers"), 2, 5))


def report_rows(accepted: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored report headers; only submissions with at least one kept result.

    Counts beyond the header's smallint columns are stored as NULL there; the int
    columns results_stored and red_flags_stored beside them always hold the exact counts."""
    return accepted.join(totals, "report_id").select(
        F.col("report_id").alias("id"),
        "patient_id",
        "lab_name",
        "report_date",
        F.col("biomarkers").try_cast("smallint").alias("total_biomarkers"),
        "optimality_score",
        "biological_age",
        (F.col("red_flags") > 0).alias("has_red_flags"),
        F.col("red_flags").try_cast("smallint").alias("red_flag_count"),
        "extraction_confidence",
        F.col("received_at").alias("created_at"),
        F.col("biomarkers").cast("int").alias("results_stored"),
        F.col("red_flags").cast("int").alias("red_flags_stored"),
    )


def receipts(accepted: DataFrame, totals: DataFrame) -> DataFrame:
    """One receipt per accepted report."""
    return accepted.join(totals, "report_id").select(
        "report_id",
        "lab_name",
        "optimality_score",
        "biological_age",
        F.col("red_flags").cast("int").alias("red_flags"),
        F.col("biomarkers").cast("int").alias("biomarkers"),
    )


def new_patient_rows(submissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Subjects first seen in submissions, to insert into patients; existing patients win.

    Per patient id the earliest submission wins, on a tie the smallest subject. A
    winner is dropped for an invalid age or sex, or for a pseudonym that is missing,
    over-long or held by a stored patient. Of the winners left that share a
    pseudonym only the earliest is inserted, on a tie the smallest id, so a
    subject that is not inserted never holds a pseudonym.
    """
    known = patients.select(F.col("id").alias("patient_id"))
    candidates = submissions.filter(F.col("patient").isNotNull() & F.col("patient_id").isNotNull()).join(
        known, "patient_id", "left_anti"
    )
    subject = F.struct(*[F.col(f"patient.{c}").alias(c) for c in ("pseudonym", "age", "sex", "segment")])
    winners = candidates.groupBy("patient_id").agg(F.min(F.struct("received_at", subject.alias("patient"))).alias("c"))
    pseudonym = F.col("c.patient.pseudonym")
    valid = winners.filter(valid_subject(F.col("c.patient")) & (F.length(pseudonym) <= 40))
    taken = patients.select("pseudonym").filter(F.col("pseudonym").isNotNull())
    free = valid.withColumn("pseudonym", pseudonym).join(taken, "pseudonym", "left_anti")
    first = free.groupBy("pseudonym").agg(F.min(F.struct("c.received_at", "patient_id", "c.patient")).alias("f"))
    return first.select(
        F.col("f.patient_id").alias("id"),
        "pseudonym",
        F.col("f.patient.age").alias("age"),
        F.col("f.patient.sex").alias("sex"),
        F.col("f.patient.segment").alias("segment"),
        F.col("f.received_at").alias("created_at"),
        F.col("f.received_at").alias("updated_at"),
    )


def quarantine(submissions: DataFrame, rules: DataFrame, patients: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Every rejected submission and measurement of distinct submission rows, with its reason."""
    rows = distinct_rows(submissions)
    stored = stored_ids.select(F.col("id").alias("report_id")).distinct().withColumn("stored", F.lit(True))
    checked = with_subject_check(rows, patients).join(stored, "report_id", "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False))
    )
    # Each distinct row is judged on its own: tag it so its measurements stay with it.
    tagged = checked.withColumn("row_tag", F.xxhash64(*[F.col(c) for c in SUBMISSION_COLUMNS]))
    return _quarantine_rows(tagged, rules)


def _quarantine_rows(tagged: DataFrame, rules: DataFrame) -> DataFrame:
    exploded = tagged.select(
        "report_id", "row_tag", "stored", "patient_id", "known_patient", "subject_ok",
        F.posexplode("measurements").alias("position", "m"),
    )
    r = rules.select(F.col("name").alias("rule_name")).withColumn("has_rule", F.lit(True))
    judged = exploded.join(r, F.col("m.biomarker_name") == F.col("rule_name"), "left")
    name = F.col("m.biomarker_name")
    value = F.col("m.value")
    has_rule = name.isNotNull() & F.coalesce(F.col("has_rule"), F.lit(False))
    in_range = value.isNull() | (F.abs(value) < F.lit(float(VALUE_LIMIT)))
    judged = judged.withColumn(
        "reason", F.when(~has_rule, F.lit("unknown_biomarker")).when(~in_range, F.lit("value_out_of_range"))
    ).withColumn("kept", has_rule & in_range)
    measurement_rows = judged.filter(~F.col("stored") & F.col("reason").isNotNull()).select(
        "report_id", F.col("m.id").alias("measurement_id"), "reason"
    )
    kept_per_row = judged.groupBy("report_id", "row_tag").agg(F.count_if("kept").alias("kept_count"))
    heads = tagged.join(kept_per_row, ["report_id", "row_tag"], "left").withColumn("kept_count", F.coalesce(F.col("kept_count"), F.lit(0)))
    reason = (
        F.when(F.col("stored"), F.lit("already_stored"))
        .when(~F.col("subject_ok"), F.lit("invalid_subject"))
        .when(F.col("kept_count") == 0, F.lit("no_matched_measurement"))
    )
    submission_rows = heads.select("report_id", F.lit(None).cast("string").alias("measurement_id"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return measurement_rows.unionByName(submission_rows).distinct()


@dataclass
class IngestPlan:
    """Lazy frames of one ingest; results, headers and new patients derive from
    the accepted submissions, so a writer can stage those once and rebuild the
    rest on top of the staged rows (``with_accepted``)."""

    accepted: DataFrame
    rules: DataFrame
    patients: DataFrame
    quarantine: DataFrame

    @property
    def results(self) -> DataFrame:
        return result_rows(self.accepted, self.rules)

    @property
    def new_patients(self) -> DataFrame:
        return new_patient_rows(self.accepted, self.patients)

    @property
    def reports(self) -> DataFrame:
        return report_rows(self.accepted, report_totals(self.results))

    @property
    def receipts(self) -> DataFrame:
        return receipts(self.accepted, report_totals(self.results))

    def with_accepted(self, accepted: DataFrame) -> "IngestPlan":
        return IngestPlan(accepted=accepted, rules=self.rules, patients=self.patients, quarantine=self.quarantine)


def plan_ingest(
    submissions: DataFrame,
    thresholds: DataFrame,
    red_flags: DataFrame,
    patients: DataFrame,
    stored_reports: DataFrame,
    added_patients: DataFrame | None = None,
) -> IngestPlan:
    """Builds the ingest of a batch of submissions; fails when no rule is active.

    ``added_patients`` are subjects that earlier batches of the same ingest
    added: they are not inserted again, but they make no submission valid."""
    if not active_rules(thresholds).take(1):
        raise ValueError("no active biomarker rule: refusing to ingest")
    rules = classification_rules(thresholds, red_flags)
    picked = first_per_report(submissions)
    fresh = picked.join(stored_reports.select(F.col("id").alias("report_id")), "report_id", "left_anti")
    accepted = with_subject_check(fresh, patients).filter("subject_ok").select(*SUBMISSION_COLUMNS)
    return IngestPlan(
        accepted=accepted,
        rules=rules,
        patients=patients if added_patients is None else patients.unionByName(added_patients),
        quarantine=quarantine(submissions, rules, patients, stored_reports),
    )


INGEST_TABLES = ("biomarker_results", "analysis_reports", "receipts", "patients", "quarantine")


def write_ingest(
    spark: SparkSession, plan: IngestPlan, path_for: Callable[[str], str], mode: str = "errorifexists"
) -> dict[str, DataFrame]:
    """Write one ingest. The accepted submissions are staged first (one pass of
    the per-report pick, stored-id and subject joins); results, headers and new
    patients are then built on the staged rows, headers from the *written*
    results. ``path_for(table)`` names each output folder; the staging folder
    is removed at the end. Returns the written tables read back."""
    staging = path_for("_staging")
    plan.accepted.write.mode("overwrite").parquet(staging)
    staged = plan.with_accepted(spark.read.parquet(staging))
    staged.results.write.mode(mode).parquet(path_for("biomarker_results"))
    results = spark.read.parquet(path_for("biomarker_results"))
    totals = report_totals(results)
    report_rows(staged.accepted, totals).write.mode(mode).parquet(path_for("analysis_reports"))
    receipts(staged.accepted, totals).write.mode(mode).parquet(path_for("receipts"))
    stored = spark.read.parquet(path_for("analysis_reports")).select(F.col("id").alias("report_id"))
    # Only subjects of stored reports compete for pseudonyms.
    reported = staged.with_accepted(staged.accepted.join(stored, "report_id", "left_semi"))
    reported.new_patients.write.mode(mode).parquet(path_for("patients"))
    plan.quarantine.write.mode(mode).parquet(path_for("quarantine"))
    store.remove_own(spark, staging)
    return {name: spark.read.parquet(path_for(name)) for name in INGEST_TABLES}


def ingest_to_run(spark: SparkSession, plan: IngestPlan, run: str, strict: bool = False) -> dict[str, DataFrame]:
    """Write one ingest as a published run. In strict mode the rows about to be
    stored are checked against the declared constraints first, and any
    violation fails the ingest before anything is written."""
    if strict:
        require_valid(check_constraints({"analysis_reports": plan.reports, "biomarker_results": plan.results, "patients": plan.new_patients}))
    written = write_ingest(spark, plan, lambda name: f"{run}/{name}")
    store.publish(spark, run)
    return written


def duplicate_submissions(submissions: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Report ids sent more than once or already stored, with copies and distinct versions."""
    rows = submissions.groupBy(*SUBMISSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = rows.groupBy("report_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    stored = stored_reports.select(F.col("id").alias("report_id")).distinct().withColumn("s", F.lit(True))
    return (
        per_id.join(stored, "report_id", "left")
        .select("report_id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"), F.coalesce(F.col("s"), F.lit(False)).alias("already_stored"))
        .filter((F.col("copies") > 1) | F.col("already_stored"))
    )


def submission_lateness(submissions: DataFrame) -> DataFrame:
    """Per day of receipt: submissions, late (report date over 30 days back), future-dated, max lag."""
    rows = distinct_rows(submissions).withColumn("received_date", F.to_date("received_at"))
    lag = F.datediff(F.col("received_date"), F.col("report_date"))
    return rows.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(lag > 30).alias("late"),
        F.count_if(F.col("report_date") > F.col("received_date")).alias("future"),
        F.max(lag).alias("max_lag_days"),
    )
