"""Lifecycle jobs: erasure with cascade, touched updates, retention and pseudonyms.

Each job writes its new table versions to a fresh run folder and never over
a path that the same plan reads; the warehouse follows at its next refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from labstar.functions.calendar import age_band
from labstar.functions.numeric import round4
from labstar.functions.privacy import pseudonym
from labstar.operators.rows import broadcast_if_small, once_per_id
from labstar.sources import store


def erased_patient_ids(updates: DataFrame, patients: DataFrame) -> DataFrame:
    """Ids of existing patients named by a DELETE request (any case, any time)."""
    named = updates.filter(F.upper("op") == "DELETE").select(F.col("patient_id").alias("id")).distinct()
    return named.join(patients.select("id"), "id", "left_semi")


def mark_erased(updates: DataFrame, patients: DataFrame, reports: DataFrame, results: DataFrame) -> dict[str, DataFrame]:
    """The rows of patients, reports and results with ``erased``: whether the erasure takes them.

    Reports go with their patient and results with their report; reports with
    a NULL or unknown patient stay. Erased patient ids are broadcast when the
    request table is small enough; erased report ids come from the data and
    are left to AQE's runtime join choice.
    """

    def mark(rows: DataFrame, key: str, gone: DataFrame) -> DataFrame:
        marked = rows.join(gone.select(F.col("id").alias(key), F.lit(True).alias("erased")), key, "left")
        return marked.select(*rows.columns, F.coalesce("erased", F.lit(False)).alias("erased"))

    erased = broadcast_if_small(erased_patient_ids(updates, patients), bound_by=updates)
    marked_reports = mark(reports, "patient_id", erased)
    return {
        "patients": mark(patients, "id", erased),
        "analysis_reports": marked_reports,
        "biomarker_results": mark(results, "report_id", marked_reports.where("erased").select("id").distinct()),
    }


def write_remaining(spark: SparkSession, marked: dict[str, DataFrame], run: str) -> DataFrame:
    """Publish the tables without their erased rows; returns rows deleted and remaining per table.

    The rows are counted while they are written, so each table's joins run once.
    """
    counts = []
    for name, rows in marked.items():
        seen = Observation(name)
        observed = rows.observe(seen, F.count_if("erased").alias("deleted"), F.count_if(~F.col("erased")).alias("remaining"))
        store.write_tables(run, {name: observed.where("NOT erased").drop("erased")})
        counts.append((name, seen.get.get("deleted", 0), seen.get.get("remaining", 0)))
    spark.createDataFrame(counts, "table_name STRING, deleted BIGINT, remaining BIGINT").write.parquet(f"{run}/_summary")
    store.publish(spark, run)
    return spark.read.parquet(f"{run}/_summary")


def erasure_audit(updates: DataFrame, patients: DataFrame, reports: DataFrame, results: DataFrame) -> DataFrame:
    """The erasure record: per erased patient, the report and result rows removed.

    One row per existing patient named by a DELETE request, with zero counts
    when the patient has no reports; the sums over all patients equal the
    deleted counts of ``cascade_delete``. Results are first reduced to those of
    erased reports by a semi-join: the erased reports are usually few, and AQE
    broadcasts them from their measured size, making the reduction a map-side
    filter; otherwise it splits a hot report's partition at run time. The
    survivors are counted per report with map-side partial aggregates before
    the patients attach.
    """
    erased = erased_patient_ids(updates, patients).withColumnRenamed("id", "patient_id")
    gone = reports.join(broadcast_if_small(erased, bound_by=updates), "patient_id", "left_semi").select(
        F.col("id").alias("report_id"), "patient_id"
    )
    report_rows = gone.groupBy("patient_id").agg(F.count(F.lit(1)).alias("report_rows_removed"))
    per_report = (
        results.select("report_id")
        .join(gone.select("report_id"), "report_id", "left_semi")
        .groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    result_rows = (
        per_report.join(gone.distinct(), "report_id")
        .groupBy("patient_id")
        .agg(F.sum("rows").alias("result_rows_removed"))
    )
    return (
        erased.join(report_rows, "patient_id", "left")
        .join(result_rows, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("report_rows_removed", F.lit(0)).alias("report_rows_removed"),
            F.coalesce("result_rows_removed", F.lit(0)).alias("result_rows_removed"),
        )
    )


def retire_inactive_rules(thresholds: DataFrame, recommendations: DataFrame) -> dict[str, DataFrame]:
    """Both tables without the rules whose is_active is false and without their recommendations.

    A NULL is_active does not retire a rule; recommendations of unknown rules stay.
    """
    retired = thresholds.where("NOT is_active").select(F.col("id").alias("biomarker_id"))
    return {
        "biomarker_thresholds": thresholds.where("is_active IS NOT FALSE"),
        "recommendations": recommendations.join(retired, "biomarker_id", "left_anti").select(recommendations.columns),
    }


def valid_age(age: F.Column) -> F.Column:
    return age.isNull() | age.between(0, 120)


def valid_sex(sex: F.Column) -> F.Column:
    return sex.isNull() | sex.isin("M", "F")


def accepted_changes(updates: DataFrame) -> DataFrame:
    """Changes with valid values; erasures are no changes."""
    return updates.filter((F.upper("op") == "UPDATE") & valid_age(F.col("age")) & valid_sex(F.col("sex")))


def patient_versions(updates: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per version of each remaining patient's cohort attributes, and when it held.

    Version 1 has the stored attributes and no start. A change begins a new version
    if it alters the age band, the sex or the segment; of several at one time the greatest counts.
    """
    values = ("age", "sex", "segment")
    remaining = patients.join(erased_patient_ids(updates, patients), "id", "left_anti")
    stored = remaining.select(F.col("id").alias("patient_id"), F.lit(None).cast("timestamp").alias("valid_from"), *values)
    changes = accepted_changes(updates).join(stored.select("patient_id"), "patient_id", "left_semi")
    changes = changes.groupBy("patient_id", F.col("changed_at").alias("valid_from")).agg(F.max(F.struct(*values)).alias("u"))
    rows = stored.unionByName(changes.select("patient_id", "valid_from", "u.*"))
    rows = rows.select("patient_id", "valid_from", age_band(F.col("age")).alias("age_band"), "sex", "segment")
    order = Window.partitionBy("patient_id").orderBy("valid_from")
    state = F.struct("age_band", "sex", "segment")
    begins = F.col("valid_from").isNull() | ~state.eqNullSafe(F.lag(state).over(order))
    versions = rows.withColumn("begins", begins).where("begins")
    return versions.select(
        "patient_id",
        F.row_number().over(order).alias("version"),
        "age_band",
        "sex",
        "segment",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def reports_per_version(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """The versions with the number of reports that were stored while each held.

    Versions and report times are put in one order per patient, so each report meets its version
    without being compared with all of them."""
    stored = reports.groupBy("patient_id", F.col("created_at").alias("at")).agg(F.count("*").alias("n"))
    starts = versions.select("patient_id", F.col("valid_from").alias("at"), "version", F.lit(0).alias("n"))
    order = Window.partitionBy("patient_id").orderBy("at", F.col("version").isNull())
    events = starts.unionByName(stored.withColumn("version", F.lit(None).cast("int")))
    placed = events.withColumn("version", F.last("version", ignorenulls=True).over(order)).where("version IS NOT NULL")
    counted = placed.groupBy("patient_id", "version").agg(F.sum("n").alias("reports"))
    return versions.join(counted, ["patient_id", "version"]).select(*versions.columns, "reports")


def deidentified_release(patients: DataFrame, reports: DataFrame, k: int = 5) -> DataFrame:
    """Report scores by cohort and month, without groups of fewer than k patients.

    A patient of a smaller group is released as 'other', and not at all if even those are
    fewer than k."""
    group = ["age_band", "sex", "segment"]
    tested = patients.join(reports.select(F.col("patient_id").alias("id")).distinct(), "id", "left_semi")
    tested = tested.select("id", F.struct(age_band(F.col("age")).alias("age_band"), "sex", "segment").alias("own"))
    sizes = tested.groupBy("own").agg(F.count("*").alias("n"))
    n_rare = sizes.where(F.col("n") < k).agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    other = F.struct(*[F.lit("other").alias(c) for c in group])
    shown = sizes.where((F.col("n") >= k) | (n_rare >= k))
    shown = shown.select("own", F.when(F.col("n") >= k, F.col("own")).otherwise(other).alias("shown"))
    named = tested.join(shown, "own").select(F.col("id").alias("patient_id"), "shown")
    return reports.join(named, "patient_id").select(
        *[f"shown.{c}" for c in group],
        F.date_format("report_date", "yyyy-MM").alias("month"),
        "optimality_score",
        "biological_age",
        "red_flag_count",
    )


def update_patients(updates: DataFrame, patients: DataFrame, now: dt.datetime) -> DataFrame:
    """Patients after erasures and updates; every matched patient gets updated_at = now.

    The latest accepted change per patient sets age, sex and segment, NULLs
    included. Changes picked by an aggregate over (changed_at, values), so a
    patient with very many changes is reduced map-side.
    """
    erased = erased_patient_ids(updates, patients)
    remaining = patients.join(erased, "id", "left_anti")
    accepted = accepted_changes(updates).join(remaining.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    latest = accepted.groupBy(F.col("patient_id").alias("id")).agg(
        F.max(F.struct("changed_at", "age", "sex", "segment")).alias("u")
    )
    joined = remaining.join(latest, "id", "left")
    matched = F.col("u").isNotNull()
    return joined.select(
        "id",
        "pseudonym",
        F.when(matched, F.col("u.age")).otherwise(F.col("age")).alias("age"),
        F.when(matched, F.col("u.sex")).otherwise(F.col("sex")).alias("sex"),
        F.when(matched, F.col("u.segment")).otherwise(F.col("segment")).alias("segment"),
        "created_at",
        F.when(matched, F.lit(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def update_thresholds(sheet: DataFrame, thresholds: DataFrame, now: dt.datetime) -> DataFrame:
    """Rules after applying the sheet's latest line per name; matched rules get updated_at = now."""
    last = sheet.groupBy("name").agg(
        F.max(F.struct("line_no", "unit", "category", "optimal_min", "optimal_max", "lab_min", "lab_max", "priority")).alias("s")
    )
    accepted = last.filter(F.col("s.priority").isNull() | F.col("s.priority").between(1, 5))
    joined = thresholds.join(broadcast_if_small(accepted, bound_by=sheet), "name", "left")
    m = F.col("s").isNotNull()

    def pick(new: F.Column, old: str) -> F.Column:
        return F.when(m, new).otherwise(F.col(old))

    return joined.select(
        "id",
        "name",
        pick(F.col("s.unit"), "unit").alias("unit"),
        pick(F.col("s.category"), "category").alias("category"),
        pick(round4(F.col("s.optimal_min")), "optimal_min").alias("optimal_min"),
        pick(round4(F.col("s.optimal_max")), "optimal_max").alias("optimal_max"),
        pick(round4(F.col("s.lab_min")), "lab_ref_min").alias("lab_ref_min"),
        pick(round4(F.col("s.lab_max")), "lab_ref_max").alias("lab_ref_max"),
        pick(F.col("s.priority"), "priority").alias("priority"),
        "is_active",
        F.when(m, F.lit(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        "evidence",
        "version",
        "created_at",
    )


def store_by_day(manifest: DataFrame, path: str) -> DataFrame:
    """The manifest stored with one folder per day of creation, so that a sweep skips whole days."""
    by_day = manifest.withColumn("day", F.to_date("created_at"))
    by_day.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    return manifest.sparkSession.read.schema(by_day.schema).parquet(path)


def retention_sweep(manifest: DataFrame, as_of: dt.datetime, days: int = 1) -> dict[str, DataFrame]:
    """One row per object, split into ``kept`` and ``expired``.

    An object expires when created_at + days <= as_of, so one exactly that old is expired.
    The manifest is stored by day: only objects of the last day that expires are judged by
    their time, and neither part reads the days of the other.
    """
    last = as_of - dt.timedelta(days=days)
    day, old = F.col("day"), F.col("created_at") <= F.lit(last)
    parts = {"kept": (day >= F.lit(last.date())) & ~old, "expired": (day <= F.lit(last.date())) & old}
    return {
        name: once_per_id(manifest.where(part).select("object_id", "created_at", "size_bytes"), "object_id").withColumn(
            "expired", F.lit(name == "expired")
        )
        for name, part in parts.items()
    }


def pseudonymise_patients(patients: DataFrame, salt: str) -> DataFrame:
    return patients.select("id", pseudonym(F.col("id"), salt).alias("pseudonym"))
