"""Star schema: four dimensions and two facts, rebuilt in full from the operational tables.

Dimensions carry dense surrogate keys (see ``labstar.operators.keys``). Facts
keep only reports of a known patient, compute ``date_key`` instead of joining
the date dimension, copy stored measures, and flag results from their stored
status; the gap uses the *current* band, so a result classified under an older
band can be optimal and still have a gap.

A refresh writes all six tables into one fresh run folder, fact tables
partitioned by report month, and publishes the run atomically.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.functions.calendar import age_band, calendar_columns, date_key, month_start
from labstar.functions.classify import ABOVE, BELOW, OPTIMAL, flag01, optimality_gap
from labstar.operators.keys import FACT_BUCKETS, stored_row_keys, surrogate_keys
from labstar.operators.rows import broadcast_if_small, once_per_id
from labstar.sources import store


def dim_date(reports: DataFrame) -> DataFrame:
    """One row per distinct non-NULL report date (sparse, not a full calendar)."""
    dates = reports.select(F.col("report_date").alias("full_date")).dropna().distinct()
    cal = calendar_columns(F.col("full_date"))
    return dates.select(date_key(F.col("full_date")).alias("date_key"), "full_date", *[c.alias(n) for n, c in cal.items()])


def dim_lab(reports: DataFrame) -> DataFrame:
    """One row per distinct non-NULL lab name, compared exactly."""
    labs = reports.select("lab_name").dropna().distinct()
    return surrogate_keys(labs, ["lab_name"], "lab_key").select("lab_key", "lab_name")


def dim_biomarker(thresholds: DataFrame) -> DataFrame:
    """Every catalogue rule, active or not, with band and priority."""
    keyed = surrogate_keys(thresholds.select("id", "name", "category", "unit", "optimal_min", "optimal_max", "priority"), ["id"], "biomarker_key")
    return keyed.select("biomarker_key", "name", "category", "unit", "optimal_min", "optimal_max", "priority")


def dim_patient(patients: DataFrame) -> DataFrame:
    """Every patient, with exact age replaced by a decade band."""
    rows = patients.select(
        F.col("id").alias("patient_uuid"), "pseudonym", "sex", age_band(F.col("age")).alias("age_band"), "segment"
    )
    return surrogate_keys(rows, ["patient_uuid"], "patient_key").select(
        "patient_key", "patient_uuid", "pseudonym", "sex", "age_band", "segment"
    )


def known_reports(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Reports whose patient_id is a patients id; others never reach the facts."""
    return reports.join(patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")


def report_keys(reports: DataFrame, dim_patient_df: DataFrame, dim_lab_df: DataFrame) -> DataFrame:
    """Report-grain rows of known patients with date, patient and lab keys and stored measures.

    The inner join with the patient dimension is what drops reports of a NULL
    or unknown patient.
    """
    # Lab names come from the data, so no size is proven: AQE picks a broadcast
    # from the measured size at run time, or keeps the shuffle join.
    labs = dim_lab_df
    return (
        reports.join(dim_patient_df.select(F.col("patient_uuid").alias("patient_id"), "patient_key"), "patient_id")
        .join(labs, "lab_name", "left")
        .select(
            F.col("id").alias("analysis_uuid"),
            date_key(F.col("report_date")).alias("date_key"),
            "patient_key",
            "lab_key",
            "optimality_score",
            "biological_age",
            "total_biomarkers",
            "red_flag_count",
            "has_red_flags",
            "extraction_confidence",
            month_start(F.col("report_date")).alias("report_month"),
        )
    )


def fact_analysis(report_rows: DataFrame) -> DataFrame:
    return analysis_columns(surrogate_keys(report_rows, ["analysis_uuid"], "analysis_key", "bigint", FACT_BUCKETS))


def analysis_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "analysis_key",
        "analysis_uuid",
        "date_key",
        "patient_key",
        "lab_key",
        "optimality_score",
        "biological_age",
        "total_biomarkers",
        "red_flag_count",
        "has_red_flags",
        "extraction_confidence",
        "report_month",
    )


def measurement_rows(
    results: DataFrame, report_rows: DataFrame, dim_biomarker_df: DataFrame, rules_bound: DataFrame | None = None
) -> DataFrame:
    """Measurement-grain rows before key assignment: one per stored result (once per id)
    of a known report and a catalogue name, with current-band gap and stored flags."""
    biomarkers = broadcast_if_small(
        dim_biomarker_df.select(
            F.col("name").alias("biomarker_name"), "biomarker_key", F.col("optimal_min").alias("band_min"), F.col("optimal_max").alias("band_max")
        ),
        bound_by=rules_bound,
    )
    reports = report_rows.select(
        F.col("analysis_uuid").alias("report_id"), "date_key", "patient_key", "lab_key", "report_month"
    )
    status = F.col("optimality_status")
    return (
        once_per_id(results.select("id", "report_id", "biomarker_name", "value", "optimality_status", "is_red_flag"))
        .join(reports, "report_id")
        .join(biomarkers, "biomarker_name")
        .select(
            F.col("id").alias("result_id"),
            "date_key",
            "patient_key",
            "biomarker_key",
            "lab_key",
            F.col("report_id").alias("analysis_uuid"),
            "value",
            optimality_gap(F.col("value"), F.col("band_min"), F.col("band_max")).alias("optimality_gap"),
            flag01(status == BELOW).alias("is_below_optimal"),
            flag01(status == ABOVE).alias("is_above_optimal"),
            flag01(status == OPTIMAL).alias("is_optimal"),
            flag01(F.col("is_red_flag")).alias("is_red_flag"),
            "report_month",
        )
    )


def measurement_fact_counts(results: DataFrame, reports: DataFrame, patients: DataFrame) -> DataFrame:
    """The additive measures of the measurement fact, summed per (report, biomarker name).

    Same inclusion rules as ``measurement_rows`` (results once per id, reports of
    a known patient), but results are aggregated per report and name *before*
    the report join: a report holding a large share of all results (one
    biomarker, many readings) collapses map-side to a few rows, so the join
    shuffle carries no hot key. The name filter against the catalogue is left
    to the caller's dimension join.
    """
    stored = once_per_id(results.select("id", "report_id", "biomarker_name", "optimality_status", "is_red_flag"))
    status = F.col("optimality_status")
    per_pair = stored.groupBy("report_id", "biomarker_name").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_if(status == BELOW).alias("is_below_optimal"),
        F.count_if(status == ABOVE).alias("is_above_optimal"),
        F.count_if(status == OPTIMAL).alias("is_optimal"),
        F.count_if(F.coalesce(F.col("is_red_flag"), F.lit(False))).alias("is_red_flag"),
    )
    kept = known_reports(reports, patients).select(F.col("id").alias("report_id"))
    return per_pair.join(kept, "report_id", "left_semi")


def fact_measurement(rows: DataFrame) -> DataFrame:
    return measurement_columns(surrogate_keys(rows, ["result_id"], "measurement_key", "bigint", FACT_BUCKETS))


def measurement_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "measurement_key",
        "date_key",
        "patient_key",
        "biomarker_key",
        "lab_key",
        "analysis_uuid",
        "value",
        "optimality_gap",
        "is_below_optimal",
        "is_above_optimal",
        "is_optimal",
        "is_red_flag",
        "report_month",
    )


@dataclass
class Warehouse:
    dim_date: DataFrame
    dim_lab: DataFrame
    dim_biomarker: DataFrame
    dim_patient: DataFrame
    fact_analysis: DataFrame
    fact_biomarker_measurement: DataFrame
    measurement_rows: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_lab": self.dim_lab,
            "dim_biomarker": self.dim_biomarker,
            "dim_patient": self.dim_patient,
            "fact_analysis": self.fact_analysis,
            "fact_biomarker_measurement": self.fact_biomarker_measurement,
        }


def build_warehouse(reports: DataFrame, results: DataFrame, patients: DataFrame, thresholds: DataFrame) -> Warehouse:
    """The six warehouse tables as one lazy plan over one read of the inputs."""
    d_lab = dim_lab(reports)
    d_patient = dim_patient(patients)
    d_biomarker = dim_biomarker(thresholds)
    rows = report_keys(reports, d_patient, d_lab)
    m_rows = measurement_rows(results, rows, d_biomarker, rules_bound=thresholds)
    return Warehouse(
        dim_date=dim_date(reports),
        dim_lab=d_lab,
        dim_biomarker=d_biomarker,
        dim_patient=d_patient,
        fact_analysis=fact_analysis(rows),
        fact_biomarker_measurement=fact_measurement(m_rows),
        measurement_rows=m_rows,
    )


FACT_PARTITIONS = {"fact_analysis": ["report_month"], "fact_biomarker_measurement": ["report_month"]}


UNIQUE_KEYS = {
    "dim_date": ["date_key"],
    "dim_patient": ["patient_key", "patient_uuid"],
    "dim_biomarker": ["biomarker_key", "name"],
    "dim_lab": ["lab_key", "lab_name"],
    "fact_analysis": ["analysis_key", "analysis_uuid"],
    "fact_biomarker_measurement": ["measurement_key"],
}
DIMENSION_OF = {"date_key": "dim_date", "patient_key": "dim_patient", "lab_key": "dim_lab", "biomarker_key": "dim_biomarker"}
FOREIGN_KEYS = {
    "fact_analysis": ["date_key", "patient_key", "lab_key"],
    "fact_biomarker_measurement": ["date_key", "patient_key", "biomarker_key", "lab_key"],
}


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and violations of every unique and foreign key of the star schema.

    A repeated unique value counts once per surplus row, a foreign value without a
    dimension row once per fact. Facts are counted per key value first, so a key
    that many facts share reaches the dimension join as one row.
    """

    def audit(table: str, column: str, kind: str, values: DataFrame, violations: F.Column) -> DataFrame:
        total = values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), violations)), F.lit(0)).alias("violations"),
        )
        return total.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), "*")

    def values(table: str, column: str) -> DataFrame:
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))

    found = [
        audit(table, column, "unique", values(table, column), F.col("n") - 1)
        for table, columns in UNIQUE_KEYS.items()
        for column in columns
    ]
    for table, columns in FOREIGN_KEYS.items():
        for column in columns:
            known = tables[DIMENSION_OF[column]].select(F.col(column).alias("value"), F.lit(True).alias("known")).distinct()
            missing = F.when(F.col("known").isNull(), F.col("n")).otherwise(0)
            found.append(audit(table, column, "foreign", values(table, column).join(known, "value", "left"), missing))
    return reduce(DataFrame.unionByName, found)


def _by_month(facts: DataFrame) -> DataFrame:
    """Facts dealt by month for a partitioned write; adaptive execution sizes the files."""
    return facts.hint("rebalance", F.col("report_month"))


def audit_counts(spark: SparkSession, run: str) -> DataFrame:
    """Rows per warehouse table of one run, as a DataFrame."""
    frames = [
        store.read_run_table(spark, run, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in ("dim_date", "dim_lab", "dim_biomarker", "dim_patient", "fact_analysis", "fact_biomarker_measurement")
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def full_refresh(
    spark: SparkSession, reports: DataFrame, results: DataFrame, patients: DataFrame, thresholds: DataFrame, base: str,
    strict: bool = False,
) -> tuple[str, DataFrame]:
    """Discard-and-rebuild refresh into a fresh run folder under ``base``.

    Order: dimensions; report-grain fact rows keyed against the *written*
    dimensions; measurement rows keyed against the written report fact and
    biomarker dimension; then the publish marker. Fact rows are staged once
    and numbered by their place in the staged files, so the dense keys cost
    no shuffle of the facts. In strict mode a run with a
    repeated or dangling key is not published. Returns (run folder, audit).
    """
    run = store.new_run(base)
    staging = f"{run}/_staging"
    dims = {
        "dim_date": dim_date(reports),
        "dim_lab": dim_lab(reports),
        "dim_biomarker": dim_biomarker(thresholds),
        "dim_patient": dim_patient(patients),
    }
    store.write_tables(run, dims)
    d = {name: store.read_run_table(spark, run, name) for name in dims}

    report_rows = report_keys(reports, d["dim_patient"], d["dim_lab"])
    report_rows.write.parquet(f"{staging}/fact_analysis")
    staged_reports = spark.read.parquet(f"{staging}/fact_analysis")
    store.write_tables(run, {"fact_analysis": _by_month(analysis_columns(stored_row_keys(staged_reports, "analysis_key")))}, FACT_PARTITIONS)

    keys = store.read_run_table(spark, run, "fact_analysis").select(
        "analysis_uuid", "date_key", "patient_key", "lab_key", "report_month"
    )
    measured = measurement_rows(results, keys, d["dim_biomarker"], rules_bound=thresholds).drop("result_id")
    measured.write.parquet(f"{staging}/fact_biomarker_measurement")
    staged = spark.read.parquet(f"{staging}/fact_biomarker_measurement")
    facts = measurement_columns(stored_row_keys(staged, "measurement_key"))
    store.write_tables(run, {"fact_biomarker_measurement": _by_month(facts)}, FACT_PARTITIONS)
    store.remove_own(spark, staging)

    if strict:
        broken = check_keys(read_run(spark, run)).where("violations > 0").first()
        if broken:
            raise ValueError(f"{broken.violations} {broken.kind} key violations in {broken.table_name}.{broken.column_name}")
    audit = audit_counts(spark, run)
    counts = {r["table_name"]: r["rows"] for r in audit.collect()}
    store.publish(spark, run, {"rows": counts})
    return run, audit


def read_run(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The six tables of one run."""
    return {name: store.read_run_table(spark, run, name) for name in UNIQUE_KEYS}


def read_published(spark: SparkSession, base: str) -> dict[str, DataFrame] | None:
    """The tables of the newest published run under ``base``, or None."""
    run = store.latest_run(spark, base)
    return None if run is None else read_run(spark, run)
