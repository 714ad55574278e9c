"""Semantics on small rows built here: band edges, NULLs, rounding ties, calendar, metrics.

All rule values, patients, reports and requests below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labstar import jobs
from labstar.functions.calendar import age_band, calendar_columns, date_key
from labstar.operators.keys import stored_row_keys
from labstar.plans import catalog, lifecycle, quality, reporting, results, telemetry
from labstar.plans import warehouse as wh
from labstar.plans.ingest import ingest_to_run, plan_ingest
from labstar.session import fresh_dir
from labstar.sources.defaults import append_with_defaults, insert_if_absent, read_append, with_defaults
from labstar.sources.schemas import (
    ANALYSIS_REPORTS,
    BIOMARKER_RESULTS,
    BIOMARKER_THRESHOLDS,
    METRIC_SAMPLES,
    OBJECT_MANIFEST,
    PATIENTS,
    RED_FLAG_THRESHOLDS,
    RECOMMENDATIONS,
    REQUEST_LOG,
    SUBMISSIONS,
)
from labstar.streaming.ingest import StreamIngest, stream_table

D = Decimal
T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

# Invented markers: name, unit, category, optimal min/max, lab min/max, priority, red low/high.
RULES = [
    ("Solarin", "u/L", "Made up", 30, 60, 10, 90, 1, 5, None),
    ("Dulcose", "g/L", "Made up", 4, 8, 3, 10, 1, 2, 12),
    ("Ferrone", "ug/L", "Made up", 25, 75, 12, 140, 2, None, 900),
    ("Flamin", "mg/L", "Made up", 0, 3, 0, 6, 2, None, 20),
]


def dec(x):
    return None if x is None else D(str(x))


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        (f"t{i}", n, u, c, dec(a), dec(b), dec(lm), dec(lx), p, None, "1.0", True, T0, T0)
        for i, (n, u, c, a, b, lm, lx, p, _, _) in enumerate(RULES)
    ]
    rows.append(("t-open", "Open", "u", None, None, None, None, None, 3, None, "1.0", True, T0, T0))
    rows.append(("t-retired", "Retired", "u", "Old", D("1"), D("2"), None, None, 3, None, "1.0", False, T0, T0))
    thresholds = spark.createDataFrame(rows, BIOMARKER_THRESHOLDS)
    flags = spark.createDataFrame(
        [
            (f"f{i}", n, u, dec(lo), dec(hi), "HIGH", f"{n} out of bounds", "test", None, True, T0)
            for i, (n, u, _, _, _, _, _, _, lo, hi) in enumerate(RULES)
            if lo is not None or hi is not None
        ],
        RED_FLAG_THRESHOLDS,
    )
    return thresholds, flags


def result_frame(spark, rows):
    return spark.createDataFrame(
        [(rid, rep, name, dec(v), None, None, status, flag, T0) for rid, rep, name, v, status, flag in rows], BIOMARKER_RESULTS
    )


def test_classification_edges(spark, rules):
    thresholds, flags = rules
    cases = [
        ("Dulcose", "1.999", "BELOW_OPTIMAL", True, "2.001"),
        ("Dulcose", "2", "BELOW_OPTIMAL", False, "2"),
        ("Dulcose", "4", "OPTIMAL", False, "0"),
        ("Dulcose", "8", "OPTIMAL", False, "0"),
        ("Dulcose", "12", "ABOVE_OPTIMAL", False, "4"),
        ("Dulcose", "12.001", "ABOVE_OPTIMAL", True, "4.001"),
        ("Dulcose", None, None, False, "0"),
        ("Ferrone", "1", "BELOW_OPTIMAL", False, "24"),
        ("Flamin", "-0.2", "BELOW_OPTIMAL", False, "0.2"),
        ("Open", "1.5", "ABOVE_OPTIMAL", False, "0"),
    ]
    stored = result_frame(spark, [(f"x{i}", "r", n, v, None, None) for i, (n, v, *_) in enumerate(cases)] + [("x99", "r", "Retired", "15", None, None)])
    got = {r["result_id"]: r for r in results.reclassify_results(stored, thresholds, flags).collect()}
    assert "x99" not in got
    for i, (_, _, status, flag, gap) in enumerate(cases):
        row = got[f"x{i}"]
        assert (row["optimality_status"], row["is_red_flag"], row["optimality_gap"]) == (status, flag, D(gap).quantize(D("0.0001")))


def _warehouse_inputs(spark):
    patients = spark.createDataFrame(
        [("p1", "anon_1", 39, "F", "a", T0, T0), ("p2", "anon_2", None, "M", "b", T0, T0), ("p3", "anon_3", 120, "F", "a", T0, T0)],
        PATIENTS,
    )
    reports = spark.createDataFrame(
        [
            ("r1", "p1", "lab_a", dt.date(2024, 12, 30), 3, D("33.33"), None, True, 1, None, T0),
            ("r2", "p2", None, dt.date(2021, 1, 1), 2, D("50.00"), None, False, 0, None, T0),
            ("r3", None, "lab_b", dt.date(2024, 1, 6), 1, D("0.00"), None, None, 0, None, T0),
        ],
        ANALYSIS_REPORTS,
    )
    stored = result_frame(
        spark,
        [
            ("m1", "r1", "Solarin", "4", "BELOW_OPTIMAL", True),
            ("m2", "r1", "Dulcose", "8", "OPTIMAL", False),
            ("m3", "r1", "Unlisted", "5", "OPTIMAL", False),
            ("m4", "r2", "Solarin", "25", "OPTIMAL", False),
            ("m5", "r2", "Solarin", None, None, None),
            ("m6", "r3", "Solarin", "20", "BELOW_OPTIMAL", False),
        ],
    )
    return patients, reports, stored


def test_warehouse_load_rules(spark, rules):
    thresholds, _ = rules
    thresholds = thresholds.filter(~F.col("name").isin("Open", "Retired"))
    patients, reports, stored = _warehouse_inputs(spark)
    w = wh.build_warehouse(reports, stored, patients, thresholds)
    assert w.dim_date.count() == 3
    assert w.dim_lab.count() == 2
    assert w.dim_biomarker.count() == len(RULES)
    assert sorted(r["age_band"] for r in w.dim_patient.collect()) == ["120-129", "30-39", "unknown"]
    assert w.fact_analysis.count() == 2
    facts = {r["analysis_uuid"] + str(r["value"]): r for r in w.fact_biomarker_measurement.collect()}
    assert len(facts) == 4
    r2 = facts["r225.0000"]
    assert (r2["optimality_gap"], r2["is_optimal"], r2["lab_key"]) == (D("5.0000"), 1, None)
    null_row = facts["r2None"]
    assert (null_row["optimality_gap"], null_row["is_below_optimal"], null_row["is_above_optimal"], null_row["is_optimal"], null_row["is_red_flag"]) == (D("0.0000"), 0, 0, 0, 0)
    freq = {r["biomarker"]: tuple(r)[2:] for r in reporting.deficiency_frequency(wh.measurement_fact_counts(stored, reports, patients), thresholds).collect()}
    star = {r["biomarker"]: tuple(r)[2:] for r in reporting.deficiency_frequency_from_star(w.measurement_rows, w.dim_biomarker).collect()}
    assert star == freq
    assert freq["Solarin"] == (3, 1, D("33.3"), 1)
    assert freq["Dulcose"] == (1, 0, D("0.0"), 0)
    assert reporting.red_flag_rate(reports).collect()[0][0] == pytest.approx(1 / 3)
    deletes = spark.createDataFrame([("p1", "delete", None, None, None, T0)], "patient_id string, op string, age smallint, sex string, segment string, changed_at timestamp")
    run = fresh_dir(spark, "erasure")
    summary = lifecycle.write_remaining(spark, lifecycle.mark_erased(deletes, patients, reports, stored), run)
    left = {name: spark.read.parquet(f"{run}/{name}").count() for name in ("patients", "analysis_reports", "biomarker_results")}
    assert left == {"patients": 2, "analysis_reports": 2, "biomarker_results": 3}
    assert {r.table_name: r.remaining for r in summary.collect()} == left
    # An empty table has nothing to count.
    nobody = lifecycle.mark_erased(deletes, patients.limit(0), reports, stored)
    counts = lifecycle.write_remaining(spark, nobody, fresh_dir(spark, "erasure")).collect()
    assert {tuple(r) for r in counts} == {("patients", 0, 0), ("analysis_reports", 0, 3), ("biomarker_results", 0, 6)}


def test_surrogate_keys_dense_unique_and_consistent(spark, sf001):
    from labstar.sources.tables import Tables

    t = Tables(spark, sf001)
    w = wh.build_warehouse(t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds)
    for frame, key in [(w.dim_patient, "patient_key"), (w.dim_lab, "lab_key"), (w.dim_biomarker, "biomarker_key"), (w.fact_biomarker_measurement, "measurement_key")]:
        stats = frame.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"), F.min(key).alias("lo"), F.max(key).alias("hi")).collect()[0]
        assert stats["n"] == stats["d"] == stats["hi"] and stats["lo"] == 1
    joined = w.fact_biomarker_measurement.join(w.dim_patient, "patient_key", "left_anti").count()
    assert joined == 0


def test_full_refresh_is_repeatable_and_published(spark, sf0001):
    import tempfile

    from labstar.sources import store
    from labstar.sources.tables import Tables

    t = Tables(spark, sf0001)
    base = tempfile.mkdtemp(prefix="labstar-wh-")
    run1, audit1 = wh.full_refresh(spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, base)
    run2, audit2 = wh.full_refresh(spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, base)
    assert sorted(audit1.collect()) == sorted(audit2.collect())
    assert store.latest_run(spark, base) == run2
    a = spark.read.parquet(f"{run1}/fact_biomarker_measurement").drop("report_month")
    b = spark.read.parquet(f"{run2}/fact_biomarker_measurement").drop("report_month")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_calendar_attributes(spark):
    dates = [dt.date(2021, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    cal = calendar_columns(F.col("d"))
    rows = df.select(date_key(F.col("d")).alias("k"), cal["quarter"], cal["month_name"], cal["week"], cal["is_weekend"]).collect()
    assert [tuple(r) for r in rows] == [
        (20210101, 1, "January", 53, False),
        (20240106, 1, "January", 1, True),
        (20240229, 1, "February", 9, False),
        (20240331, 1, "March", 13, True),
        (20241230, 4, "December", 1, False),
    ]


def test_age_bands(spark):
    df = spark.createDataFrame([(39,), (120,), (-1,), (None,), (0,)], "age smallint")
    assert [r[0] for r in df.select(age_band(F.col("age"))).collect()] == ["30-39", "120-129", "-10--1", "unknown", "0-9"]


def test_rounding_ties(spark, rules):
    one_in_32 = result_frame(spark, [(f"a{i}", "r", "Solarin", "60", "OPTIMAL" if i == 0 else "BELOW_OPTIMAL", False) for i in range(32)])
    assert results.report_scores(one_in_32).collect()[0]["optimality_score"] == D("3.12")
    thresholds, _ = rules
    one_in_16 = result_frame(spark, [(f"b{i}", "r1", "Solarin", "60", "BELOW_OPTIMAL" if i == 0 else "OPTIMAL", False) for i in range(16)])
    patients, reports, _ = _warehouse_inputs(spark)
    row = reporting.deficiency_frequency(wh.measurement_fact_counts(one_in_16, reports, patients), thresholds).collect()[0]
    assert row["pct_below_optimal"] == D("6.3")


def test_empty_reports(spark, rules):
    thresholds, _ = rules
    empty_reports = spark.createDataFrame([], ANALYSIS_REPORTS)
    assert reporting.red_flag_rate(empty_reports).collect()[0][0] == 0.0
    patients, _, stored = _warehouse_inputs(spark)
    assert reporting.deficiency_frequency(wh.measurement_fact_counts(stored, empty_reports, patients), thresholds).count() == 0


def test_constraint_boundaries(spark, rules):
    patients = spark.createDataFrame(
        [
            ("ok0", "anon_a", 0, "M", None, T0, T0),
            ("ok120", "anon_b", 120, "F", None, T0, T0),
            ("oknull", "anon_c", None, None, None, T0, T0),
            ("neg", "anon_d", -1, "F", None, T0, T0),
            ("old", "anon_e", 121, "F", None, T0, T0),
            ("sex", "anon_f", 30, "X", None, T0, T0),
            ("long", "a" * 41, 30, "M", None, T0, T0),
        ],
        PATIENTS,
    )
    thresholds, flags = rules
    bad_rule = thresholds.limit(1).withColumn("id", F.lit("p6")).withColumn("priority", F.lit(6).cast("smallint"))
    bad_flag = flags.limit(1).withColumn("id", F.lit("u0")).withColumn("urgency", F.lit(None).cast("string"))
    found = {(r["row_id"], r["constraint_name"]) for r in quality.check_constraints({"patients": patients, "biomarker_thresholds": bad_rule, "red_flag_thresholds": bad_flag}).collect()}
    assert found == {("neg", "age_range"), ("old", "age_range"), ("sex", "sex_value"), ("long", "too_long"), ("p6", "priority_range"), ("u0", "not_null")}
    with pytest.raises(ValueError):
        quality.require_valid(quality.check_constraints({"patients": patients}))


def test_out_of_range_value_is_quarantined(spark, rules):
    thresholds, flags = rules
    subs = spark.createDataFrame(
        [("s1", None, None, "lab", dt.date(2026, 5, 1), T0, None, None, [("m1", "Solarin", 123456789.0), ("m2", "Solarin", 55.0)])],
        SUBMISSIONS,
    )
    plan = plan_ingest(subs, thresholds, flags, spark.createDataFrame([], PATIENTS), spark.createDataFrame([], ANALYSIS_REPORTS))
    assert {tuple(r) for r in plan.quarantine.collect()} == {("s1", "m1", "value_out_of_range")}
    assert [tuple(r) for r in plan.receipts.collect()] == [("s1", "lab", D("100.00"), None, 0, 1)]


def test_defaults_and_insert_if_absent(spark, rules):
    thresholds, _ = rules
    rows = spark.createDataFrame([("New", "u"), ("Explicit", "u")], "name string, unit string").withColumn(
        "priority", F.when(F.col("name") == "Explicit", F.lit(None)).cast("smallint")
    )
    completed = with_defaults(rows.filter("name = 'New'").drop("priority"), "biomarker_thresholds", T0).collect()[0]
    assert (completed["priority"], completed["version"], completed["is_active"]) == (3, "1.0", True)
    explicit = with_defaults(rows.filter("name = 'Explicit'"), "biomarker_thresholds", T0).collect()[0]
    assert explicit["priority"] is None
    incoming = spark.createDataFrame([("Solarin", 1), ("Zinc", 2), ("Zinc", 1)], "name string, line_no int")
    added = insert_if_absent(thresholds, incoming, ["name"], ["line_no"]).collect()
    assert [tuple(r) for r in added] == [("Zinc", 1)]


def test_default_recommendations_only_when_empty(spark, rules):
    thresholds, _ = rules
    empty = spark.createDataFrame([], RECOMMENDATIONS)
    assert catalog.default_recommendations(thresholds, empty, T0).count() == thresholds.count()
    one = spark.createDataFrame([("x", "t0", "diet", "d", None, None, False, T0)], RECOMMENDATIONS)
    assert catalog.default_recommendations(thresholds, one, T0).count() == 0


def _log(spark, durations, start=T0, step_s=0.5):
    rows = [
        (start + dt.timedelta(seconds=i * step_s), start + dt.timedelta(seconds=i * step_s), "api-1", "GET", "/stats", 200, d)
        for i, d in enumerate(durations)
    ]
    return spark.createDataFrame(rows, REQUEST_LOG)


@pytest.mark.parametrize(
    "durations, expected",
    [([0.08] * 90 + [0.2] * 10, 0.175), ([0.001] * 10, 0.00475), ([20.0] * 10, 10.0)],
)
def test_bucket_interpolated_p95(spark, durations, expected):
    rows = telemetry.latency_quantile(_log(spark, durations, step_s=0.01), size_seconds=300, slide_seconds=60).collect()
    window = [r for r in rows if r["requests"] == len(durations)][0]
    assert window["p95_s"] == pytest.approx(expected)


def test_rate_of_thirty_requests_in_a_minute(spark):
    rows = telemetry.request_rate(_log(spark, [0.01] * 30, step_s=1.0)).collect()
    full = [r for r in rows if r["window_start"] == dt.datetime(2026, 6, 1, 0, 0)][0]
    assert (full["requests"], full["rate"]) == (30, 0.5)


def test_counter_reset_and_single_sample(spark):
    labels = {"instance": "a", "job": "j", "path": "/x"}
    rows = [("http_requests_total", labels, T0 + dt.timedelta(seconds=10 * i), v) for i, v in enumerate([10.0, 20.0, 5.0, 15.0])]
    rows.append(("http_requests_total", {"instance": "b", "job": "j", "path": "/y"}, T0 + dt.timedelta(seconds=5), 3.0))
    out = telemetry.counter_rate(spark.createDataFrame(rows, METRIC_SAMPLES)).collect()
    full = [r for r in out if r["window_start"] == dt.datetime(2026, 6, 1, 0, 0) and r["path"] == "/x"][0]
    assert (full["increase"], full["rate"]) == (25.0, pytest.approx(25 / 30))
    assert not [r for r in out if r["path"] == "/y"]


def test_threshold_steps(spark):
    rows = [("redflag_rate", {"instance": "a", "job": "j"}, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate([0.29, 0.3, 0.6, float("nan")])]
    out = telemetry.threshold_status(spark.createDataFrame(rows, METRIC_SAMPLES)).orderBy("ts").collect()
    assert [r["status"] for r in out] == ["green", "orange", "red", None]


def test_restarts_across_time_chunks(spark):
    labels = {"instance": "a", "job": "j"}
    values = [1.0, 2.0, 0.0, 3.0, 1.0, 5.0]
    rows = [("ingestions_total", labels, T0 + dt.timedelta(minutes=25 * i), v) for i, v in enumerate(values)]
    out = telemetry.instance_restarts(spark.createDataFrame(rows, METRIC_SAMPLES), chunk_seconds=3600).collect()[0]
    assert (out["samples"], out["restarts"]) == (6, 2)


def test_published_star_gives_the_same_flagship(spark, sf001):
    jobs.warehouse_full_refresh(spark, sf001)
    from_star = [tuple(r) for r in jobs.deficiency_frequency_published(spark, sf001).collect()]
    direct = [tuple(r) for r in jobs.deficiency_frequency(spark, sf001).collect()]
    assert from_star == direct


def test_fact_builds_match_sql_apart_from_keys(spark, sf001):
    from labstar import jobs
    from tests.oracle import assert_same_rows, run_sql

    fa = jobs.fact_analysis_build(spark, sf001)
    dp, dl = jobs.dim_patient_build(spark, sf001), jobs.dim_lab_build(spark, sf001)
    resolved = (
        fa.join(dp.select("patient_key", "patient_uuid"), "patient_key", "left")
        .join(dl, "lab_key", "left")
        .select("analysis_uuid", "date_key", "patient_uuid", "lab_name", "optimality_score", "biological_age",
                "total_biomarkers", "red_flag_count", "has_red_flags", "extraction_confidence")
    )
    _, want = run_sql(
        sf001,
        "SELECT a.id, CAST(year(report_date) * 10000 + month(report_date) * 100 + day(report_date) AS INTEGER), a.patient_id, a.lab_name, "
        "optimality_score, biological_age, total_biomarkers, red_flag_count, has_red_flags, extraction_confidence "
        "FROM analysis_reports a WHERE patient_id IN (SELECT id FROM patients)",
    )
    assert_same_rows(resolved.collect(), want)

    fm = jobs.fact_measurement_build(spark, sf001)
    db = jobs.dim_biomarker_build(spark, sf001)
    measured = fm.join(db.select("biomarker_key", "name"), "biomarker_key").select(
        "analysis_uuid", "name", "value", "optimality_gap", "is_below_optimal", "is_above_optimal", "is_optimal", "is_red_flag"
    )
    _, want = run_sql(
        sf001,
        "WITH r AS (SELECT DISTINCT ON (id) * FROM biomarker_results) "
        "SELECT r.report_id, t.name, r.value, "
        "CAST(CASE WHEN r.value < t.optimal_min THEN t.optimal_min - r.value WHEN r.value > t.optimal_max THEN r.value - t.optimal_max ELSE 0 END AS DECIMAL(12,4)), "
        "CASE WHEN r.optimality_status = 'BELOW_OPTIMAL' THEN 1 ELSE 0 END, "
        "CASE WHEN r.optimality_status = 'ABOVE_OPTIMAL' THEN 1 ELSE 0 END, "
        "CASE WHEN r.optimality_status = 'OPTIMAL' THEN 1 ELSE 0 END, "
        "CASE WHEN r.is_red_flag THEN 1 ELSE 0 END "
        "FROM r JOIN biomarker_thresholds t ON t.name = r.biomarker_name "
        "WHERE r.report_id IN (SELECT id FROM analysis_reports WHERE patient_id IN (SELECT id FROM patients))",
    )
    assert_same_rows(measured.collect(), want)


def test_refresh_audit_matches_independent_counts(spark, sf001):
    import tempfile

    from labstar import jobs
    from labstar.sources.tables import Tables

    t = Tables(spark, sf001)
    _, audit = wh.full_refresh(
        spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, tempfile.mkdtemp(prefix="labstar-audit-")
    )
    got = {r["table_name"]: r["rows"] for r in audit.collect()}
    counts = jobs.warehouse_row_counts(spark, sf001).collect()[0]
    assert got["dim_date"] == counts["dim_date"]
    assert got["fact_analysis"] == counts["fact_analysis"]
    assert got["fact_biomarker_measurement"] == counts["fact_biomarker_measurement"]
    assert got["dim_lab"] == jobs.dim_lab_build(spark, sf001).count()
    assert got["dim_patient"] == t.patients.count()
    assert got["dim_biomarker"] == t.biomarker_thresholds.count()


def test_erasure_audit_counts_rows_per_erased_patient(spark):
    """Hand-built erasure: a patient without reports, an unknown id, repeated and
    lower-case requests, a report without results and one holding most results."""
    t = dt.datetime(2026, 1, 1)
    updates = spark.createDataFrame(
        [("p1", "DELETE", t), ("p1", "delete", t), ("p2", "Delete", t), ("p9", "DELETE", t), ("p3", "UPDATE", t)],
        "patient_id string, op string, changed_at timestamp",
    )
    patients = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "id string")
    reports = spark.createDataFrame([("r1", "p1"), ("r2", "p1"), ("r3", "p3"), ("r4", None)], "id string, patient_id string")
    rows = [("r1",)] * 50 + [("r3",)] * 2 + [("r4",), (None,), ("r9",)]
    results = spark.createDataFrame(rows, "report_id string")
    got = {r["patient_id"]: (r["report_rows_removed"], r["result_rows_removed"]) for r in lifecycle.erasure_audit(updates, patients, reports, results).collect()}
    assert got == {"p1": (2, 50), "p2": (0, 0)}
    marked = lifecycle.mark_erased(updates, patients, reports, results)
    summary = lifecycle.write_remaining(spark, marked, fresh_dir(spark, "erasure"))
    deleted = {r["table_name"]: r["deleted"] for r in summary.collect()}
    assert deleted["analysis_reports"] == sum(v[0] for v in got.values())
    assert deleted["biomarker_results"] == sum(v[1] for v in got.values())


def test_risk_score_weights_own_shares_by_population_frequency(spark):
    """Hand-worked score: copies count once, names outside the catalogue and
    reports without a patient are left out, repeated report rows count once."""
    thresholds = spark.createDataFrame([("A",), ("B",)], "name string")
    reports = spark.createDataFrame([("r1", "p1"), ("r2", "p2"), ("r3", None), ("r4", "p3"), ("r4", "p3")], "id string, patient_id string")
    results = spark.createDataFrame(
        [
            ("x1", "r1", "A", "BELOW_OPTIMAL", False),
            ("x1", "r1", "A", "BELOW_OPTIMAL", False),
            ("x2", "r1", "A", "OPTIMAL", None),
            ("x3", "r1", "B", "BELOW_OPTIMAL", False),
            ("x4", "r1", "C", "BELOW_OPTIMAL", True),
            ("x5", "r2", "A", "OPTIMAL", False),
            ("x6", "r2", "B", "OPTIMAL", False),
            ("x7", "r3", "A", "BELOW_OPTIMAL", True),
            ("x8", "r4", "B", "BELOW_OPTIMAL", True),
        ],
        "id string, report_id string, biomarker_name string, optimality_status string, is_red_flag boolean",
    )
    got = {r["patient_id"]: tuple(r)[1:] for r in reporting.biological_risk_score(results, reports, thresholds).collect()}
    assert set(got) == {"p1", "p2", "p3"}
    # Population frequencies: A 1 of 3, B 2 of 3; p1's shares are A 1/2 and B 1.
    assert got["p1"][:4] == (2, 3, 2, 0) and got["p1"][4] == pytest.approx(100 * (0.5 / 3 + 2 / 3))
    assert got["p2"] == (2, 2, 0, 0, 0.0)
    assert got["p3"][:4] == (1, 1, 1, 1) and got["p3"][4] == pytest.approx(100.0)


def test_large_submission_is_stored_with_its_batch(spark, rules):
    thresholds, flags = rules
    readings = [(f"m{i}", "Solarin", 40.0) for i in range(40_000)]
    rows = [
        ("big", None, None, "lab", dt.date(2026, 5, 1), T0, None, None, readings),
        ("small", None, None, "lab", dt.date(2026, 5, 1), T0, None, None, readings[:2]),
    ]
    plan = plan_ingest(
        spark.createDataFrame(rows, SUBMISSIONS), thresholds, flags, spark.createDataFrame([], PATIENTS), spark.createDataFrame([], ANALYSIS_REPORTS)
    )
    assert {r.report_id: r.biomarkers for r in plan.receipts.collect()} == {"big": 40_000, "small": 2}
    assert {r.id: r.total_biomarkers for r in plan.reports.collect()} == {"big": None, "small": 2}


def test_subject_of_an_earlier_batch_makes_no_submission_valid(spark, rules):
    thresholds, flags = rules
    invalid = ("r2", "new", None, "lab", dt.date(2026, 5, 1), T0, None, None, [("m", "Solarin", 40.0)])
    added = spark.createDataFrame([("new", "anon", 30, "F", "a", T0, T0)], PATIENTS)
    none = spark.createDataFrame([], PATIENTS)
    plan = plan_ingest(
        spark.createDataFrame([invalid], SUBMISSIONS), thresholds, flags, none, spark.createDataFrame([], ANALYSIS_REPORTS), added
    )
    assert plan.receipts.count() == 0


def test_equal_rows_get_different_default_ids(spark):
    rows = spark.createDataFrame([("r", "Solarin")] * 3 + [("r", "Dulcose")], "report_id string, biomarker_name string")
    ids = [r.id for r in with_defaults(rows, "biomarker_results", T0).collect()]
    assert len(set(ids)) == 4
    assert sorted(r.id for r in with_defaults(rows, "biomarker_results", T0).collect()) == sorted(ids)


def test_each_append_is_stored_once_with_ids_of_its_own(spark):
    home = fresh_dir(spark, "appends")
    # More equal rows than are numbered at a time, and one that differs by a NULL.
    rows = spark.range(25_000).select(F.lit("r").alias("report_id"), F.lit("Solarin").alias("biomarker_name"), F.lit("u").alias("unit"))
    rows = rows.unionByName(spark.createDataFrame([("r", "Solarin", None)], "report_id string, biomarker_name string, unit string"))
    stored = [append_with_defaults(spark, rows, "biomarker_results", home, name, T0) for name in ("may", "june", "may")]
    assert stored == [True, True, False]
    may, june = (read_append(spark, "biomarker_results", home, name) for name in ("may", "june"))
    assert may.count() == june.count() == 25_001
    assert may.unionByName(june).select("id").distinct().count() == 50_002
    assert may.where("unit IS NULL").count() == 1
    assert may.exceptAll(with_defaults(rows.repartition(3), "biomarker_results", T0, "may")).isEmpty()
    assert read_append(spark, "biomarker_results", home, "july") is None


def _submission(report: str, patient: str, minute: int, pseudonym: str | None, age: int = 30, biomarker: str = "Solarin"):
    """A made-up submission with one measurement and a new subject."""
    at = T0 + dt.timedelta(minutes=minute)
    return (report, patient, (pseudonym, age, "F", "a"), "lab", dt.date(2026, 5, 1), at, None, None, [("m", biomarker, 40.0)])


def test_pseudonyms_go_to_the_first_subject_that_is_inserted(spark, rules, tmp_path):
    submissions = [
        _submission("r1", "tie-b", 1, "tied"),  # two claims at one time: the smaller id wins
        _submission("r2", "tie-a", 1, "tied"),
        _submission("r3", "old", 1, "freed", age=130),  # rejected, so it holds no pseudonym
        _submission("r4", "next", 2, "freed"),
        _submission("r5", "moved", 1, "first"),  # its earliest submission counts, not the later claim
        _submission("r6", "moved", 2, "later"),
        _submission("r7", "heir", 3, "later"),
        _submission("r8", "known", 1, "stored"),
        _submission("r9", "copy", 1, "held"),  # held by a stored patient
    ]
    thresholds, flags = rules
    tables = {
        "submissions": spark.createDataFrame(submissions, SUBMISSIONS),
        "biomarker_thresholds": thresholds,
        "red_flag_thresholds": flags,
        "patients": spark.createDataFrame([("known", "held", 40, "F", "a", T0, T0)], PATIENTS),
        "analysis_reports": spark.createDataFrame([], ANALYSIS_REPORTS),
        "biomarker_results": spark.createDataFrame([], BIOMARKER_RESULTS),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = {("tie-a", "tied"), ("next", "freed"), ("moved", "first"), ("heir", "later")}
    assert {(r.id, r.pseudonym) for r in jobs.register_new_patients(spark, str(tmp_path)).collect()} == expected
    plan = plan_ingest(tables["submissions"], thresholds, flags, tables["patients"], tables["analysis_reports"])
    written = ingest_to_run(spark, plan, fresh_dir(spark, "ingest"))["patients"]
    assert {(r.id, r.pseudonym) for r in written.collect()} == expected
    out = fresh_dir(spark, "ingest-stream")
    StreamIngest(spark, str(tmp_path), str(tmp_path), out)(tables["submissions"], 0)
    assert {(r.id, r.pseudonym) for r in stream_table(spark, out, "patients").collect()} == expected
    # Measurements of subjects that were not inserted are in no fact: 5 reports of 5 submissions are left.
    assert [(r.biomarker, r.measurements) for r in jobs.ingest_to_report(spark, str(tmp_path)).collect()] == [("Solarin", 6)]


def test_subject_without_a_stored_report_holds_no_pseudonym(spark, rules):
    thresholds, flags = rules
    rows = [_submission("r1", "p1", 1, "x", biomarker="Unlisted"), _submission("r2", "p2", 2, "x")]
    plan = plan_ingest(
        spark.createDataFrame(rows, SUBMISSIONS), thresholds, flags, spark.createDataFrame([], PATIENTS), spark.createDataFrame([], ANALYSIS_REPORTS)
    )
    written = ingest_to_run(spark, plan, fresh_dir(spark, "ingest"))
    assert [r.id for r in written["patients"].collect()] == ["p2"]


@pytest.mark.parametrize("ages", [[], [0], [9], [0, 9]])
def test_retention_with_an_empty_side(spark, tmp_path, ages):
    created = [jobs.AS_OF - dt.timedelta(days=age) for age in ages]
    rows = [(f"o{i}", "bucket", at, 1, None) for i, at in enumerate(created)]
    spark.createDataFrame(rows, OBJECT_MANIFEST).write.parquet(f"{tmp_path}/object_manifest.parquet")
    got = {r.object_id: r.expired for r in jobs.retention_sweep(spark, str(tmp_path)).collect()}
    assert got == {f"o{i}": age == 9 for i, age in enumerate(ages)}


def test_stored_rows_are_numbered_over_all_files(spark, tmp_path):
    spark.range(1000).selectExpr("id", "concat('row', id) AS name").repartition(5).write.parquet(f"{tmp_path}/rows")
    keyed = stored_row_keys(spark.read.parquet(f"{tmp_path}/rows"), "key")
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 1001))
