"""Jobs that store data for later jobs, and checks of what is stored. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labstar import jobs
from labstar.plans import quality, report_files
from labstar.plans import warehouse as wh
from labstar.plans.biological_age import biological_age
from labstar.plans.loading import load_tables
from labstar.session import fresh_dir
from labstar.sources.schemas import OBJECT_MANIFEST, REPORT_FILES, TABLES
from labstar.sources.tables import Tables

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def table(spark, name, *rows):
    """Rows given as dicts; columns that are left out are NULL."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_second_ingest_stores_nothing_new(spark, sf0001):
    first = jobs.ingest_to_report(spark, sf0001).collect()
    assert jobs.ingest_to_report(spark, sf0001).collect() == first
    before = jobs.deficiency_frequency(spark, sf0001).agg(F.sum("measurements")).first()[0]
    assert sum(row.measurements for row in first) > before


def test_key_audit_finds_repeated_and_dangling_keys(spark, sf0001):
    t = Tables(spark, sf0001)
    run, _ = wh.full_refresh(spark, t.analysis_reports, t.biomarker_results, t.patients, t.biomarker_thresholds, fresh_dir(spark, "w"), strict=True)
    tables = wh.read_run(spark, run)
    labs = tables["dim_lab"]
    assert wh.check_keys(tables).where("violations > 0").count() == 0
    broken = wh.check_keys(tables | {"dim_lab": labs.where("lab_key > 1").unionByName(labs.where("lab_key = 2"))})
    found = {(r.table_name, r.column_name, r.kind): r.violations for r in broken.where("violations > 0").collect()}
    facts = {name: tables[name].where("lab_key = 1").count() for name in ("fact_analysis", "fact_biomarker_measurement")}
    want = {("dim_lab", "lab_key", "unique"): 1, ("dim_lab", "lab_name", "unique"): 1}
    assert found == want | {(name, "lab_key", "foreign"): n for name, n in facts.items() if n}


def test_load_refuses_rows_as_a_database_would(spark):
    later = T0 + dt.timedelta(days=1)
    day = dt.date(2026, 5, 1)
    tables = {
        "biomarker_thresholds": table(spark, "biomarker_thresholds", {"id": "t1", "name": "Solarin"}),
        "red_flag_thresholds": table(spark, "red_flag_thresholds", {"id": "f1", "biomarker_name": "Solarin", "urgency": "high"}),
        "recommendations": table(spark, "recommendations", {"id": "c1", "biomarker_id": "t9", "type": "diet", "description": "d"}),
        "patients": table(
            spark, "patients",
            {"id": "p1", "pseudonym": "x", "created_at": later},
            {"id": "p2", "pseudonym": "x", "created_at": T0},
            {"id": "p3", "pseudonym": "x"},
            {"id": "p4", "pseudonym": "y", "age": 130},
        ),
        "analysis_reports": table(
            spark, "analysis_reports",
            {"id": "r1", "patient_id": "p1", "report_date": day},
            {"id": "r2", "patient_id": "p2", "report_date": day},
            {"id": "r3", "report_date": day},
        ),
        "biomarker_results": table(
            spark, "biomarker_results",
            *[{"id": f"m{r}", "report_id": f"r{r}", "biomarker_name": "Solarin"} for r in (1, 2, 2, 3)],
        ),
    }
    run = fresh_dir(spark, "load")
    counts = {row.table_name: tuple(row)[1:] for row in load_tables(spark, tables, run).collect()}
    assert counts == {
        "biomarker_thresholds": (1, 1, 0, 0, 0),
        "red_flag_thresholds": (1, 0, 1, 0, 0),
        "recommendations": (1, 0, 0, 0, 1),
        "patients": (4, 1, 1, 2, 0),
        "analysis_reports": (3, 2, 0, 0, 1),
        "biomarker_results": (3, 2, 0, 0, 1),
    }
    loaded = {name: spark.read.parquet(f"{run}/{name}") for name in tables}
    assert {row.id for row in loaded["patients"].collect()} == {"p2"}
    assert spark.read.parquet(f"{run}/refused").count() == 7
    load_tables(spark, loaded, fresh_dir(spark, "load"), strict=True)
    with pytest.raises(ValueError, match="refused"):
        load_tables(spark, tables, fresh_dir(spark, "load"), strict=True)


def test_biological_age_of_a_healthy_adult(spark):
    values = {
        "Albumin": 4.5, "Creatinine": 0.9, "Glucose, fasting": 88, "hs-CRP": 0.9, "Lymphocytes": 32,
        "MCV": 89.5, "RDW": 13, "Alkaline Phosphatase": 68, "white blood cells ": 6.2,
    }
    rows = [
        {"id": n, "report_id": r, "biomarker_name": n, "value": Decimal(str(v)), "unit": "u"}
        for r in ("r1", "r2") for n, v in values.items() if (r, n) != ("r2", "RDW")
    ]
    extended, results = table(spark, "extended_results", *rows), table(spark, "biomarker_results")
    reports = table(spark, "analysis_reports", {"id": "r1", "patient_id": "p1"}, {"id": "r2", "patient_id": "p1"})
    found = biological_age(results, extended, reports, table(spark, "patients", {"id": "p1", "age": 40})).collect()
    assert [(row.report_id, 30 < row.estimated_age < 35) for row in found] == [("r1", True)]


def test_reads_results_from_report_files(spark):
    lines = [
        "Test lab", "Report date: 2026-05-07", r"Lp\(a\) | 48,5 | \265g/L | 0 - 125", "SOLARIN|7|", "ESR | <0.3 | mm/h | 0 - 20", "Page 1 | 1",
    ]
    content = "BT\n" + "\nT*\n".join(f"({line}) Tj" for line in lines) + "\nET"
    files = spark.createDataFrame([("a", T0, content), ("b", T0, None), ("c", T0, ""), ("d", T0, "")], REPORT_FILES)
    manifest = spark.createDataFrame([(i, "b", T0, 1, None) for i in "aabc"], OBJECT_MANIFEST)
    rules = table(spark, "biomarker_thresholds", {"id": "t1", "name": "Solarin"})
    found = {row.object_id: row for row in report_files.extract_submissions(files, manifest, rules).collect()}
    assert set(found) == {"a", "c"} and found["c"].extraction_confidence is None
    a = found["a"]
    assert (a.lab_name, a.report_date, a.extraction_confidence) == ("Test lab", dt.date(2026, 5, 7), Decimal("0.667"))
    assert [(m.biomarker_name, m.value, m.unit) for m in a.measurements] == [("Lp(a)", 48.5, "ug/L"), ("Solarin", 7.0, None)]


def test_uploaded_files_are_stored_once(spark, tmp_path):
    def printed(*lines: str) -> str:
        return "BT\n" + "\nT*\n".join(f"({line}) Tj" for line in lines) + "\nET"

    rules = [{"id": i, "name": n, "unit": "u", "optimal_min": Decimal(4), "optimal_max": Decimal(8), "is_active": a} for i, n, a in (
        ("t1", "Dulcose", True), ("t2", "dulcose", True), ("t3", "Retired", False), ("t4", "Solarin", True))]
    files = {
        "a": printed(" Test lab ", "Report date: 2026-05-07", "DULCOSE | 3,5 | g | 1", "dulcose|5|", "SOLARIN | 99 | u |", "Solarin | <3 | u", "Retired | 1 |", "Solarin | 123456789 | u", "Page 1 | 1"),
        "b": printed("Test lab", "Unlisted | 5 | u"),
        "c": None,
    }
    tables = {
        "biomarker_thresholds": table(spark, "biomarker_thresholds", *rules),
        "red_flag_thresholds": table(spark, "red_flag_thresholds", {"id": "f", "biomarker_name": "Solarin", "red_flag_high": Decimal(90)}),
        "patients": table(spark, "patients"),
        "analysis_reports": table(spark, "analysis_reports"),
        "report_files": spark.createDataFrame([(i, T0, content) for i, content in files.items()], REPORT_FILES),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    stored = ("a", "Test lab", dt.date(2026, 5, 7), Decimal("33.33"), 3, 1, 3)
    for _ in range(2):
        assert [tuple(row) for row in jobs.upload_to_report(spark, str(tmp_path)).collect()] == [stored]


def test_repeated_values_with_one_digest_are_told_apart(spark):
    rows = spark.createDataFrame([("ab",), ("cd",), ("cd",), ("é",), (None,), (None,), ("efg",)], "id STRING")
    for digest in (F.xxhash64, F.length):
        assert [tuple(row) for row in quality.repeated_values(rows, "id", digest).collect()] == [("cd", 2)]
    plan = quality.repeated_values(rows.distinct(), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "broadcast" in plan
