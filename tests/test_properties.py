"""Properties: idempotent merges, strict mode, JVM-only plans, partition independence."""

from __future__ import annotations

import datetime as dt
import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from labstar import jobs
from labstar.plans import ingest as ingest_plan
from labstar.plans import warehouse as wh
from labstar.sources import store
from labstar.sources.tables import Tables

T0 = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)


def test_rule_catalog_refresh_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    base = tempfile.mkdtemp(prefix="labstar-rules-")
    run, inserted = jobs.refresh_rule_catalog(
        spark, t.rule_sheet, t.biomarker_thresholds, t.red_flag_thresholds, t.recommendations, base, T0
    )
    assert store.is_published(spark, run)
    merged = {n: spark.read.parquet(f"{run}/{n}") for n in ("biomarker_thresholds", "red_flag_thresholds", "recommendations")}
    _, again = jobs.refresh_rule_catalog(
        spark, t.rule_sheet, merged["biomarker_thresholds"], merged["red_flag_thresholds"], merged["recommendations"], base, T0
    )
    assert {r["table_name"]: r["rows_inserted"] for r in again.collect()} == {
        "biomarker_thresholds": 0, "red_flag_thresholds": 0, "recommendations": 0,
    }
    assert sum(r["rows_inserted"] for r in inserted.collect()) > 0


def test_default_recommendations_fill_an_empty_table_once(spark, sf001):
    t = Tables(spark, sf001)
    empty = t.recommendations.limit(0)
    base = tempfile.mkdtemp(prefix="labstar-recs-")
    run, inserted = jobs.refresh_rule_catalog(spark, t.rule_sheet, t.biomarker_thresholds, t.red_flag_thresholds, empty, base, T0)
    counts = {r["table_name"]: r["rows_inserted"] for r in inserted.collect()}
    rules = spark.read.parquet(f"{run}/biomarker_thresholds").count()
    assert counts["recommendations"] == rules
    recs = spark.read.parquet(f"{run}/recommendations")
    assert recs.filter((F.col("type") == "cure") & (F.col("condition") == "BELOW_OPTIMAL")).count() == rules


def test_strict_ingest_fails_before_writing(spark, sf001):
    t = Tables(spark, sf001)
    # Made-up lab names of 120 characters break the 100-character limit of stored headers.
    bad = t.submissions.withColumn("lab_name", F.lit("L" * 120)).withColumn("patient_id", F.lit(None).cast("string"))
    plan = ingest_plan.plan_ingest(bad, t.biomarker_thresholds, t.red_flag_thresholds, t.patients, t.analysis_reports)
    assert plan.reports.count() > 0
    run = store.new_run(tempfile.mkdtemp(prefix="labstar-strict-"))
    with pytest.raises(ValueError, match="too_long"):
        ingest_plan.ingest_to_run(spark, plan, run, strict=True)
    assert not store.exists(spark, run)


def _job_functions():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params == ["spark", "base"] and not name.startswith("_"):
            yield name, fn


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(n for n, _ in _job_functions() if not n.endswith("_stream")))
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIRWISE_JOINS), name


@pytest.mark.parametrize(
    "name", ["deficiency_frequency", "fact_measurement_build", "patient_biomarker_history", "counter_rate", "instance_restarts", "report_scores"]
)
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    if name == "fact_measurement_build":
        # Keys are dense 1..N under any partitioning; compare the rows without them.
        few = sorted((r[1:] for r in few), key=str)
        many = sorted((r[1:] for r in many), key=str)
    assert few == many


def test_ingest_keeps_keys_unique_on_dirty_tables(spark, data_root):
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    plan = ingest_plan.plan_ingest(t.submissions, t.biomarker_thresholds, t.red_flag_thresholds, t.patients, t.analysis_reports)
    run = store.new_run(tempfile.mkdtemp(prefix="labstar-ingest-"))
    written = ingest_plan.ingest_to_run(spark, plan, run)
    results, reports = written["biomarker_results"], written["analysis_reports"]
    assert results.count() == results.select("id").distinct().count()
    assert reports.count() == reports.select("id").distinct().count()
    assert results.join(reports.select(F.col("id").alias("report_id")), "report_id", "left_anti").count() == 0
    assert reports.join(t.analysis_reports.select("id"), "id", "left_semi").count() == 0
    patients = written["patients"]
    assert patients.join(t.patients.select("id"), "id", "left_semi").count() == 0
    assert patients.count() == patients.select("pseudonym").distinct().count()


def test_hot_report_join_is_split_at_run_time(spark, data_root):
    """With sort-merge joins forced and small skew thresholds (standing in for
    cluster-sized partitions), the join of results to their reports splits the
    partition of the report that holds a tenth of all results."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = Tables(spark, f"{data_root}/sf0.1")
        keys = wh.report_keys(t.analysis_reports, wh.dim_patient(t.patients), wh.dim_lab(t.analysis_reports))
        df = wh.measurement_rows(t.biomarker_results, keys, wh.dim_biomarker(t.biomarker_thresholds), rules_bound=t.biomarker_thresholds)
        rows = len(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows > 0
    assert "SortMergeJoin(skew=true)" in plan
