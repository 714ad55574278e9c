"""Sketch-based queries stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest

from labstar import jobs
from tests.oracle import norm, run_sql


def _key(value):
    return norm(value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(_key(r["lab_name"]), r["month"]): r["patients"] for r in jobs.approx_distinct_patients_by_lab_month(spark, base).collect()}
    _, exact = run_sql(
        base,
        "SELECT lab_name, CAST(date_trunc('month', report_date) AS DATE), count(DISTINCT patient_id) FROM analysis_reports "
        "WHERE report_date IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for lab, month, n in exact:
        assert abs(got[(_key(lab), month)] - n) <= 0.05 * n


def _check_quantiles(got: dict, base: str, sql_values: str, group: str, cols: dict[str, float]):
    for name, q in cols.items():
        lo, hi = max(q - 0.01, 0.0), min(q + 0.01, 1.0)
        _, bounds = run_sql(
            base,
            f"SELECT {group}, count(*), quantile_disc(v, {lo}), quantile_disc(v, {hi}) FROM ({sql_values}) GROUP BY 1",
        )
        assert len(bounds) == len(got)
        for key, n, low, high in bounds:
            row = got[_key(key)]
            assert row[0] == n
            value = float(row[1][name])
            assert float(low) - 1e-9 <= value <= float(high) + 1e-9, (key, name, low, value, high)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_quantiles_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {_key(r["biomarker_name"]): (r["values"], r) for r in jobs.biomarker_value_quantiles(spark, base).collect()}
    values = "SELECT biomarker_name, value AS v FROM (SELECT DISTINCT ON (id) * FROM biomarker_results) WHERE value IS NOT NULL"
    _check_quantiles(got, base, values, "biomarker_name", {"p05": 0.05, "p50": 0.5, "p95": 0.95})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {_key(r["path"]): (r["requests"], r) for r in jobs.approx_latency_quantiles(spark, base).collect()}
    values = "SELECT path, duration_s AS v FROM (SELECT DISTINCT * FROM request_log) WHERE duration_s IS NOT NULL"
    _check_quantiles(got, base, values, "path", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99})
