"""Every query with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from labstar import jobs
from labstar.plans.sql import available, reference_sql
from tests.oracle import assert_same_rows, run_sql

ORDERED = {"deficiency_frequency", "top_red_flag_patients"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, base)
    cols, want = run_sql(base, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), want, ordered=name in ORDERED)
