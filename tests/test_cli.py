"""The command-line runner writes a job's whole result."""

from __future__ import annotations

import tempfile

from labstar.__main__ import available_jobs, main


def test_runner_lists_jobs_and_writes_result(spark, sf0001):
    assert "deficiency_frequency" in available_jobs()
    out = f"{tempfile.mkdtemp(prefix='labstar-cli-')}/result"
    assert main(["report_scores", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
