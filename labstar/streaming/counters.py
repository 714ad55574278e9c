"""Live ingestion totals from the report and result tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labstar.functions.classify import is_true


def ingestion_counters_stream(reports: DataFrame, results: DataFrame) -> DataFrame:
    """One running row: all report rows, and distinct ids of red-flagged results.

    Only red-flagged result ids are kept in de-duplication state, so the state
    grows with flagged results, not with all results.
    """
    r = reports.select(F.lit("report").alias("kind"))
    f = results.filter(is_true(F.col("is_red_flag"))).select("id").dropDuplicates(["id"]).select(F.lit("flag").alias("kind"))
    return r.unionByName(f).agg(
        F.count_if(F.col("kind") == "report").alias("reports_total"),
        F.count_if(F.col("kind") == "flag").alias("red_flag_results_total"),
    )
