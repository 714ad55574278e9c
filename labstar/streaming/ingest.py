"""The submission ingest as a stream: one ingest per micro-batch, exactly once.

Each micro-batch re-reads the rules, then ingests its submissions against
the stored reports and patients plus everything that earlier *committed*
micro-batches added. Outputs go to folders keyed by batch id and a commit
marker is written last, so a replayed micro-batch overwrites its own output
and never sees itself as "already stored"; a report id that an earlier batch
stored is skipped, so a late replay adds nothing. What earlier batches stored is
read from merged keys, so a batch reads about as many folders late as early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labstar.plans import ingest as ingest_plan
from labstar.sources.tables import read_table
from labstar.streaming import sink
from labstar.streaming.keys import StoredKeys


class StreamIngest:
    """foreachBatch handler; ``rules_base`` and ``tables_base`` are table folders."""

    def __init__(self, spark: SparkSession, rules_base: str, tables_base: str, out: str):
        self.spark = spark
        self.rules_base = rules_base
        self.tables_base = tables_base
        self.out = out
        self.report_ids = StoredKeys(spark, out, "analysis_reports", ["id"])
        self.patient_keys = StoredKeys(spark, out, "patients", ["id", "pseudonym"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        thresholds = read_table(spark, self.rules_base, "biomarker_thresholds")
        red_flags = read_table(spark, self.rules_base, "red_flag_thresholds")
        reports = read_table(spark, self.tables_base, "analysis_reports").select("id")
        patients = read_table(spark, self.tables_base, "patients").select("id", "pseudonym")
        earlier = self.report_ids.read(batch_id)
        if earlier is not None:
            reports = reports.unionByName(earlier)
        added = self.patient_keys.read(batch_id)
        batch = batch.persist()
        try:
            plan = ingest_plan.plan_ingest(batch, thresholds, red_flags, patients, reports, added)
            ingest_plan.write_ingest(
                spark, plan, lambda name: sink.batch_dir(f"{self.out}/{name}", batch_id), mode="overwrite"
            )
            sink.commit(spark, self.out, batch_id)
        finally:
            batch.unpersist()


def run_ingest_stream(
    spark: SparkSession, submissions: DataFrame, rules_base: str, tables_base: str, out: str, checkpoint: str
) -> None:
    """Ingest everything available on the stream, resuming from ``checkpoint``."""
    handler = StreamIngest(spark, rules_base, tables_base, out)
    sink.run_to_completion(submissions, checkpoint, handler, "append")


def stream_receipts(spark: SparkSession, out: str) -> DataFrame:
    """Receipts of every report stored by committed micro-batches."""
    rows = sink.read_committed(spark, out, "receipts")
    if rows is None:
        return spark.createDataFrame([], "report_id string, lab_name string, optimality_score decimal(5,2), biological_age decimal(5,2), red_flags int, biomarkers int")
    return rows.drop("batch")


def stream_table(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    rows = sink.read_committed(spark, out, name)
    return None if rows is None else rows.drop("batch")
