"""Loading the operational tables under their declared constraints.

A row is refused if it breaks a constraint of its own (invalid), if an earlier row
holds its unique value (duplicate), or if its foreign key names no loaded row
(orphan). Parents load first, so a refused patient takes its reports and their
results along.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.operators.rows import once_per_id
from labstar.plans.quality import is_invalid
from labstar.sources import store

UNIQUE_VALUES = {"biomarker_thresholds": "name", "red_flag_thresholds": "biomarker_name", "patients": "pseudonym"}
PARENTS = {
    "recommendations": ("biomarker_id", "biomarker_thresholds"),
    "analysis_reports": ("patient_id", "patients"),
    "biomarker_results": ("report_id", "analysis_reports"),
}
LOAD_ORDER = (
    "biomarker_thresholds", "red_flag_thresholds", "recommendations", "patients", "analysis_reports", "biomarker_results",
)


def judge_rows(rows: DataFrame, table: str, loaded_parents: DataFrame | None) -> DataFrame:
    """The rows, once per id, with ``refused``: the reason, or NULL for rows to load.

    The first row of each unique value is looked up by its id, so that a value
    which very many rows share is no join key.
    """
    judged = once_per_id(rows).withColumn("refused", F.when(is_invalid(table), "invalid"))
    if table in UNIQUE_VALUES:
        order = F.struct(F.col("created_at").isNull(), "created_at", "id")
        first = judged.where("refused IS NULL").groupBy(UNIQUE_VALUES[table]).agg(F.min(order).alias("first"))
        first = first.select("first.id", F.lit(True).alias("is_first"))
        duplicate = F.when(F.col("is_first").isNull(), "duplicate")
        judged = judged.join(first, "id", "left").withColumn("refused", F.coalesce("refused", duplicate)).drop("is_first")
    if loaded_parents is not None:
        key = PARENTS[table][0]
        known = loaded_parents.select(F.col("id").alias(key), F.lit(True).alias("has_parent"))
        orphan = F.when(F.col(key).isNotNull() & F.col("has_parent").isNull(), "orphan")
        judged = judged.join(known, key, "left").withColumn("refused", F.coalesce("refused", orphan)).drop("has_parent")
    return judged.select(*rows.columns, "refused")


def _judge_all(tables: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Every table judged behind its parent; `keep` may store what it is given."""
    judged: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        parent = judged[PARENTS[table][1]].where("refused IS NULL") if table in PARENTS else None
        judged[table] = keep(table, judge_rows(tables[table], table, parent))
    return judged


def _refused(judged: dict[str, DataFrame]) -> DataFrame:
    reasons = [rows.select(F.lit(table).alias("table_name"), "id", "refused") for table, rows in judged.items()]
    return reduce(DataFrame.unionByName, reasons).where("refused IS NOT NULL").withColumnRenamed("refused", "reason")


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], run: str, strict: bool = False) -> DataFrame:
    """Write the loadable rows of each table, and the refused ones with table, id and reason.

    Returns per table how many rows were loaded and refused. In strict mode a refused
    row fails the load before anything is written.
    """
    if strict and (row := _refused(_judge_all(tables, lambda _, rows: rows)).first()):
        raise ValueError(f"{row.table_name} row {row.id} is refused: {row.reason}")

    def stage(table: str, rows: DataFrame) -> DataFrame:
        path = f"{run}/_staging/{table}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    judged = _judge_all(tables, stage)
    counts = [
        rows.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("refused").isNull()).alias("loaded"),
            *[F.count_if(F.col("refused") == reason).alias(reason) for reason in ("invalid", "duplicate", "orphan")],
        ).select(F.lit(table).alias("table_name"), "*")
        for table, rows in judged.items()
    ]
    reduce(DataFrame.unionByName, counts).write.parquet(f"{run}/_counts")
    store.write_tables(run, {table: rows.where("refused IS NULL").drop("refused") for table, rows in judged.items()})
    store.write_tables(run, {"refused": _refused(judged)})
    store.remove_own(spark, f"{run}/_staging")
    store.publish(spark, run)
    return spark.read.parquet(f"{run}/_counts")
