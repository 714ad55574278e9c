"""Constraint checks that a database would enforce on write, as table jobs.

Parquet enforces nothing, so declared NOT NULL, length, CHECK, unique and
foreign-key constraints are evaluated here. Each table is scanned once: every
rule becomes a conditional element of one array per row, and only the
violated ones are exploded. A CHECK passes on NULL, as in SQL. Strict mode
raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labstar.operators.rows import broadcast_if_small

# (constraint, column, table) rules; lengths count characters.
NOT_NULL = {
    "biomarker_thresholds": ["name"],
    "red_flag_thresholds": ["biomarker_name", "urgency"],
    "recommendations": ["biomarker_id", "type", "description"],
    "patients": ["pseudonym"],
    "analysis_reports": ["report_date"],
    "biomarker_results": ["report_id", "biomarker_name"],
}

MAX_LENGTH = {
    "biomarker_thresholds": {"name": 200, "unit": 50, "category": 100, "version": 20},
    "red_flag_thresholds": {"biomarker_name": 200, "unit": 50, "urgency": 20, "validated_by": 200},
    "recommendations": {"type": 20, "condition": 20, "product_name": 200},
    "patients": {"pseudonym": 40, "sex": 1, "segment": 40},
    "analysis_reports": {"lab_name": 100},
    "biomarker_results": {"biomarker_name": 200, "unit": 50, "lab_status": 20, "optimality_status": 20},
}


def _rules_of(table: str) -> list[tuple[str, str, Column]]:
    rules: list[tuple[str, str, Column]] = []
    for column in NOT_NULL.get(table, []):
        rules.append(("not_null", column, F.col(column).isNull()))
    for column, limit in MAX_LENGTH.get(table, {}).items():
        rules.append(("too_long", column, F.length(column) > limit))
    if table == "biomarker_thresholds":
        rules.append(("priority_range", "priority", ~F.col("priority").between(1, 5)))
    if table == "red_flag_thresholds":
        rules.append(("urgency_value", "urgency", ~F.col("urgency").isin("URGENT", "HIGH", "MEDIUM")))
    if table == "recommendations":
        rules.append(("type_value", "type", ~F.col("type").isin("cure", "diet", "lifestyle")))
        rules.append(("condition_value", "condition", ~F.col("condition").isin("BELOW_OPTIMAL", "ABOVE_OPTIMAL", "BOTH")))
    if table == "patients":
        rules.append(("age_range", "age", ~F.col("age").between(0, 120)))
        rules.append(("sex_value", "sex", ~F.col("sex").isin("M", "F")))
    return rules


def is_invalid(table: str) -> Column:
    """Whether a row of the table breaks any of its constraints."""
    return F.coalesce(F.greatest(F.lit(False), *[bad for _, _, bad in _rules_of(table)]), F.lit(False))


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """Violated constraints of one table: (table_name, row_id, constraint_name, column_name)."""
    found = F.array_compact(
        F.array(
            *[
                F.when(bad, F.struct(F.lit(name).alias("constraint_name"), F.lit(column).alias("column_name")))
                for name, column, bad in _rules_of(table)
            ]
        )
    )
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode(found).alias("v")).select(
        "table_name", "row_id", "v.constraint_name", "v.column_name"
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations across the given operational tables; repeated rows are reported once."""
    frames = [table_violations(df, name) for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct()


def require_valid(violations: DataFrame) -> None:
    """Strict mode: raise before any write when a violation exists."""
    first = violations.limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(
            f"constraint {row['constraint_name']} violated in {row['table_name']}.{row['column_name']} (row {row['row_id']})"
        )


UNIQUE_KEYS = [
    ("biomarker_thresholds", "id"),
    ("biomarker_thresholds", "name"),
    ("red_flag_thresholds", "id"),
    ("red_flag_thresholds", "biomarker_name"),
    ("recommendations", "id"),
    ("patients", "id"),
    ("patients", "pseudonym"),
    ("analysis_reports", "id"),
    ("biomarker_results", "id"),
]


def repeated_values(df: DataFrame, column: str, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Values of a column held by more than one row, with their occurrences; NULL is skipped.

    Rows are counted by a short digest first. Only values whose digest repeats are compared
    themselves, so a table of unique keys never shuffles their text.
    """
    values = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("key_value"), digest(column).alias("digest"))
    repeated = values.groupBy("digest").count().filter("count > 1").select("digest")
    return (
        values.join(broadcast_if_small(repeated), "digest", "left_semi")
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row (exact repeats included); NULL is skipped."""
    frames = [
        repeated_values(tables[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "occurrences"
        )
        for table, column in UNIQUE_KEYS
        if table in tables
    ]
    return reduce(DataFrame.unionByName, frames)


FOREIGN_KEYS = [
    ("recommendations", "biomarker_id", "biomarker_thresholds"),
    ("analysis_reports", "patient_id", "patients"),
    ("biomarker_results", "report_id", "analysis_reports"),
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent id; repeated rows once."""
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        parents = tables[parent].select(F.col("id").alias(column)).distinct()
        if parent in ("biomarker_thresholds",):
            parents = broadcast_if_small(parents, bound_by=tables[parent])
        frames.append(
            tables[child]
            .filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("fk_column"),
                F.col("id").alias("row_id"),
                F.col(column).alias("missing_value"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct()
