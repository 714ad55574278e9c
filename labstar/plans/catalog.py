"""Rule-catalogue maintenance: merging the wide rule sheet without overwriting.

An existing row always wins (insert-if-absent); each new sheet name is taken
once, from its lowest line number. Ids of inserted rows derive from the
name, so a repeated merge produces the same rows, and a merge run on its own
output inserts nothing. All merged tables are published together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labstar.functions.ids import stable_id
from labstar.functions.numeric import round4
from labstar.sources.defaults import insert_if_absent


def derived_id(kind: str, key: Column) -> Column:
    """A stable id for an inserted rule row, derived from its name."""
    return stable_id(kind, key)


def new_threshold_rows(sheet: DataFrame, thresholds: DataFrame, now: dt.datetime) -> DataFrame:
    """Full rows for sheet names not yet in the catalogue, unless their first line breaks a constraint."""
    first = insert_if_absent(thresholds, sheet, ["name"], ["line_no"])
    ok = first.filter((F.col("priority").isNull() | F.col("priority").between(1, 5)) & (F.length("name") <= 200))
    return ok.select(
        derived_id("threshold", F.col("name")).alias("id"),
        "name",
        "unit",
        "category",
        round4(F.col("optimal_min")).alias("optimal_min"),
        round4(F.col("optimal_max")).alias("optimal_max"),
        round4(F.col("lab_min")).alias("lab_ref_min"),
        round4(F.col("lab_max")).alias("lab_ref_max"),
        F.col("priority").cast("smallint").alias("priority"),
        F.lit(None).cast("string").alias("evidence"),
        F.lit("1.0").alias("version"),
        F.lit(True).alias("is_active"),
        F.lit(now).alias("created_at"),
        F.lit(now).alias("updated_at"),
    )


def merge_rule_sheet_thresholds(sheet: DataFrame, thresholds: DataFrame, now: dt.datetime) -> DataFrame:
    """The catalogue after the merge, with the row's source ('existing' or 'sheet')."""
    cols = ["name", "unit", "category", "optimal_min", "optimal_max", "lab_ref_min", "lab_ref_max", "priority", "version", "is_active"]
    existing = thresholds.select(*cols, F.lit("existing").alias("source"))
    added = new_threshold_rows(sheet, thresholds, now).select(*cols, F.lit("sheet").alias("source"))
    return existing.unionByName(added)


def new_red_flag_rows(sheet: DataFrame, red_flags: DataFrame, now: dt.datetime) -> DataFrame:
    """Full rows for sheet names with a safety bound that have no red-flag row yet."""
    bounded = sheet.filter(F.col("red_low").isNotNull() | F.col("red_high").isNotNull())
    first = insert_if_absent(red_flags.select(F.col("biomarker_name").alias("name")), bounded, ["name"], ["line_no"])
    return first.select(
        derived_id("red_flag", F.col("name")).alias("id"),
        F.col("name").alias("biomarker_name"),
        "unit",
        round4(F.col("red_low")).alias("red_flag_low"),
        round4(F.col("red_high")).alias("red_flag_high"),
        F.lit("HIGH").alias("urgency"),
        F.format_string("%s is outside its safety bounds: refer to a physician", F.col("name")).alias("message"),
        F.lit("rule sheet import").alias("validated_by"),
        F.lit(now.date()).alias("validated_at"),
        F.lit(True).alias("is_active"),
        F.lit(now).alias("created_at"),
    )


def merge_rule_sheet_red_flags(sheet: DataFrame, red_flags: DataFrame, now: dt.datetime) -> DataFrame:
    cols = ["biomarker_name", "unit", "red_flag_low", "red_flag_high", "urgency", "is_active"]
    existing = red_flags.select(*cols, F.lit("existing").alias("source"))
    added = new_red_flag_rows(sheet, red_flags, now).select(*cols, F.lit("sheet").alias("source"))
    return existing.unionByName(added)


def default_recommendations(thresholds: DataFrame, recommendations: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One default 'cure' recommendation per rule, only when recommendations is empty.

    The emptiness test is an uncorrelated EXISTS subquery evaluated once,
    so nothing is collected and no join is needed.
    """
    rows = thresholds.filter(~recommendations.exists()).select(
        derived_id("recommendation", F.col("id")).alias("id"),
        F.col("id").alias("biomarker_id"),
        F.lit("cure").alias("type"),
        F.format_string("Supplement to raise %s into its optimal range", F.col("name")).alias("description"),
        F.lit("BELOW_OPTIMAL").alias("condition"),
        F.concat(F.col("name"), F.lit(" supplement")).alias("product_name"),
        F.lit(True).alias("is_active"),
        (F.lit(now) if now else F.current_timestamp()).alias("created_at"),
    )
    return rows
