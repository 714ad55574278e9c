"""Submissions from the text of uploaded lab report files.

Each printed line of a file is one `(text) Tj` source line; a result is printed as
`name | value | unit | reference range`, where the range may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labstar.functions.classify import VALUE_LIMIT
from labstar.functions.ids import stable_id
from labstar.operators.rules import active_rules
from labstar.sources.schemas import SUBMISSIONS

PRINTED = r"(?m)^\((.*)\) Tj$"
NUMBER = r"^[+-]?[0-9]+([.,][0-9]+)?$"


def unescaped(text: Column) -> Column:
    """Printed text without its escapes: a backslash before a character or an octal code."""
    parts = F.regexp_extract_all(text, F.lit(r"\\[0-7]{3}|\\.|[^\\]+"), F.lit(0))
    plain = F.transform(
        parts,
        lambda part: F.when(part.rlike(r"^\\[0-7]{3}$"), F.chr(F.conv(F.substr(part, F.lit(2)), 8, 10).cast("int")))
        .when(part.startswith("\\"), F.substr(part, F.lit(2)))
        .otherwise(part),
    )
    return F.array_join(plain, "")


def extract_submissions(files: DataFrame, manifest: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One submission per listed file with text: its measurements and how many could be read.

    A result needs a name and a number; decimal commas are read as points, names
    take the spelling of the rule catalogue, and the micro sign becomes `u`.
    extraction_confidence is the share of result lines that gave a measurement,
    NULL for a file without any. Files with NULL content give no row.
    """
    listed = manifest.select("object_id").distinct()
    spelling = thresholds.groupBy(F.lower("name").alias("key")).agg(F.min("name").alias("name"))
    # One entry per catalogue rule, a table that does not grow.
    spelling = spelling.select(F.map_from_entries(F.collect_list(F.struct("key", "name")))).scalar()
    lines = F.transform(F.regexp_extract_all("content", F.lit(PRINTED), F.lit(1)), unescaped)
    read = files.where("content IS NOT NULL").join(listed, "object_id", "left_semi").select(
        "object_id", "uploaded_at", lines.alias("lines"), spelling.alias("spelling")
    )
    cells = F.transform("lines", lambda line: F.transform(F.split(line, r"\|"), lambda cell: F.trim(cell)))
    read = read.withColumn("results", F.filter(cells, lambda row: F.size(row) >= 3))

    def measurement(row: Column, position: Column) -> Column:
        number = F.when(row[1].rlike(NUMBER), F.replace(row[1], F.lit(","), F.lit(".")).cast("double"))
        return F.struct(
            stable_id("file", F.col("object_id"), position).alias("id"),
            F.coalesce(F.element_at("spelling", F.lower(row[0])), F.when(row[0] != "", row[0])).alias("biomarker_name"),
            number.alias("value"),
            F.when(row[2] != "", F.translate(row[2], "µμ", "uu")).alias("unit"),
        )

    usable = F.filter(F.transform("results", measurement), lambda m: m["biomarker_name"].isNotNull() & m["value"].isNotNull())
    dated = F.filter("lines", lambda line: line.startswith("Report date: "))
    return read.withColumn("measurements", usable).select(
        stable_id("file", F.col("object_id")).alias("report_id"),
        "object_id",
        F.get("lines", F.lit(0)).alias("lab_name"),
        F.substr(F.get(dated, F.lit(0)), F.lit(14)).try_cast("date").alias("report_date"),
        F.col("uploaded_at").alias("received_at"),
        F.try_divide(F.size("measurements"), F.size("results")).cast("decimal(4,3)").alias("extraction_confidence"),
        "measurements",
    )


def read_results(files: DataFrame, thresholds: DataFrame) -> DataFrame:
    """What each uploaded file says: the head of its report and ``results``, its result lines.

    A result line has a position, the printed name and value, the measurement that can be stored and
    the reason if there is none. A name takes the spelling of its active rule, an exactly
    equal one first; the value must be a plain number below the limit of stored values.
    """
    names = active_rules(thresholds).select("name")
    by_name = names.select(F.map_from_entries(F.collect_set(F.struct("name", "name")))).scalar()
    by_key = names.groupBy(F.lower("name").alias("key")).agg(F.min("name").alias("name"))
    by_key = by_key.select(F.map_from_entries(F.collect_list(F.struct("key", "name")))).scalar()
    lines = F.transform(F.regexp_extract_all("content", F.lit(PRINTED), F.lit(1)), unescaped)
    # Both maps have one entry per rule, a table that does not grow.
    read = files.select("object_id", "uploaded_at", lines.alias("lines"), by_name.alias("by_name"), by_key.alias("by_key"))
    cells = F.filter(F.transform("lines", lambda line: F.split(line, r"\|")), lambda row: F.size(row) >= 3)

    def result(row: Column, position: Column) -> Column:
        name, printed = F.trim(row[0]), F.trim(row[1])
        rule = F.coalesce(F.element_at("by_name", name), F.element_at("by_key", F.lower(name)))
        value = F.when(printed.rlike(r"^[0-9]+([.,][0-9]+)?$"), F.replace(printed, F.lit(","), F.lit(".")).cast("double"))
        reason = F.when(value.isNull(), "not_a_number").when(value >= VALUE_LIMIT, "value_out_of_range").when(rule.isNull(), "unknown_biomarker")
        return F.struct(
            position.alias("position"),
            name.alias("name"),
            printed.alias("printed"),
            F.struct(stable_id("file", F.col("object_id"), position).alias("id"), rule.alias("biomarker_name"), value.alias("value")).alias("m"),
            reason.alias("reason"),
        )

    dated = F.regexp_extract(F.array_join("lines", "\n"), r"Report date:[ ]*([0-9-]*)", 1)
    return read.select(
        "object_id",
        "uploaded_at",
        F.trim(F.get("lines", F.lit(0))).alias("lab_name"),
        dated.try_cast("date").alias("report_date"),
        F.coalesce(F.transform(cells, result), F.array()).alias("results"),
    )


def as_submissions(read: DataFrame) -> DataFrame:
    """The files as submissions of their storable results, each under its file's id."""
    kept = F.filter("results", lambda r: r["reason"].isNull())
    known = {
        "report_id": F.col("object_id"),
        "lab_name": F.col("lab_name"),
        "report_date": F.col("report_date"),
        "received_at": F.col("uploaded_at"),
        "extraction_confidence": F.try_divide(F.size(kept), F.size("results")),
        "measurements": F.transform(kept, lambda r: r["m"]),
    }
    return read.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SUBMISSIONS.fields])


def refused_results(read: DataFrame) -> DataFrame:
    """Result lines that cannot be stored, and files without any that can, each with the reason."""
    lines = read.select("object_id", F.inline("results")).where("reason IS NOT NULL").select("object_id", "position", "name", "printed", "reason")
    empty = read.where(~F.exists("results", lambda r: r["reason"].isNull()))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("position", "int"), ("name", "string"), ("printed", "string"))]
    return lines.unionByName(empty.select("object_id", *nothing, F.lit("no_storable_result").alias("reason")))
