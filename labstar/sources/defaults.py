"""Appending rows with column defaults, and insert-if-absent merges.

An *omitted* column takes its declared default (id, priority 3, version
'1.0', active, zero red flags, timestamps); a column supplied as NULL stays
NULL.

Every append has a name. Default ids derive from that name, the row's content and its
number among equal rows: equal rows get different ids, another append gets other ids,
and an append that failed half-way gets the same ones when it runs again. Once an append
is stored, appending under its name again adds nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labstar.functions.ids import stable_id
from labstar.sources import store
from labstar.sources.schemas import TABLES

# Equal rows that one task numbers at a time.
EQUAL_ROWS = 10_000


def _with_ids(rows: DataFrame, append: str) -> DataFrame:
    """Adds an id made from the append's name, the row's content and its number among equal rows.

    Equal rows are counted, then written out again in blocks, so that very many of them
    are dealt over several tasks.
    """
    columns = [F.col(c) for c in rows.columns]
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_n"))
    blocks = counted.withColumn("_from", F.explode(F.expr(f"sequence(0L, _n - 1, {EQUAL_ROWS}L)")))
    blocks = blocks.repartition(*columns, "_from")
    numbered = blocks.withColumn("_number", F.explode(F.expr(f"sequence(_from, least(_n, _from + {EQUAL_ROWS}) - 1)")))
    content = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return numbered.select(stable_id("append", F.lit(append), content, F.col("_number")).alias("id"), *columns)


def column_defaults(table: str, now: dt.datetime) -> dict[str, Column]:
    ts = F.lit(now)
    common = {"created_at": ts}
    per_table = {
        "biomarker_thresholds": {"priority": F.lit(3).cast("smallint"), "version": F.lit("1.0"), "is_active": F.lit(True), "updated_at": ts},
        "red_flag_thresholds": {"is_active": F.lit(True)},
        "recommendations": {"is_active": F.lit(True)},
        "patients": {"updated_at": ts},
        "analysis_reports": {"has_red_flags": F.lit(False), "red_flag_count": F.lit(0).cast("smallint")},
        "biomarker_results": {"is_red_flag": F.lit(False)},
    }
    return {**common, **per_table.get(table, {})}


def with_defaults(rows: DataFrame, table: str, now: dt.datetime, append: str = "") -> DataFrame:
    """Rows of the named append completed to the table's declared schema: omitted columns get defaults or NULL."""
    schema = TABLES[table]
    defaults = column_defaults(table, now)
    present = set(rows.columns)
    out = rows
    if "id" in schema.fieldNames() and "id" not in present:
        out = _with_ids(rows, append)
    for field in schema.fields:
        if field.name in present or field.name == "id":
            continue
        out = out.withColumn(field.name, defaults.get(field.name, F.lit(None)).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_with_defaults(
    spark: SparkSession, rows: DataFrame, table: str, home: str, append: str, now: dt.datetime
) -> bool:
    """Store the rows, completed with defaults, as the named append to a table; False if it is there already."""
    folder = _append_folder(home, table, append)
    if store.latest_run(spark, folder):
        return False
    run = store.new_run(folder)
    store.write_tables(run, {table: with_defaults(rows, table, now, append)})
    store.publish(spark, run, {"append": append})
    return True


def read_append(spark: SparkSession, table: str, home: str, append: str) -> DataFrame | None:
    """The rows of one append; of two that ran at the same time the first to start counts."""
    runs = store.published_runs(spark, _append_folder(home, table, append))
    return spark.read.schema(TABLES[table]).parquet(f"{runs[-1]}/{table}") if runs else None


def _append_folder(home: str, table: str, append: str) -> str:
    return f"{home.rstrip('/')}/{table}/append-{hashlib.sha256(append.encode()).hexdigest()}"


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Rows of ``incoming`` to insert: keys absent from ``target``, first row per key by ``order``.

    An existing row always wins, as with ON CONFLICT DO NOTHING. The first row is an
    aggregate, so a key repeated very often is reduced before the shuffle.
    """
    rest = [c for c in incoming.columns if c not in (*key, *order)]
    first = incoming.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_first")).select(*key, "_first.*")
    return first.join(target.select(*key).distinct(), key, "left_anti").select(*incoming.columns)
