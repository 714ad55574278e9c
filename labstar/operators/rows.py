"""Row-set helpers: exact de-duplication and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

# Largest side, in rows, that a join may broadcast. The rule tables stay far
# below it; anything larger is left to a shuffle join (or AQE's own runtime choice).
BROADCAST_ROW_LIMIT = 200_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in all columns count once.

    Map columns cannot be grouping keys, so each map is replaced by its
    key-sorted entry array for the de-duplication (a hash aggregate over
    all columns) and rebuilt afterwards.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    if not maps:
        return df.dropDuplicates()
    as_entries = df.select(
        *[F.array_sort(F.map_entries(F.col(c))).alias(c) if c in maps else F.col(c) for c in df.columns]
    ).distinct()
    return as_entries.select(*[F.map_from_entries(F.col(c)).alias(c) if c in maps else F.col(c) for c in df.columns])


def once_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id, for tables where rows sharing an id are exact copies.

    Because copies agree in every column, a plain ``distinct`` over the
    (already projected) columns keeps exactly one row per id. It runs as a hash
    aggregate on its grouping keys, combining map-side, so many copies of one
    id never travel to a single reducer; ``dropDuplicates([id])`` would need a
    sort-based aggregate to carry the other string columns. Project first:
    every column passed in is part of the grouping key.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} must be among the columns to de-duplicate")
    return df.distinct()


_PROVEN: dict[tuple, bool] = {}


def _file_stamps(df: DataFrame) -> tuple | None:
    """(path, length, modification time) of every input file, or None when unknown."""
    try:
        files = sorted(df.inputFiles())
        if not files:
            return None
        jvm = df.sparkSession.sparkContext._jvm
        conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
        stamps = []
        for f in files:
            path = jvm.org.apache.hadoop.fs.Path(f)
            status = path.getFileSystem(conf).getFileStatus(path)
            stamps.append((f, int(status.getLen()), int(status.getModificationTime())))
        return tuple(stamps)
    except Exception:
        return None


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading at most ``max_rows + 1``.

    The answer is remembered for the same plan over the same, unchanged input
    files (same length and modification time), so a static table is counted
    once per session rather than once per join.
    """
    stamps = _file_stamps(df)
    key = None if stamps is None else (df.semanticHash(), stamps, max_rows)
    if key is not None and key in _PROVEN:
        return _PROVEN[key]
    answer = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _PROVEN[key] = answer
    return answer


def broadcast_if_small(df: DataFrame, bound_by: DataFrame | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only after checking its size bound.

    ``bound_by`` is a raw table with at least as many rows as ``df`` (for
    instance the rule table a rule lookup is built from); counting it is a
    cheap scan, while counting ``df`` itself would run its whole plan. The
    check reads at most ``max_rows + 1`` rows. A larger side gets no hint and
    joins by shuffle, or by AQE's runtime choice from measured sizes.
    """
    if has_at_most(df if bound_by is None else bound_by, max_rows):
        return F.broadcast(df)
    return df


def series_key(labels_col: str = "labels") -> F.Column:
    """A comparable, hashable identity for a labels map (its key-sorted entries)."""
    return F.array_sort(F.map_entries(F.col(labels_col)))
