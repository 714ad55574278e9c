"""Stable identifiers derived from natural keys.

Ids generated at random would differ when a job or micro-batch is replayed;
deriving them from the row's natural key makes replays produce identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(kind: str, *keys: Column) -> Column:
    """A 36-character id (8-4-4-4-12 hex digits of MD5) from a kind tag and natural-key columns.

    NULL key parts are written as an empty field, so they still give a stable id.
    """
    parts = [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    h = F.md5(F.concat_ws("\u001f", F.lit(kind), *parts))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
