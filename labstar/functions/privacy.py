"""Salted pseudonyms for subjects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "anon_"


def pseudonym(subject_id: Column, salt: str) -> Column:
    """'anon_' + the first 32 hex digits of SHA-256(salt || id): 128 bits, 37 characters.

    Stable for the same id and salt, and collision-resistant at any realistic
    patient count, unlike a short random token.
    """
    digest = F.sha2(F.concat(F.lit(salt), subject_id.cast("string")), 256)
    return F.concat(F.lit(PREFIX), F.substring(digest, 1, 32))
