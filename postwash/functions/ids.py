"""Stable record ids derived from a source name and the source's own id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_key(source: Column | str, source_id: Column | str) -> Column:
    """The UTF-8 string 'source:source_id' that a record id is hashed from."""
    return F.concat(_col(source), F.lit(":"), _col(source_id))


def record_id(source: Column | str, source_id: Column | str) -> Column:
    """First 15 hex digits of SHA-256('source:source_id') read as an integer.

    The same post always gets the same id.  Sixty bits make a collision likely
    only near a billion records; beyond that, key the table on the full digest.
    """
    digest = F.sha2(record_key(source, source_id), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
