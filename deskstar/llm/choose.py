"""Selecting documents by id without moving their texts, where the ids are few enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and bytes up to which a table of ids or short results is sent to every task; larger ones are
#: joined by a shuffle.
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 64 << 20


def small(table: DataFrame, most_rows: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The table, marked for broadcast if it is measured to have at most so many rows and bytes (as JSON).
    Pass a stored table: it is read again."""
    rows, size = table.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()
    return F.broadcast(table) if rows <= most_rows and size <= most_bytes else table
