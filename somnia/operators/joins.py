"""Joins of large tables to small per-subject (or per-file) dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from somnia.session import materialize

# Largest dimension table, in rows and in bytes, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20


def _is_small(stable: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether a table keeps both limits; rows with strings, lists or maps are measured by their text form."""
    rows = stable.count()
    if rows == 0 or rows > max_rows:
        return rows == 0
    varied = [f.name for f in stable.schema if isinstance(f.dataType, ArrayType | BinaryType | MapType | StringType | StructType)]
    fixed = 8 * rows * (len(stable.columns) - len(varied))
    return fixed + (stable.agg(F.sum(F.octet_length(F.to_json(F.struct(*varied))))).first()[0] if varied else 0) <= max_bytes


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``dim`` marked for broadcast when its checked size allows, else as it is.

    A join of a large table to a table of one row per subject on
    ``subject_id`` alone would otherwise shuffle the large table by subject,
    sending a long-term subject's rows to a single task.  The table is
    checkpointed first, so measuring it does not compute it twice; above
    ``max_rows`` or ``max_bytes`` the join falls back to a shuffle join, which
    adaptive execution can split when one key is skewed.
    """
    stable = materialize(dim)
    return F.broadcast(stable) if _is_small(stable, max_rows, max_bytes) else stable
