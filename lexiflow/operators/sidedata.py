"""Size checks for side inputs that are shipped whole to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table, in rows, that joins are allowed to broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_rows(df: DataFrame, limit: int) -> list | None:
    """Collect ``df`` when it has at most ``limit`` rows, else return None.

    Only ``limit + 1`` rows ever reach the driver, so the check itself is
    bounded whatever the size of ``df``.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join when its row count is at most ``limit``.

    Larger tables are returned unchanged, so the join falls back to a shuffle
    join planned by Spark.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
