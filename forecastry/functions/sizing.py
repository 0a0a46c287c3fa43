"""Size checks before anything is broadcast or collected.

A side is broadcast only when a bounded probe proves it small: ``limit(n+1)``
stops reading as soon as ``n + 1`` rows are seen, so the probe is cheap even
on a huge table.  Beyond the bound the plain join is kept and Spark's adaptive
execution picks the strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
COLLECT_MAX_ROWS = 10_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def bounded_collect(df: DataFrame, max_rows: int = COLLECT_MAX_ROWS, what: str = "rows"):
    """Collect a small table to the driver, refusing anything over the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"refusing to collect more than {max_rows} {what}")
    return rows
