"""Join helpers that broadcast a side only after proving its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (station list, cloud codes, request keys) are broadcast only when a
# bounded count shows they hold at most this many rows.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small, else leave it to a shuffle join.

    Beyond the bound the join falls back to a sort-merge join, which adaptive
    execution may still turn into a broadcast once it has measured the real size.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
