"""Broadcast a join side only after checking that it is small.

A dimension such as the airport table has a bounded size, but the bound is a
property of the data, not of the code.  ``small_side`` counts at most
``max_rows + 1`` rows of the side and only then adds the broadcast hint;
past the limit the plain DataFrame is returned and Spark falls back to a
shuffle join, which AQE can still convert at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if is_small(df, max_rows) else df
