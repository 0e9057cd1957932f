"""Broadcasting lookup tables only behind a checked size bound.

Price lists, routing tables, budgets and scorer lists are small by nature,
but a caller may pass anything.  ``bounded_broadcast`` counts at most
``max_rows + 1`` rows (a bounded job) and hints a broadcast only when the
table fits; a larger table is returned untouched, and the planner (with
adaptive execution) picks a shuffle join for it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df
