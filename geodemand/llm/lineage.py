"""Helpers for jobs of many steps: stored steps, and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from geodemand.operators.stored import stored

__all__ = ["small", "stored"]

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 500_000


def small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, marked for broadcast if they are few; else a join shuffles both sides.

    ``rows`` should be stored: they are counted here.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
