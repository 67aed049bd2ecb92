"""Cut a table into ranges of a column whose texts take about as many bytes each."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Smaller pieces tried for each range, to even out long texts.
PIECES = 8
_BEFORE_ALL = -(1 << 63)


def _piece(column: str, bounds: np.ndarray) -> Column:
    """Number of the piece between ``bounds`` that a value falls in; nulls are in the first."""

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(), "left").astype(np.int32))

    return place(F.coalesce(F.col(column), F.lit(_BEFORE_ALL)))


def byte_ranges(rows: DataFrame, column: str, text: str, most: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with ``name``, a range of ``column``, and the number of ranges.

    The texts of a range take about ``most`` bytes. Every value of one range is
    below all of the next, and equal values share a range. Nulls are in the
    first. The driver gets a few numbers for each range.
    """
    size = F.octet_length(text)
    total = rows.agg(F.sum(size)).first()[0] or 0
    pieces = PIECES * (total // most) + 1
    if pieces == 1:
        return rows.withColumn(name, F.lit(0)), 1
    # One literal: thousands of them would slow the planner down.
    shares = F.from_json(F.lit(json.dumps([i / pieces for i in range(1, pieces)])), "array<double>")
    found = rows.agg(F.percentile_approx(column, shares, 4 * pieces)).first()[0]
    if not found:
        return rows.withColumn(name, F.lit(0)), 1
    fine = np.unique(np.array(found, np.int64))
    sizes = np.zeros(len(fine) + 1, np.int64)
    for piece, taken in rows.groupBy(_piece(column, fine).alias("piece")).agg(F.sum(size)).collect():
        sizes[piece] = taken or 0
    bounds, held = [], 0
    for bound, taken, after in zip(fine, sizes[:-1], sizes[1:], strict=True):
        held += taken
        if held + after > most:
            bounds.append(bound)
            held = 0
    return rows.withColumn(name, _piece(column, np.array(bounds, np.int64))), len(bounds) + 1
