"""Distributed quantile cut-offs.

``exact_percentiles`` returns, for each probability p, the least value t with
at least p of the non-NULL values at or below t (``percentile_disc``). Instead
of gathering every value into one aggregation buffer, it brackets each target
rank with ``percentile_approx`` (rank error n / accuracy), confirms the bracket
with exact counts, and resolves the rank inside the bracket from per-value
counts. Only values inside the narrow brackets ever meet in one task.

``approx_percentiles`` is the sketch alone, with a caller-chosen rank error.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BRACKET_ACCURACY = 10_000


def approx_percentiles(df: DataFrame, column: str, probs: list[float], rank_error: float) -> list:
    """Approximate percentiles with at most ``rank_error`` relative rank error.

    The sketch rounds ranks, which counts among few values, so it runs at half the error.
    """
    accuracy = math.ceil(2 / rank_error)
    row = df.agg(
        F.percentile_approx(F.col(column), probs, accuracy).alias("q")
    ).first()
    return list(row["q"]) if row["q"] is not None else [None] * len(probs)


def _target_rank(p: float, n: int) -> int:
    k = Fraction(str(p)) * n
    return max(1, int(-(-k.numerator // k.denominator)))


def exact_percentiles(df: DataFrame, column: str, probs: list[float]) -> list:
    """Exact ``percentile_disc`` values of ``column`` for each p in ``probs``."""
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return [None] * len(probs)
    delta = 2.0 / BRACKET_ACCURACY
    lows = [max(0.0, p - delta) for p in probs]
    highs = [min(1.0, p + delta) for p in probs]
    row = vals.agg(
        F.percentile_approx("v", lows, BRACKET_ACCURACY).alias("lo"),
        F.percentile_approx("v", highs, BRACKET_ACCURACY).alias("hi"),
    ).first()
    ks = [_target_rank(p, n) for p in probs]
    # Exact counts confirm each bracket; a failed side widens to the full range.
    checks = []
    for i, (lo, hi) in enumerate(zip(row["lo"], row["hi"])):
        checks += [
            F.count_if(F.col("v") < F.lit(lo)).alias(f"below_{i}"),
            F.count_if(F.col("v") <= F.lit(hi)).alias(f"upto_{i}"),
        ]
    counts = vals.agg(*checks).first()
    brackets = []
    for i, (lo, hi) in enumerate(zip(row["lo"], row["hi"])):
        below = counts[f"below_{i}"]
        if below >= ks[i]:
            lo, below = None, 0
        if counts[f"upto_{i}"] < ks[i]:
            hi = None
        brackets.append((lo, hi, ks[i] - below))
    out = []
    for i, (lo, hi, rank) in enumerate(brackets):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("v") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("v") <= F.lit(hi))
        per_value = vals.where(cond).groupBy("v").count()
        w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hit = (
            per_value.withColumn("cum", F.sum("count").over(w))
            .where(F.col("cum") >= rank)
            .agg(F.min("v").alias("v"))
            .first()
        )
        out.append(hit["v"])
    return out


def quartile_band(total: str, cuts: list) -> F.Column:
    """1 above q3, 2 above q2, 3 above q1, else 4 (NULL totals included)."""
    q1, q2, q3 = cuts
    t = F.col(total)
    if q1 is None:
        return F.lit(4)
    return (
        F.when(t > F.lit(q3), 1)
        .when(t > F.lit(q2), 2)
        .when(t > F.lit(q1), 3)
        .otherwise(4)
    )
