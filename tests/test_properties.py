"""Property tests: Spark results equal small pure-Python references on generated rows."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geodemand.functions.expressions import ratio_half_up
from geodemand.operators.dedup import kept_orders

T0 = dt.datetime(2025, 3, 1)

copies = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.integers(min_value=0, max_value=5),          # arrival, minutes after T0
        st.sampled_from(["f1", "f2", "f3", "f4"]),
        st.integers(min_value=0, max_value=100),
    ),
    min_size=1,
    max_size=30,
)


def reference_kept(rows):
    # Rows sharing a file name are copies of one another, as in the order log.
    by_file = {}
    for oid, minute, fname, qty in rows:
        by_file.setdefault((fname, minute), (oid, minute, fname, qty))
    best = {}
    for oid, minute, fname, qty in by_file.values():
        key = (minute, fname)
        if oid not in best or key < best[oid][0]:
            best[oid] = (key, qty)
    return {oid: v[1] for oid, v in best.items()}, list(by_file.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=copies, parts=st.integers(min_value=1, max_value=5))
def test_kept_orders_matches_reference(spark, rows, parts):
    expected, files = reference_kept(rows)
    data = [(oid, T0 + dt.timedelta(minutes=m), f, q) for oid, m, f, q in files]
    # Repeat every row to mimic files listed twice; the result must not change.
    feed = spark.createDataFrame(
        data + data, "order_id STRING, arrived_at TIMESTAMP, file_name STRING, quantity_products INT"
    ).repartition(parts)
    got = {r["order_id"]: r["quantity_products"]
           for r in kept_orders(feed, ["order_id", "quantity_products"]).collect()}
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_ratio_half_up_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "a BIGINT, b BIGINT")
    got = [r["r"] for r in df.select(ratio_half_up("a", "b", 3).alias("r")).collect()]
    expected = [float((Fraction(a, b) * 1000 + Fraction(1, 2)) // 1) / 1000 for a, b in pairs]
    assert got == expected
