"""Order deduplication.

The order log holds exact repeats (a file listed twice) and retried copies of
an order in later files, sometimes with other values. The kept copy of each
``order_id`` is the one with the earliest ``arrived_at``, then the smallest
``file_name``; all NULL ids form one group.

This is an aggregation on ``order_id`` with ``min_by`` ordered by
(``arrived_at``, ``file_name``), so Spark combines copies map-side before the
shuffle; a group of any size (all NULL ids, say) shrinks to one row per map
task instead of landing whole in one task, as it would under a
``row_number`` window. Only the columns a job asks for travel through the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.sources.tables import ORDER_FIELDS

ORDER_KEYS = ("arrived_at", "file_name")


def kept_orders(
    feed: DataFrame,
    columns: Sequence[str] = tuple(ORDER_FIELDS),
    keep_arrival: bool = False,
) -> DataFrame:
    """One row per ``order_id``: the copy that arrived first.

    ``columns`` are the order columns to keep (``order_id`` is always kept).
    With ``keep_arrival`` the kept copy's ``file_name`` and ``arrived_at`` are
    returned too.
    """
    payload = [c for c in columns if c != "order_id" and c not in ORDER_KEYS]
    if keep_arrival:
        payload += list(ORDER_KEYS)
    if not payload:
        return feed.select("order_id").distinct()
    order = F.struct(*[F.col(k) for k in ORDER_KEYS])
    # Copies tied on (arrived_at, file_name) are identical, so any of them will do.
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), order)
    out = feed.groupBy("order_id").agg(first.alias("_kept"))
    return out.select("order_id", *[F.col(f"_kept.{c}").alias(c) for c in payload])
