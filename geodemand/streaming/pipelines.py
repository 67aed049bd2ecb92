"""Streaming jobs: ingest, enrich and running reports over the order stream.

Each job reads a stream, deduplicates it with ``first_copies`` and hands the
ids first seen in each micro-batch to an idempotent sink. Runs use
``availableNow``: they process what has landed since the checkpoint and stop,
so a schedule can start them as often as it likes.

Running reports are kept as per-micro-batch *delta* tables (one folder per
batch); reading a report sums the deltas per key. Aggregates over the busy
rep or a busy day are therefore combined map-side inside each micro-batch,
and the reader's final aggregate is over one row per key per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.expressions import ratio_half_up
from geodemand.operators.spatial import ZoneIndex
from geodemand.plans.enrich import ENRICHED_COLUMNS, enrich, with_zone
from geodemand.plans.landing import POSITION
from geodemand.plans.reports import unresolved
from geodemand.sources.landing import EXTRA_FIELDS, RAW_COLUMNS, landing_records
from geodemand.sources.tables import ORDER_FIELDS
from geodemand.functions.expressions import parse_event_time
from geodemand.streaming.dedup import BatchTable, first_copies, run_to_completion
from geodemand.streaming.expiring import drop_recent_repeats

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the keys of a store costs one more lookup for each row written, and no job reads the count.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ORDER_POSITION = ("arrived_at", "file_name")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), not on the JVM heap.

    The provider is recorded in each new checkpoint; restarts keep the one the
    checkpoint was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(COUNT_STATE_ROWS, "false")


# --- landing files to the raw order table --------------------------------------


def ingest_landing(
    spark: SparkSession,
    landing: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    evolving: bool = False,
) -> None:
    """Append each order id's first record from newly landed files to the raw order table.

    ``write`` takes the new rows and number of each micro-batch. With
    ``evolving`` they also have the fields that newer files add.
    """
    use_rocksdb_state(spark)
    cols = RAW_COLUMNS + ([f.name for f in EXTRA_FIELDS.fields] if evolving else [])
    first = first_copies(landing_records(landing, extra=evolving), POSITION, cols)
    run_to_completion(first, checkpoint, lambda rows, batch_id: write(rows.select(*cols), batch_id))


# --- order log to the enriched-orders table ------------------------------------


def enrich_incremental(
    spark: SparkSession,
    orders: DataFrame,
    index: ZoneIndex,
    enriched: BatchTable,
    checkpoint: str,
    position: tuple[str, ...] = ORDER_POSITION,
) -> None:
    """Enrich each order id once, from its earliest copy, into ``enriched``.

    Zones are assigned before deduplication, by a stream-static broadcast
    join, so the stateful step carries finished rows.
    """
    use_rocksdb_state(spark)
    cols = [c for c in ENRICHED_COLUMNS if c != "order_id"]
    rows = enrich(orders, index, keep=tuple(position))
    first = first_copies(rows, position, cols)

    def sink(new: DataFrame, batch_id: int) -> None:
        enriched.write(new.select(*ENRICHED_COLUMNS), batch_id)

    run_to_completion(first, checkpoint, sink)


# --- running reports ------------------------------------------------------------


def running_report(
    spark: SparkSession,
    orders: DataFrame,
    deltas: BatchTable,
    checkpoint: str,
    payload: list[str],
    delta: Callable[[DataFrame], DataFrame],
    index: ZoneIndex | None = None,
) -> None:
    """Maintain a report's per-batch deltas from the ids first seen in each micro-batch."""
    use_rocksdb_state(spark)
    rows = orders
    if index is not None:
        rows = with_zone(rows, index)
    first = first_copies(rows, ORDER_POSITION, payload)

    def sink(new: DataFrame, batch_id: int) -> None:
        deltas.write(delta(new), batch_id)

    run_to_completion(first, checkpoint, sink)


def daily_delta(new: DataFrame) -> DataFrame:
    t = parse_event_time("date")
    return new.groupBy(F.to_date(t).alias("approved_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity_products").cast("bigint").alias("total_products"),
        F.count_if(F.col("order_id").isNotNull() & unresolved()).alias("error_orders")
        if "district" in new.columns else F.lit(0).cast("bigint").alias("error_orders"),
    )


def daily_operations_view(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy("approved_date").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_products").cast("bigint").alias("total_products"),
    )
    return agg.select(
        "approved_date", "total_orders", "total_products",
        ratio_half_up("total_products", "total_orders", 2).alias("avg_products_per_order"),
    )


def inconsistency_view(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy("approved_date").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("error_orders").cast("bigint").alias("_errors"),
    )
    errors = F.when(F.col("approved_date").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_errors"))
    return agg.select("approved_date", "total_orders", errors.alias("total_error_orders")).withColumn(
        "percent_errors",
        F.coalesce(ratio_half_up("total_error_orders", "total_orders", 3), F.lit(0.0)),
    )


def zone_delta(new: DataFrame) -> DataFrame:
    return new.groupBy("district", "neighborhood").agg(
        F.count("order_id").alias("orders"),
        F.sum("quantity_products").cast("bigint").alias("units"),
    )


def zone_totals_view(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("district", "neighborhood").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
    )


def employee_delta(new: DataFrame) -> DataFrame:
    return new.groupBy("employee_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("quantity_products").cast("bigint").alias("units"),
        F.max("arrived_at").alias("last_order_at"),
    )


def employee_totals_view(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("employee_id").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.max("last_order_at").alias("last_order_at"),
    )


# --- bounded-state deduplication ------------------------------------------------


def dedup_bounded(orders: DataFrame, out: BatchTable, checkpoint: str, days: float = 7, buckets: int = 64) -> None:
    """Append each order unless a copy of its id that arrived within ``days`` is already out.

    A copy that arrives later than that passes as new, and no id is ever lost.
    """
    use_rocksdb_state(orders.sparkSession)
    fields = orders.select(*ORDER_FIELDS, "file_name", "arrived_at")
    (
        drop_recent_repeats(fields, days, buckets)
        .writeStream.outputMode("append")
        .foreachBatch(out.write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
