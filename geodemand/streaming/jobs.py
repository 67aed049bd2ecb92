"""Runnable streaming jobs over a tables folder.

Each job streams its source from the folder (``order_files`` for landing
files, ``order_feed`` for the order log), keeps its checkpoint and output in
the folder's store, runs until the available input is processed and returns
the resulting table. Running a job again continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geodemand.plans import jobs as batch_jobs
from geodemand.plans.enrich import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from geodemand.plans.layers import Layers
from geodemand.plans.store import store_for
from geodemand.session import use_utc
from geodemand.sources.landing import EXTRA_FIELDS, ORDER_SCHEMA, RAW_COLUMNS
from geodemand.sources.tables import table_path
from geodemand.streaming import pipelines as P
from geodemand.streaming.dedup import BATCH_COLUMN, BatchTable
from geodemand.streaming.sources import LANDING_FILE_SCHEMA, stream_parquet_table

RAW_SCHEMA = ", ".join(
    f"{c} {ORDER_SCHEMA[c].dataType.simpleString().upper()}" for c in RAW_COLUMNS
)
RAW_BATCH_STRUCT = T.StructType(
    [ORDER_SCHEMA[c] for c in RAW_COLUMNS] + [T.StructField(BATCH_COLUMN, T.IntegerType())]
)


def _landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet_table(spark, table_path(tables_dir, "order_files"), LANDING_FILE_SCHEMA)


def _order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet_table(spark, table_path(tables_dir, "order_feed"))


def _checkpoint(spark: SparkSession, tables_dir: str, name: str) -> str:
    return store_for(spark, tables_dir).checkpoint(name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> BatchTable:
    return BatchTable(spark, store_for(spark, tables_dir).path(name))


def ingest_landing_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files to the raw order table, each order id once, across restarts."""
    use_utc(spark)
    raw = _table(spark, tables_dir, "bronze_orders")
    P.ingest_landing(
        spark, _landing_stream(spark, tables_dir), raw.write, _checkpoint(spark, tables_dir, "bronze_orders")
    )
    return raw.read(RAW_SCHEMA).select(*RAW_COLUMNS)


def ingest_landing_orders_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ingest_landing_orders``, also taking the fields newer files add.

    The table starts with the seven order fields. It gets each new column with
    the first micro-batch that has a value for it.
    """
    use_utc(spark)
    name = "bronze_orders_evolving"
    layers = Layers(spark, store_for(spark, tables_dir).root)
    layers.declare({name: RAW_SCHEMA})
    P.ingest_landing(
        spark,
        _landing_stream(spark, tables_dir),
        lambda rows, batch_id: layers.write_used_columns(name, rows, batch_id),
        _checkpoint(spark, tables_dir, name),
        evolving=True,
    )
    layers.add_columns(name, EXTRA_FIELDS)
    return layers.read(name)


def enrich_orders_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order log, streamed and enriched once per order id."""
    use_utc(spark)
    out = _table(spark, tables_dir, "silver_orders_stream")
    P.enrich_incremental(
        spark,
        _order_stream(spark, tables_dir),
        batch_jobs.zones_index(spark, tables_dir),
        out,
        _checkpoint(spark, tables_dir, "silver_orders_stream"),
    )
    return out.read(ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def enrich_order_log(spark: SparkSession, tables_dir: str, log_path: str) -> DataFrame:
    """Enrich a writable order log (the export plus merged landing orders) as a stream.

    Files the merges append to the log are picked up by the next run.
    """
    use_utc(spark)
    out = _table(spark, tables_dir, "silver_orders")
    P.enrich_incremental(
        spark,
        stream_parquet_table(spark, log_path),
        batch_jobs.zones_index(spark, tables_dir),
        out,
        _checkpoint(spark, tables_dir, "silver_orders"),
    )
    return out.read(ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def stream_landing_to_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files to raw orders to enriched orders: two streams, two checkpoints.

    The second stream reads only files the first has committed to the raw
    table, and deduplicates again, so a replayed raw micro-batch adds nothing.
    """
    use_utc(spark)
    raw = _table(spark, tables_dir, "chain_bronze_orders")
    P.ingest_landing(
        spark, _landing_stream(spark, tables_dir), raw.write, _checkpoint(spark, tables_dir, "chain_bronze_orders")
    )
    raw_stream = stream_parquet_table(spark, raw.path, RAW_BATCH_STRUCT)
    out = _table(spark, tables_dir, "chain_silver_orders")
    P.enrich_incremental(
        spark,
        raw_stream,
        batch_jobs.zones_index(spark, tables_dir),
        out,
        _checkpoint(spark, tables_dir, "chain_silver_orders"),
        position=(BATCH_COLUMN,),
    )
    return out.read(ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def _running(spark, tables_dir, name, payload, delta, with_zones=False) -> DataFrame:
    use_utc(spark)
    deltas = _table(spark, tables_dir, f"{name}_deltas")
    index = batch_jobs.zones_index(spark, tables_dir) if with_zones else None
    P.running_report(
        spark, _order_stream(spark, tables_dir), deltas,
        _checkpoint(spark, tables_dir, f"{name}_deltas"), payload, delta, index,
    )
    return deltas.read()


def stream_daily_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    deltas = _running(
        spark, tables_dir, "stream_daily_operations", ["quantity_products", "date"], P.daily_delta
    )
    return P.daily_operations_view(deltas)


def stream_inconsistency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    deltas = _running(
        spark, tables_dir, "stream_inconsistency_counts",
        ["quantity_products", "date", "district"], P.daily_delta, with_zones=True,
    )
    return P.inconsistency_view(deltas)


def stream_zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    deltas = _running(
        spark, tables_dir, "stream_zone_totals",
        ["quantity_products", "district", "neighborhood"], P.zone_delta, with_zones=True,
    )
    return P.zone_totals_view(deltas)


def stream_employee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    deltas = _running(
        spark, tables_dir, "stream_employee_totals",
        ["employee_id", "quantity_products"], P.employee_delta,
    )
    return P.employee_totals_view(deltas)


def dedup_orders_bounded_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order stream without repeats that arrive within 7 days of each other."""
    use_utc(spark)
    out = _table(spark, tables_dir, "bronze_orders_bounded")
    P.dedup_bounded(_order_stream(spark, tables_dir), out, _checkpoint(spark, tables_dir, "bronze_orders_bounded"))
    return out.read()
