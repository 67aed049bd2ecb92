"""Batch readers for the tables the jobs consume.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``:
``order_feed`` (the order log), ``order_files`` (landing files not yet
ingested), ``customer_master``, ``employee_master``, ``zones`` and
``city_outline``. Readers select only the columns a job needs so the Parquet
scan prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "employee_id",
    "quantity_products",
    "date",
    "latitude",
    "longitude",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure is raised: a table that can't be read is not an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_files")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def read_city_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_outline")


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_master")


def read_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee_master")
