"""The layer tables by name: declared before they are filled, read and streamed through the catalog.

Each table is a folder of Parquet files that the catalog knows under a name and
a schema. A declared table without files reads as empty, so a job may run before
those that fill its inputs. Streams write one folder for each micro-batch into
the table; readers see all of them. Where the catalog forgets tables between
sessions, declaring them again finds their rows and any columns added since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from geodemand.sources.tables import read_if_written

BRONZE = {
    "bronze_orders": (
        "latitude DOUBLE, longitude DOUBLE, date STRING, customer_id STRING, employee_id STRING, "
        "quantity_products INT, order_id STRING"
    ),
    "bronze_customers": "customer_id BIGINT, name STRING, phone STRING, email STRING, address STRING",
    "bronze_employees": "employee_id BIGINT, name STRING, phone STRING, email STRING, address STRING, comission DOUBLE",
    "bronze_geodata": (
        "OBJECTID BIGINT, CODIGO STRING, NOMBRE STRING, IDENTIFICACION STRING, LIMITEMUNICIPIOID STRING, "
        "SUBTIPO_COMUNACORREGIMIENTO BIGINT, LINK_DOCUMENTO INT, SHAPEAREA DOUBLE, SHAPELEN DOUBLE, geometry BINARY"
    ),
    "bronze_city_outline": (
        "DPTOMPIO STRING, DPTO_CCDGO STRING, MPIO_CCDGO STRING, MPIO_CNMBR STRING, MPIO_CCNCT STRING, geometry BINARY"
    ),
}
SILVER = {
    "silver_orders": (
        "partition_date STRING, order_id STRING, customer_id STRING, employee_id STRING, quantity_products INT, "
        "latitude DOUBLE, longitude DOUBLE, district STRING, neighborhood STRING, event_date STRING, event_year INT, "
        "event_month INT, event_day INT, event_hour INT, event_minute INT, event_second INT"
    ),
    "silver_customers": (
        "customer_id BIGINT, name STRING, phone STRING, email STRING, address STRING, first_purchase TIMESTAMP, "
        "last_purchase TIMESTAMP, total_orders BIGINT, total_products BIGINT, min_quantity_sold INT, "
        "max_quantity_sold INT, load_date TIMESTAMP, days_as_customer INT"
    ),
    "silver_employees": (
        "employee_id BIGINT, name STRING, phone STRING, email STRING, address STRING, comission DOUBLE, "
        "first_sale TIMESTAMP, last_sale TIMESTAMP, total_orders BIGINT, total_products BIGINT, min_quantity_sold INT, "
        "max_quantity_sold INT, load_date TIMESTAMP, days_since_first_sale INT"
    ),
}
GOLD = {
    "gold_location_customers": (
        "district STRING, neighborhood STRING, total_products BIGINT, ranking INT, longitude DOUBLE, latitude DOUBLE"
    ),
    "gold_performance_employees": (
        "employee_id STRING, total_products BIGINT, performance_quartile INT, name STRING, comission DOUBLE, "
        "commission_amount DOUBLE"
    ),
    "gold_location_employees": (
        "employee_id STRING, district STRING, neighborhood STRING, latitude DOUBLE, longitude DOUBLE, "
        "last_location TIMESTAMP, name STRING, phone STRING, email STRING"
    ),
    # "performace" is the name that dashboards already use.
    "gold_performace_operation": (
        "approved_date DATE, total_orders BIGINT, total_products BIGINT, avg_products_per_order DOUBLE"
    ),
    "gold_inconsistencies_report": (
        "approved_date DATE, total_orders BIGINT, total_error_orders BIGINT, percent_errors DOUBLE"
    ),
    "gold_train_model_dataset": (
        "neighborhood STRING, event_date DATE, quantity_products BIGINT, day_number INT, demand_lag_1 BIGINT, "
        "demand_lag_2 BIGINT, avg_demand_2d DOUBLE"
    ),
    "gold_demand_prediction": "neighborhood STRING, prediction DOUBLE, avg_bias DOUBLE, bias_percentage DOUBLE",
}
LAYER_TABLES = BRONZE | SILVER | GOLD


class Layers:
    """Named tables below one folder, in a catalog database of their own."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"geodemand_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def declare(self, tables: dict[str, str] = LAYER_TABLES) -> list[str]:
        """Declare the tables that the catalog lacks and return their names; others stay as they are."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        missing = [t for t in tables if not self.spark.catalog.tableExists(self.name(t))]
        for table in missing:
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._known_fields(table, tables[table]))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({fields}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.path(table)}'"
            )
        return missing

    def _known_fields(self, table: str, ddl: str) -> list[T.StructField]:
        """The stated columns, then those that files of an earlier session have besides."""
        fields = T.StructType.fromDDL(ddl).fields
        if read_if_written(self.spark, self.path(table)) is None:
            return fields
        files = self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(self.path(table))
        stated = {f.name.lower() for f in fields}
        return fields + [f for f in files.schema if f.name.lower() not in stated]

    def read(self, table: str) -> DataFrame:
        """The table's rows as of now, also those that were written to its folder past the catalog."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def stream(self, table: str, files_per_batch: int = 10_000) -> DataFrame:
        """The table as a stream: all its rows, then those of files added later."""
        return self.spark.readStream.option("maxFilesPerTrigger", files_per_batch).table(self.name(table))

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's rows; columns are matched by name and must have the declared types."""
        self._fitted(table, rows).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def fill(self, table: str, rows: DataFrame) -> DataFrame:
        """Load ``rows`` unless the table already has some."""
        return self.overwrite(table, rows) if self.read(table).isEmpty() else self.read(table)

    def write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own folder in the table; a replay replaces it.

        Columns that the table lacks are added to it, and read as null in rows
        written before.
        """
        self.add_columns(table, rows.schema)
        self._fitted(table, rows).write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def write_used_columns(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """``write_batch`` without those columns that neither the table nor any row has a use for yet."""
        present = {c.lower() for c in self.spark.table(self.name(table)).columns}
        new = [c for c in rows.columns if c.lower() not in present]
        if new:
            rows = rows.persist()
            used = rows.agg(*(F.count(c).alias(c) for c in new)).first()
            self.write_batch(table, rows.drop(*(c for c in new if not used[c])), batch_id)
            rows.unpersist()
        else:
            self.write_batch(table, rows, batch_id)

    def add_columns(self, table: str, schema: T.StructType) -> list[str]:
        """Add the fields of ``schema`` that the table lacks, as its last columns; return their names."""
        present = {c.lower() for c in self.spark.table(self.name(table)).columns}
        new = [f for f in schema if f.name.lower() not in present]
        if new:
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({fields})")
        return [f.name for f in new]

    def _fitted(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the table's columns in its order; columns that they lack are null."""
        own = {f.name.lower(): f for f in rows.schema}
        columns = []
        for field in self.spark.table(self.name(table)).schema:
            found = own.pop(field.name.lower(), None)
            if found is not None and found.dataType != field.dataType:
                raise TypeError(f"{table}.{field.name} is {field.dataType.simpleString()}, not {found.dataType.simpleString()}")
            value = F.lit(None).cast(field.dataType) if found is None else F.col(f"`{found.name}`")
            columns.append(value.alias(field.name))
        if own:
            raise ValueError(f"{table} has no column {', '.join(own)}")
        return rows.select(*columns)


def set_up(layers: Layers, raw: dict[str, DataFrame]) -> DataFrame:
    """Declare all layer tables, load the raw ones that are still empty, and list what each holds.

    ``raw`` gives the rows of bronze tables by name. A second run changes nothing.
    """
    layers.declare()
    for table, rows in raw.items():
        layers.fill(table, rows)
    found = [(t, len(layers.read(t).columns), layers.read(t).count()) for t in LAYER_TABLES]
    return layers.spark.createDataFrame(found, "table_name STRING, column_count INT, row_count BIGINT")
