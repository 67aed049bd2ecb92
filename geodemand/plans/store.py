"""Where jobs write their tables.

A ``Store`` is a folder of Parquet tables (one sub-folder per table) under the
shared work root, optionally registered in a catalog database. Overwrites
replace a table's rows and schema; ``append_new`` adds only rows whose key is
not already present, so reruns add nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.session import work_root
from geodemand.sources.tables import read_if_written
from geodemand.streaming.dedup import BatchTable

DATABASE = "geodemand"


def store_for(spark: SparkSession, tables_dir: str, root: str | None = None) -> "Store":
    """The store of results computed from one tables folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return Store(spark, root or f"{work_root(spark)}/tables/{tag}")


class Store:
    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return read_if_written(self.spark, self.path(name)) is not None

    def _generation(self, name: str) -> int:
        written = read_if_written(self.spark, self.path(f"_generations/{name}"))
        return 0 if written is None else int(written.first()["generation"])

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of the stream that feeds table ``name``; a new one after each emptying."""
        return self.path(f"_checkpoints/{name}/g{self._generation(name)}")

    def empty(self, name: str) -> DataFrame:
        """Remove a table's rows but keep its schema; the stream that feeds it starts over.

        If this fails half-way, run it again before the stream runs.
        """
        generation = self.spark.createDataFrame([(self._generation(name) + 1,)], "generation INT")
        generation.write.mode("overwrite").parquet(self.path(f"_generations/{name}"))
        emptied = self.overwrite(self.spark.createDataFrame([], self.read(name).schema), name)
        BatchTable(self.spark, self.path(name)).forget_copies()
        return emptied

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the table's rows and schema; return the written table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append_new(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Append rows whose ``key`` (NULL equal to NULL) is not yet in the table."""
        if self.exists(name):
            present = self.read(name).select(key).distinct()
            df = df.join(present, df[key].eqNullSafe(present[key]), "left_anti")
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def save_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a catalog table ``<database>.<name>`` stored at this store's path."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        qualified = f"{self.database}.{name}"
        df.write.mode("overwrite").option("path", self.path(name)).format("parquet").saveAsTable(
            qualified
        )
        return self.spark.table(qualified)
