"""Streaming sources: the order log, landing-file tables and raw JSON landing folders.

The order log and the landing-file table are Parquet tables; a table folder is
streamed directly, and a table stored as a single file is streamed from its
parent folder through ``pathGlobFilter``. New files are picked up by later
runs; the checkpoint remembers which files were read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


# Most files in one micro-batch, so that a first run over a long history is taken in steps.
FILES_PER_TRIGGER = 10_000


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    target = path.rstrip("/")
    return len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1])


def stream_parquet_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the rows of a Parquet table as its files land."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def stream_landing_json(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream raw JSON landing files: one row per file with its path, arrival time and text.

    The arrival time is the file's modification time.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"),
    )
