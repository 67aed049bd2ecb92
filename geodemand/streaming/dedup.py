"""Exactly-once, earliest-copy deduplication of an order stream.

Streaming ``dropDuplicates`` keeps whichever copy of an id it meets first in a
micro-batch, which is arbitrary when two copies land together. Here the
stateful operator is instead an aggregation keyed by ``order_id`` that keeps
the ``min`` of a struct led by the copy's position (arrival time, file name,
line), so the earliest copy wins whatever the order inside a batch. Unlike
``min_by``, a ``min`` of one struct stores the position once per id, which
keeps the permanent state small. Each key also records the first and last
micro-batch timestamps that touched it; in the ``foreachBatch`` sink, an id
is new exactly when both are the current batch's. The state lives in the
checkpoint's state store (use the RocksDB provider for large key counts) and
survives restarts.

Sinks write each micro-batch's rows to their own ``batch_id=N`` folder with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.

The stream is read in arrival order; an id whose earlier copy arrives in a
later micro-batch than a later copy keeps the copy already emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.plans.arrival_log import DAY, write_days
from geodemand.sources.tables import read_if_written

BATCH_COLUMN = "batch_id"


def first_copies(stream: DataFrame, position: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per ``order_id``: the earliest copy's payload and the batches that saw the id."""
    pay = [c for c in payload if c != "order_id" and c not in position]
    keyed = stream.withColumn("_seen", F.current_timestamp())
    agg = keyed.groupBy("order_id").agg(
        F.min(F.struct(*[F.col(c) for c in position], *[F.col(c) for c in pay])).alias("_first"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )
    return agg.select(
        "order_id",
        *[F.col(f"_first.{c}").alias(c) for c in [*position, *pay]],
        (F.col("_first_seen") == F.col("_last_seen")).alias("_new"),
    )


def run_to_completion(
    first: DataFrame,
    checkpoint: str,
    on_new_rows: Callable[[DataFrame, int], None],
    query_name: str | None = None,
) -> None:
    """Process everything available since the checkpoint, then stop.

    ``on_new_rows`` receives, per micro-batch, the ids first seen in it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        on_new_rows(batch.where(F.col("_new")).drop("_new"), batch_id)

    writer = (
        first.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


class BatchTable:
    """A Parquet table written one micro-batch folder at a time.

    ``compact`` copies the rows of many small batches into few files beside the
    table. A last small file lists what was copied, so a reader takes each batch
    either from its own folder or from the copy, never from both, and a copy
    that was stopped half-way counts for nothing. Batch folders stay as they
    are: a stream that reads them meets no row again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._copies = f"{self.path}.compacted"
        self._copied = f"{self.path}.compactions"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def exists(self) -> bool:
        return read_if_written(self.spark, self.path) is not None

    def _batches(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)

    def _last_copied(self) -> tuple[list[int], int | None]:
        """The finished copies, each named by its last batch, and the last of them."""
        found = read_if_written(self.spark, self._copied)
        copies = [] if found is None else sorted(r[0] for r in found.select("upto").distinct().collect())
        return copies, copies[-1] if copies else None

    def compact(self, last_batch: int | None = None) -> int:
        """Copy the batches since the last compaction into few files; return how many batches those were.

        ``last_batch`` is the last one that is wholly written; leave it out only
        when no stream is writing. Rows with an ``arrived_at`` are kept apart by
        UTC arrival day.
        """
        _, done = self._last_copied()
        new = self._batches()
        for bound, keep in ((done, F.col(BATCH_COLUMN) > done), (last_batch, F.col(BATCH_COLUMN) <= last_batch)):
            new = new if bound is None else new.where(keep)
        found = new.agg(F.count_distinct(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
        if found[0]:
            write_days(new.drop(BATCH_COLUMN), f"{self._copies}/upto={found[1]}", all_days=True)
            mark = self.spark.createDataFrame([(found[0],)], "batches BIGINT").coalesce(1)
            mark.write.mode("overwrite").parquet(f"{self._copied}/upto={found[1]}")
        return found[0]

    def forget_copies(self) -> None:
        """Read batches from their own folders again, as when the table starts anew."""
        if self._last_copied()[0]:
            self.spark.createDataFrame([], "upto INT, batches BIGINT").write.mode("overwrite").parquet(self._copied)

    def read(self, schema: str | None = None) -> DataFrame:
        """All rows; columns added by later batches read as NULL in earlier ones."""
        if not self.exists():
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        copies, done = self._last_copied()
        batches = self._batches()
        if done is None:
            return batches.drop(BATCH_COLUMN)
        copied = self.spark.read.option("mergeSchema", "true").parquet(self._copies).where(F.col("upto").isin(copies))
        rest = batches.where(F.col(BATCH_COLUMN) > done).drop(BATCH_COLUMN)
        return copied.drop("upto", DAY).unionByName(rest, allowMissingColumns=True)
