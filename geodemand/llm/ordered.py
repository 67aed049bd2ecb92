"""Walk through a table in order, on many machines.

The table is sorted into parts of similar size, whatever its keys are, so one
key may span many parts. Each part reports a small summary of its own rows; from
these the driver works out the state in which each part begins. Then every part
is walked from its own beginning state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from geodemand.llm.lineage import stored

State = TypeVar("State")
PART = "__part"


def sorted_parts(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` in order of ``keys``, stored, with the number of each row's part."""
    return stored(rows.repartitionByRange(*keys).withColumn(PART, F.spark_partition_id()).sortWithinPartitions(*keys))


def walk(
    parts: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], bytes],
    begin: Callable[[list[bytes]], list[State]],
    step: Callable[[State, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """The rows that ``step`` gives for each part of ``parts``.

    ``summarise`` turns a part into a few bytes; ``begin`` gets those of all parts
    in order and returns the state before each; ``step`` gets a part and its state.
    """

    def part_of(batches: Iterator[pa.RecordBatch]) -> tuple[int | None, Iterator[pa.RecordBatch]]:
        for first in batches:
            if first.num_rows:
                return first.column(PART)[0].as_py(), (b for some in ([first], batches) for b in some)
        return None, iter(())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = part_of(batches)
        if part is not None:
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([summarise(rows)], pa.binary())], names=["part", "summary"])

    found = sorted((r["part"], bytes(r["summary"])) for r in parts.mapInArrow(report, "part int, summary binary").collect())
    states = dict(zip([part for part, _ in found], begin([summary for _, summary in found]), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = part_of(batches)
        if part is not None:
            yield from step(states[part], rows)

    return parts.mapInArrow(run, schema)
