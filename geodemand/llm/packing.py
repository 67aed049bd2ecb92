"""Pack token sequences of many lengths into bins of several permitted sizes.

Sequences of one length are interchangeable, so the plan needs only how many
there are of each length: a table no longer than the largest bin. Best fit runs
over those counts, longest first, for the whole corpus at once, and places runs
of equal sequences into runs of equal bins. Each row then looks up its bin by
its number among the rows of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from geodemand.llm.lineage import stored
from geodemand.llm.sharding import with_slots

SIZES = (512, 1024, 2048, 4096, 8192)


def step_cost(size: int) -> float:
    """Relative training cost of a sequence: linear layers, and attention that grows with its square."""
    return size * (1 + size / 32768)


class Plan:
    """Best fit over counts of lengths.

    ``runs`` holds (length, first sequence, sequences for each bin, first bin,
    place in the bin): sequences of a length are numbered from 0, and a run
    ends where the next of its length begins. ``bins`` holds (first bin, filled)
    for runs of equally filled bins.
    """

    def __init__(self, counts: dict[int, int], sizes: Sequence[int] = SIZES):
        self.sizes = sorted(sizes)
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.n_bins = 0
        self.open: list[tuple[int, int, int, int]] = []  # (room, first bin, bins, filled), least room first
        while self.lengths:
            self._place(self.lengths[-1])
        self.bins = sorted((first, filled) for _, first, _, filled in self.open)

    def _place(self, length: int) -> None:
        number = 0
        while self.left[length]:
            n = self.left[length]
            at = bisect_left(self.open, (length,))
            if at < len(self.open):
                room, first, bins, filled = self.open.pop(at)
            else:
                room = self._cheapest(length)
                first, bins, filled = self.n_bins, -(-n // (room // length)), 0
                self.n_bins += bins
            each = room // length
            full = min(bins, n // each)
            rest = n - full * each if full < bins else 0
            for take, k in ((full, each), (1 if rest else 0, rest)):
                if take:
                    self.runs.append((length, number, k, first, filled))
                    insort(self.open, (room - k * length, first, take, filled + k * length))
                    number, first, bins, n = number + take * k, first + take, bins - take, n - take * k
            if bins:
                insort(self.open, (room, first, bins, filled))
            self.left[length] = n
        self.lengths.pop()

    def _cheapest(self, length: int) -> int:
        """The size whose bin, filled up with what is left, costs least for each token."""

        def cost(size: int) -> float:
            room, at = size, len(self.lengths) - 1
            while at >= 0 and room:
                n = self.lengths[at]
                room -= n * min(room // n, self.left[n])
                at = min(at, bisect_left(self.lengths, room + 1)) - 1
            return step_cost(size) / (size - room)

        return min((s for s in self.sizes if s >= length), key=cost)


def pack_sequences(rows: DataFrame, length: str, sizes: Sequence[int] = SIZES) -> DataFrame:
    """Place each row, a sequence of ``length`` tokens, into a bin.

    Returns one row for each piece: the columns of ``rows``, ``piece`` (its
    number in the sequence), ``piece_start`` and ``piece_length``, ``bin``,
    ``bin_size`` (the least permitted size that holds what the bin got) and
    ``bin_offset``. A sequence longer than the largest size is cut into pieces
    of that size and a rest. Rows without tokens (null or 0) have one piece and
    no bin. Input columns named like the new ones are replaced.
    """
    largest = max(sizes)
    size = F.col("__length")
    rows = rows.withColumn("__length", F.greatest(F.coalesce(F.col(length), F.lit(0)).cast("long"), F.lit(0)))
    rows = rows.drop("piece", "piece_start", "piece_length", "bin", "bin_size", "bin_offset")
    pieces = rows.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(size / largest) - 1, F.lit(0)).cast("int")))
    ).withColumn("piece_start", F.col("piece") * F.lit(largest).cast("long"))
    pieces = pieces.withColumn("piece_length", F.least(size - F.col("piece_start"), F.lit(largest)).cast("int"))
    pieces = pieces.drop("__length")
    pieces = stored(pieces)  # read three times below; lengths are costly to count again
    counts = {r[0]: r[1] for r in pieces.where("piece_length > 0").groupBy("piece_length").count().collect()}
    plan = Plan(counts, sizes)
    table = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    bins = np.array(plan.bins, np.int64).reshape(-1, 2)
    shared = rows.sparkSession.sparkContext.broadcast((table, bins, np.array(plan.sizes)))

    @F.pandas_udf("bin long, bin_size int, bin_offset int")
    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs, bins, sizes = shared.value
        if not len(runs):
            return pd.DataFrame(0, index=length.index, columns=["bin", "bin_size", "bin_offset"])
        keys = (runs[:, 0] << 44) + runs[:, 1]
        run = runs[np.maximum(np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + number.to_numpy(), "right") - 1, 0)]
        after = number.to_numpy() - run[:, 1]
        which = run[:, 3] + after // run[:, 2]
        filled = bins[np.searchsorted(bins[:, 0], which, "right") - 1, 1]
        return pd.DataFrame(
            {
                "bin": which,
                "bin_size": sizes[np.searchsorted(sizes, filled)],
                "bin_offset": run[:, 4] + after % run[:, 2] * length.to_numpy(),
            }
        )

    at = F.when(F.col("piece_length") > 0, look_up("piece_length", "__number"))
    placed = with_slots(pieces, "piece_length", "__number").withColumn("__at", at)
    return placed.select(*pieces.columns, "__at.bin", "__at.bin_size", "__at.bin_offset")
