"""Words of many texts at once, as NumPy arrays inside an Arrow task.

Texts are UTF-8 bytes. Every separator is an ASCII byte, so a table of 256
entries says which bytes belong to words. Each word gets a 64-bit hash, and
``Words.windows`` gives the hashes of all runs of k words of one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def word_bytes(separators: bytes) -> np.ndarray:
    """Table of the bytes that belong to words: all but ``separators``."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are what stands between ASCII white space.
SPACED = word_bytes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64, for i below n at least."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = 1 << max(16, n.bit_length())
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps))
        _powers[base] = (pair[0], pair[1])
    return _powers[base]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash for each run ``values[start:end]``, whatever its place."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, begins: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of k word hashes from ``begins``."""
    return run_hashes(words, begins, begins + k, _WORD_BASE)


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


class Words:
    """The words of some texts: their hashes, byte ranges and texts.

    Text i holds words ``first[i]`` to ``first[i + 1]``. ``data`` holds all
    texts, each followed by one space; text i begins at byte ``at[i]``.
    """

    def __init__(self, texts: list[bytes | None], inside: np.ndarray = SPACED, lower: bool = False):
        self.raw = b" " + b"".join([(t or b"") + b" " for t in texts])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.at = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
        self.inside = inside[self.data]
        edges = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.at)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        self.hashes = run_hashes(values, self.starts, self.ends, _BYTE_BASE)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of k words within one text, and their hashes."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(self))
        begins = np.flatnonzero(room >= k)
        return begins, window_hashes(self.hashes, begins, k)

    def whole(self) -> np.ndarray:
        """One hash for the word sequence of each text."""
        return run_hashes(self.hashes, self.first[:-1], self.first[1:], _WORD_BASE)


def covered(n: int, begins: np.ndarray, k: int | np.ndarray) -> np.ndarray:
    """Which of n words lie in one of the runs of k words from ``begins``."""
    change = np.bincount(begins, minlength=n + 1) - np.bincount(begins + k, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``most`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    sizes = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def with_columns(
    docs: DataFrame,
    text: str,
    fields: str,
    compute: Callable[[list[bytes | None]], dict[str, object]],
    keep_text: bool = True,
) -> DataFrame:
    """Rows of ``docs`` with the new columns ``fields`` (a DDL string).

    ``compute`` takes the UTF-8 texts of some rows and returns the new columns
    by name. A column of ``docs`` that already has a new column's name is
    replaced. Without ``keep_text`` the text does not travel back from Python.
    """
    added = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    rest = [f for f in kept if f.name != text or keep_text]
    schema = T.StructType(rest + list(added))
    arrow = to_arrow_schema(schema)
    carrier = "__text_bytes"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, carrier):
                new = compute(part.column(carrier).to_pylist())
                columns = [part.column(i) for i in range(len(rest))]
                columns += [pa.array(new[f.name], type=arrow.field(f.name).type) for f in added]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    source = docs.select(*(docs[f"`{f.name}`"] for f in rest), docs[f"`{text}`"].cast("binary").alias(carrier))
    return source.mapInArrow(run, schema)
