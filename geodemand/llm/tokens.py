"""Token ids of texts, and files of them stored as compressed byte planes.

``write_tokens`` puts the ids of all texts in one order into a table of chunks.
A chunk holds whole documents. Its ids are cut into blocks of fixed size, each
block's bytes are transposed into four planes (all lowest bytes, then all second
bytes, and so on), and each plane of a block is compressed on its own with
zstandard: the high planes of small ids are nearly free. The columns beside the
planes are the index of the chunks: they tell which blocks hold a document.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geodemand.llm.ranges import byte_ranges
from geodemand.llm.words import with_columns

#: Ids of one block.
BLOCK = 1 << 16
CHUNK_TOKENS = 1 << 18
#: Text bytes that one file part should hold.
PART_BYTES = 32 << 20
_CACHED_WORDS = 300_000
#: Letters that the tokenizer is asked about once, and words of them with ASCII signs behind.
LETTERS = "".join(chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªµº")
WORD = re.compile(f"([{LETTERS}]+)([!-/:-@\\[-`{{-~]*)")


class WordIds(dict):
    """Ids of words, as bytes: from the tokenizer the first time, then from memory.

    Most words are letters with signs after them. If the tokenizer parts the two,
    the letters go straight to its merge model, in the form that it gives each
    letter by itself. That takes half the time of a full encoding, which is left
    for all other words.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forms = self._letter_forms()
        self.tails: dict[str, bytes | None] = {"": b""}

    def _letter_forms(self) -> dict[int, str]:
        """How the tokenizer writes each letter before merging; empty if words aren't written letter by letter."""
        if not hasattr(self.tokenizer.model, "_resize_cache"):
            return {}
        self.tokenizer.model._resize_cache(0)  # words are remembered here instead
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        forms = {}
        for letter in LETTERS:
            pieces = cut.pre_tokenize_str(normal.normalize_str(letter) if normal else letter) if cut else []
            if len(pieces) != 1:
                return {}
            forms[ord(letter)] = pieces[0][0]
        trials = [LETTERS, *(LETTERS[i] + LETTERS[-i] + "e" for i in range(len(LETTERS)))]
        return forms if all(self._merged(t, forms) == self._whole([t])[0] for t in trials) else {}

    def _merged(self, letters: str, forms: dict[int, str]) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(letters.translate(forms))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _tail(self, signs: str) -> bytes | None:
        """Ids of signs after a word; None if they change the ids of the word."""
        if signs not in self.tails:
            alone, word, both = self._whole([signs, "word", f"word{signs}"])
            self.tails[signs] = alone if both == word + alone else None
        return self.tails[signs]

    def read(self, words: list[bytes]) -> list[bytes]:
        """The ids of words that aren't in memory."""
        found, others = [], {}
        for i, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            parts = WORD.fullmatch(text) if self.forms else None
            tail = self._tail(parts[2]) if parts else None
            if tail is None:
                others[i] = text
            found.append(b"" if tail is None else self._merged(parts[1], self.forms) + tail)
        for i, ids in zip(others, self._whole(list(others.values())), strict=True):
            found[i] = ids
        return found

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        column = pa.array([t or b"" for t in texts], pa.large_binary()).view(pa.large_string())
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        found = [self.get(w) for w in words]
        missing = [i for i, known in enumerate(found) if known is None]
        for i, ids in zip(missing, self.read([words[i] for i in missing]), strict=True):
            found[i] = ids
            if len(self) < _CACHED_WORDS:  # what comes first is frequent; the rest is mostly seen once
                self[words[i]] = ids
        pool = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = coded.indices.to_numpy()
        counts = lengths[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.repeat((np.cumsum(lengths) - lengths)[at] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy()]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_encoder(spark: SparkSession, vocabulary: str) -> Callable[[list[bytes | None]], list[np.ndarray]]:
    """A function from texts to their ids, for use in tasks.

    ``vocabulary`` is a tokenizers file on the driver; its content travels to
    the tasks. The tokenizer must never join characters across white space, so
    that a text's ids are those of its words in turn; one that keeps white
    space as part of its tokens doesn't qualify and is refused.
    """
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    probe = Tokenizer.from_str(definition)
    ids = lambda text: probe.encode(text, add_special_tokens=False).ids
    if ids("one  two\nthree") != ids("one") + ids("two") + ids("three"):
        raise ValueError(f"{vocabulary} doesn't encode words one by one")
    shared = spark.sparkContext.broadcast(definition)
    made: list[WordIds] = []

    def encode(texts: list[bytes | None]) -> list[np.ndarray]:
        if not made:
            made.append(WordIds(Tokenizer.from_str(shared.value)))
        return made[0].encode(texts)

    return encode


def to_planes(ids: np.ndarray) -> list[list[bytes]]:
    """The compressed blocks of each of the four byte planes of ``ids``."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return [[squeeze(raw[i : i + BLOCK, k].tobytes()) for i in range(0, len(raw), BLOCK)] for k in range(4)]


def from_planes(planes: list[list[bytes]]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(b"".join(map(expand, p)), np.uint8) for p in planes], 1).reshape(-1).view("<u4")


def id_type(vocabulary: str, end_id: int | None) -> str:
    """The narrowest type that holds all ids: two bytes for most vocabularies, else four."""
    from tokenizers import Tokenizer

    greatest = max([end_id or 0, *Tokenizer.from_file(vocabulary).get_vocab().values()])
    return "<u2" if greatest < 1 << 16 else "<u4"


def with_token_ids(docs: DataFrame, text: str, vocabulary: str, end_id: int | None, kind: str = "<u4") -> DataFrame:
    """``docs`` with ``ids``, as bytes of numbers of type ``kind``, instead of the text; a null text has only the end id."""
    encode = text_encoder(docs.sparkSession, vocabulary)
    end = np.array([] if end_id is None else [end_id], kind).tobytes()

    def of(texts: list[bytes | None]) -> dict[str, object]:
        return {"ids": [x.astype(kind).tobytes() + end for x in encode(texts)]}

    return with_columns(docs, text, "ids binary", of, keep_text=False)


def count_tokens(docs: DataFrame, text: str, vocabulary: str, end_id: bool = True, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids of each text and its end."""
    encode = text_encoder(docs.sparkSession, vocabulary)
    return with_columns(
        docs, text, "n_tokens long", lambda texts: {"n_tokens": [len(x) + end_id for x in encode(texts)]}, keep_text
    )


CHUNKS = "part int, start long, n_tokens long, ids array<long>, lengths array<long>, plane0 array<binary>, plane1 array<binary>, plane2 array<binary>, plane3 array<binary>"


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, id: str = "doc_id", text: str = "text", end_id: int | None = 2
) -> None:
    """Write the ids of all texts to ``path``, in ascending order of ``id``, null ids first.

    Texts are encoded where they are read, and only their ids travel, each in
    two bytes if the vocabulary allows: tasks hold many of them at once. Parts
    are ranges of ``id``, so their order is the order of the documents. Rows
    with equal ids all stay, in order of their tokens.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    placed, parts = byte_ranges(rows, "id", "text", PART_BYTES, "part")
    kind = id_type(vocabulary, end_id)
    encoded = with_token_ids(placed, "text", vocabulary, end_id, kind)
    ordered = encoded.repartitionById(parts, "part").sortWithinPartitions("part", "id", "ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, ids, held = None, 0, [], []

        def chunk() -> pa.RecordBatch:
            planes = to_planes(np.concatenate(held))
            lengths = [len(x) for x in held]
            row = [[part], [start], [sum(lengths)], [list(ids)], [lengths], *([p] for p in planes)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.list_(pa.binary())] * 4]
            names = [f.split()[0] for f in CHUNKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], names=names)

        size = 0
        for batch in batches:
            columns = (batch.column(batch.schema.get_field_index(c)) for c in ("part", "id", "ids"))
            for p, i, tokens in zip(*columns, strict=True):
                p, i, tokens = p.as_py(), i.as_py(), np.frombuffer(tokens.as_py(), kind)
                if held and (p != part or size >= CHUNK_TOKENS):
                    yield chunk()
                    start, size, ids, held = start + size, 0, [], []
                if p != part:
                    part, start = p, 0
                ids.append(i)
                held.append(tokens)
                size += len(tokens)
        if held:
            yield chunk()

    ordered.mapInArrow(pack, CHUNKS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, per_document: Callable[[np.ndarray], object], field: str) -> DataFrame:
    """One row for each document in the files at ``path``: id, start, n_tokens and one column more.

    ``start`` counts the ids of all documents before. ``per_document`` takes a
    document's ids and gives the value of ``field``, such as ``"ids array<int>"``.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each part file
    offsets = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    kind = to_arrow_schema(T.StructType.fromDDL(field)).field(0).type

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one chunk at a time, for memory
                row = batch.slice(i, 1).to_pylist()[0]
                ids = from_planes([row[f"plane{i}"] for i in range(4)])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                values = [per_document(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(row["ids"], pa.int64()),
                    pa.array(starts + row["start"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array(values, kind),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "id", "start", "n_tokens", field.split()[0]])

    documents = chunks.mapInArrow(unpack, f"part int, id long, start long, n_tokens long, {field}")
    return (
        documents.join(F.broadcast(offsets), F.col("part") == F.col("of"))
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("part", "of", "offset")
    )
