"""Jobs that run one operator over a whole table of a tables folder."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from geodemand.llm import (
    contamination,
    licences,
    near_duplicates,
    packing,
    pages,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    tokens,
    toxicity,
)
from geodemand.session import work_root
from geodemand.sources.tables import read_table

SHARDS = 16
#: Texts that score less are rejected.
LEAST_QUALITY = 0.3
#: Texts that score this much are taken for toxic.
LEAST_TOXICITY = 0.3


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the long passages that an earlier one has."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, digest=True)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training shard of each document: new shards take rows, old shards never swap them."""
    shard = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS)
    rows = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard.alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    slots = sharding.with_slots(rows)
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The training sequence and place of each document's tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_sequences(tokens.count_tokens(docs, "text", tokens.default_vocabulary()), "n_tokens")


def decontaminate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that stand in benchmark items, so that tests stay unseen."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, read_table(spark, tables, "benchmark"), keep_text=False)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents the current quality policy keeps, with the measurements behind it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    base, current = quality_rules.POLICIES["base"], quality_rules.POLICIES["v1"]
    return quality_rules.rule_ledger(docs, keep_text=False).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails(base).alias("base_failed"),
        (~quality_rules.fails(current)).alias("kept"),
        "failed_rules",
    )


def store_documents_as_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back, and list what they hold.

    The files stay, in a folder of their own for each run, under the work root.
    """
    path = f"{work_root(spark)}/tokens/{uuid.uuid4().hex}"
    tokens.write_tokens(read_table(spark, tables, "documents"), path, tokens.default_vocabulary())
    digest = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    found = tokens.read_tokens(spark, path, digest, "ids_crc32 long")
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used for training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted on labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out(F.col("doc_id")))
    weights = quality_classifier.train(docs, labels, "quality")
    return quality_classifier.score(docs, weights, keep_text=False).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, from models of labelled ones.

    A fixed quarter of all ids is never used for training.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, tables, "labels").where(~held_out))
    return toxicity.score(docs, model, keep_text=False).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"),
        "evidence",
    )


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables, "documents"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without menus, adverts and markup."""
    return pages.extract_text(read_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")


def scan_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in each document, so that texts can be used as they allow."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return licences.find_licences(docs, licences.train(docs), keep_text=False)
