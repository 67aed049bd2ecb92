"""Turn a table of web documents into packed training sequences.

Each stage takes all that the one before kept. ``run`` writes every stage's
result as Parquet and reads it again, so a failure costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from geodemand.llm import contamination, near_duplicates, packing, quality_classifier, repeats, tokens
from geodemand.llm.jobs import LEAST_QUALITY
from geodemand.session import work_root
from geodemand.sources.tables import read_table

#: Texts are near copies if they share 80 percent of their five-word shingles.
NEAR_COPIES = near_duplicates.Matching(shingle=5, percent=80)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"), "quality")
    return quality_classifier.score(docs, weights).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    groups = near_duplicates.group_near_duplicates(docs, how=NEAR_COPIES)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    marked = contamination.mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where("NOT contaminated").select(docs.columns)


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place each document's tokens into a training sequence."""
    counted = tokens.count_tokens(docs.select("doc_id", "text"), "text", tokens.default_vocabulary())
    return packing.pack_sequences(counted, "n_tokens")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; the results stay under the work root."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
