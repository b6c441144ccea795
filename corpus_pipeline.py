"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. Call ``run(spark, folder)`` with the folder that
holds ``documents`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.llm import mixing, near_duplicates, packing, queries, shared_lines, tokens, toxicity
from dastarkhan.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model does not find toxic. NULL and empty texts stay."""
    return docs.filter(toxicity.toxicity_score(spark, "text", queries.toxicity_model(spark, sf_dir)) < 0.5)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; a document with nothing else goes."""
    cleaned = shared_lines.remove_shared_passages(docs)
    changed = F.size("removed_lines") > 0
    left = cleaned.filter(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Documents without words or without an id stay."""
    copies = near_duplicates.near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by their source's rate, in random order."""
    return mixing.mix_sources(docs, mixing.source_rates(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their sequence and offset."""
    return packing.pack_documents(docs, tokens.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_passages),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
