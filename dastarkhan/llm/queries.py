"""The corpus operators applied to the tables of a folder, each over whole tables and texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.llm import (
    exact_duplicates,
    fill_in_middle,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_strings,
    sharding,
    shared_lines,
    token_files,
    tokens,
    toxicity,
)
from dastarkhan.session import work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's near-duplicate group at a shingle similarity of 0.75, and the one document of it to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def _held_out() -> Column:
    """Whether a document's labels are kept from training, to measure the model on them."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """A model trained on four fifths of the labels."""
    labels = _table(spark, sf_dir, "labels").filter(~_held_out())
    return toxicity.fit(*toxicity.training_sample(_table(spark, sf_dir, "documents"), labels))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model trained on the labels that are not held out."""
    score = toxicity.toxicity_score(spark, "text", toxicity_model(spark, sf_dir))
    scored = _table(spark, sf_dir, "documents").select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus resampled so that small sources weigh more, in random order."""
    documents = _table(spark, sf_dir, "documents")
    return mixing.mix_sources(documents, mixing.source_rates(documents))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus without passages of 40 words or more that an earlier document has, and the lines removed."""
    return shared_lines.remove_shared_passages(_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 4096 tokens, with a checksum of its tokens."""
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), tokens.tokenizer_path())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place and checksum in the token files, read back from them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, tokens.tokenizer_path())
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def repetitive_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is fit for training."""
    return quality.check_quality(_table(spark, sf_dir, "documents"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    found = exact_duplicates.exact_duplicates(_table(spark, sf_dir, "documents"))
    return found.withColumn("group_size", F.col("group_size").cast("long"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards with equal row counts, each a small box of language, source and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "lang", "source"
    )
    rows = rows.withColumn("size_class", F.floor(F.log2("size") * 4))
    placed = sharding.shard_rows(rows, ["lang", "source", "size_class"], ["text_crc32", "doc_id"], 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source"
    )


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is cut for filling in the middle, with checksums of the output and of the text it restores."""
    found = fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    return repeated_strings.cut_digests(_table(spark, sf_dir, "documents"))
