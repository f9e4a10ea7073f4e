"""From raw documents to training tokens in five stages.

Each stage takes what the one before it left, and its result is stored as Parquet in
the shared checkpoint folder before the next one reads it.  Documents with a null or
empty text fail the quality rules; empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from centrifuge.llm import mixing, quality, repeated_lines, simhash, tokens
from centrifuge.session import fresh_output_dir

#: Documents that lost passages need as many words as the quality rules ask for.
FEWEST_WORDS = 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.keep_accepted(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that stand in an earlier document, and documents of which only a fragment is left.

    A fragment is too short to pass the quality rules.  Documents that lose nothing stay as they are.
    """
    cleaned = repeated_lines.drop_repeated_lines(docs, count="__removed_lines")
    whole = F.regexp_count("text", F.lit(mixing.WORD)) >= FEWEST_WORDS
    return cleaned.where((F.col("__removed_lines") == 0) | whole).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shorten or repeat documents so that the sources reach their target shares."""
    return mixing.mixed_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document; returns ``doc_id``, ``source`` and the token ids."""
    return tokens.encode_documents(docs.select("doc_id", "source", "text")).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    folder = fresh_output_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
