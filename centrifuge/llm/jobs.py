"""The corpus operators applied to the tables of a folder.

Each job takes a session and a folder that holds ``<table>.parquet`` and returns one
DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from centrifuge.llm import (language, main_text, mixing, neighbours, packing, private_data, quality, repeated_lines, simhash, tokens,
                            vector_codes, web_archive)
from centrifuge.session import fresh_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that shares 150% of all words among the sources 5 : 2 : 1."""
    return mixing.taken_words(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hex and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measurements, whether the base rules reject it and whether it is kept."""
    ledger = quality.quality_ledger(_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes(F.col("failed"), "base")).alias("base_failed"),
                         quality.passes(F.col("failed"), "v1").alias("kept"), "failed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand earlier in the corpus."""
    return repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they decode to."""
    return tokens.token_digests(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts of personal data by kind, a digest of the certain spans, and all spans as text."""
    found = private_data.personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
              for kind in private_data.BASE]
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each record's payload, type and reference."""
    archive = web_archive.write_archive(_table(spark, folder, "pages"), fresh_output_dir(spark, "web-archive"))
    header, payload = F.col("header"), F.col("payload")
    field = lambda name: web_archive.header_field(header, name)
    return web_archive.read_records(spark, archive).select(
        "page_id", F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        web_archive.base32_sha1(payload).alias("payload_digest"), field("WARC-Type").alias("record_type"),
        F.regexp_extract(field("WARC-Refers-To"), "(-?[0-9]+)>", 1).cast("bigint").alias("refers_to"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    rows = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), (F.col("vec_id") % 50 == 0).alias("asks"))
    found = neighbours.nearest_neighbours(rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of sixteen parts in hex, with what the code loses for it and for its label."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codes, books = vector_codes.compress_vectors(rows)
    return codes.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes when all are packed into sequences of 2048 tokens."""
    return packing.packed_pieces(_table(spark, folder, "documents"))
