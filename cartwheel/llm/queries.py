"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, decontamination, html_text, language_id, license_scan, quality_rules, sharding, surrogates, token_alignment, warc
from cartwheel.llm.jaccard_join import jaccard_classes
from cartwheel.llm.setsketch import near_copies
from cartwheel.llm.tables import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose 4-word shingle sets have a Jaccard similarity of 0.85 or more."""
    return jaccard_classes(_table(spark, folder, "documents"), words=4, similarity=(85, 100))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document, with its host's boilerplate lines counted."""
    judged = quality_rules.judged(_table(spark, folder, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "removed_words")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.decoded(bpe.encoded(docs, tokenizer_file()).drop("text"), tokenizer_file())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to eight shards by their id, with the shard each would have among nine."""
    docs = sharding.write_shards(_table(spark, folder, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                       sharding.jump_shard(F.xxhash64("doc_id"), 9).alias("grown_shard"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.pseudonymised(docs, key="corpus")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.predicted(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, with matched coverage and spans."""
    return license_scan.license_notices(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extracted(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the place of each."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back through the capture index."""
    pages = _table(spark, folder, "pages")
    index = warc.write_index(spark, warc.write_archives(pages))
    records = warc.read_records(warc.find_captures(index)).select(
        F.col("page_id").cast(pages.schema["page_id"].dataType).alias("page_id"), "url", "record_type", "record_id",
        "refers_to_id", "payload_digest", F.octet_length("payload").cast("long").alias("own_bytes"))
    records = written(records, "records")
    wanted = records.select(F.col("refers_to_id").alias("wanted")).distinct()
    referred = records.join(wanted, F.col("record_id") == F.col("wanted"), "left_semi").groupBy(
        F.col("record_id").alias("refers_to_id")).agg(F.min("page_id").alias("refers_to"), F.min("own_bytes").alias("referred_bytes"))
    return records.join(referred, "refers_to_id", "left").select(
        "page_id", F.coalesce("own_bytes", "referred_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url")


def sketched_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class of every document at a similarity of 0.8 in 4-word shingles, and whether it stays."""
    return near_copies(_table(spark, folder, "documents"), words=4, similarity=(80, 100))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment figures of every document between a byte-level and a SentencePiece tokenizer."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = token_alignment.aligned(_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = written(rows.select("*", digest, F.monotonically_increasing_id().alias("row_id")).drop("groups"), "alignments")
    return token_alignment.with_link_counts(rows)
