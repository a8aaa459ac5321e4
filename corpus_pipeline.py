"""A training corpus from raw documents, in five stages that each work on what the one before kept.

``python corpus_pipeline.py FOLDER`` runs it over the folder's documents and benchmark
tables.  Each stage is a function of (spark, documents, folder); its result is written
in the shared folder and read back as the next stage's documents.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, decontamination, quality_rules, surrogates
from cartwheel.llm.jaccard_join import jaccard_classes
from cartwheel.llm.queries import tokenizer_file
from cartwheel.llm.tables import written
from cartwheel.session import build_session


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.only_kept(docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id, if any has one.

    Rows are told apart by id and text, as ids may be repeated or NULL; rows that have
    both in common count as one document.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    named = docs.withColumn("_row", row)
    classes = jaccard_classes(named, id_column="_row", words=5, similarity=(80, 100))
    rows = written(classes.groupBy("_row").agg(F.max(F.col("component_id") != F.col("_row")).alias("copy"), F.count("*").alias("times"))
                   .where("copy OR times > 1"), "copies")
    # Slim rows are hashed, and only repeated rows are grouped: whole texts need no sorting.
    single = named.join(rows.hint("shuffle_hash"), "_row", "left_anti")
    repeated = named.join(rows.where("NOT copy").hint("shuffle_hash"), "_row", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def no_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts; n_chars follows the text."""
    changed = surrogates.pseudonymised(docs, key="corpus")
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", n_chars).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, in place of its text."""
    coded = bpe.decoded(bpe.encoded(docs, tokenizer_file()).drop("text"), tokenizer_file())
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", good_quality),
    ("near copies", one_of_each_class),
    ("benchmark decontamination", no_benchmark),
    ("private data", no_private_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).drop("text", "decoded", "token_ids").show()
