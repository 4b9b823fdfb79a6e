"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the one before it kept:
poor documents go, lines that many documents share go, one document of each group
of near duplicates stays, sources are mixed to their weights, and the mix is
packed into windows. run() stores every stage's result on shared storage and
hands it on from there, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm import line_dedup, near_dedup, packing, quality_rules, source_mix
from clinmart.llm.text import read_table
from clinmart.sources.sinks import checkpoint_root

SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
SIMILAR_PERCENT, SIGNATURE_CHUNKS = 80, 16


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    trusted = quality_rules.trusted_documents(read_table(spark, data_dir, "labels"))
    scored = quality_rules.score_documents(docs, quality_rules.fit_log_ratios(docs, trusted))
    return scored.where("kept").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the lines that many of them share."""
    cleaned = line_dedup.drop_shared_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs, SIMILAR_PERCENT, SIGNATURE_CHUNKS).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, in shuffled shards."""
    mixed = source_mix.mix_sources(docs, SOURCE_WEIGHTS)
    return source_mix.write_order(mixed, pieces=source_mix.pieces_per_shard(docs)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near dedup", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the packed sequences."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
