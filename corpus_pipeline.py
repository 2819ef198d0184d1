"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the documents that the previous one kept, read
from files, and the folder of tables, and returns a DataFrame. Every stage gives
an empty result for an empty table. All but the last return the columns of
``documents``, so stages can be left out or run again on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.llm import credentials, exact_dedup, jobs, near_dedup, packing, quality
from placetrail.llm.common import read_documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below one half."""
    return quality.quality(docs, jobs.quality_model(spark, sf_dir)).filter("score >= 0.5").select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs, in_files=True)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.one_of_each_group(docs, shingle_words=4, radius=4, in_files=True)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; every document stays."""
    return credentials.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: token ids, and which piece of which document lies where."""
    packed = packing.packed_sequences(docs, jobs.tokenizer_file(jobs.BYTE_BPE))
    return packed.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near-duplicates", keep_one_of_alike),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
