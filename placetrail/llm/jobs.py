"""Ready-to-run corpus jobs over a folder of tables.

Each job takes a SparkSession and a folder with ``documents.parquet`` and, for
the classifiers, ``labels.parquet``, applies one operator to every document and
returns narrow columns: ids, scores, places and digests that are easy to store,
join and compare. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.llm import (
    credentials,
    embedding_dedup,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    quality,
    ranked_search,
    sentencepieces,
    sharding,
    toxicity,
    training,
)
from placetrail.llm.common import filled, read_documents, read_labels

BYTE_BPE = "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"
SHARDS = 24


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, decided by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Quality rules fitted to labelled documents outside the held-out third."""
    labels = read_labels(spark, data_dir).filter(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(training.examples(read_documents(spark, data_dir), labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids never takes part in fitting."""
    scored = quality.quality(read_documents(spark, data_dir), quality_model(spark, data_dir))
    return scored.select("doc.doc_id", "score").select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with every text's digest."""
    return exact_dedup.exact_copies(read_documents(spark, data_dir), all_hashes=True, in_files=True)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_documents(spark, data_dir), tokenizer_file(BYTE_BPE))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file(PIECE_BPE)
    both = read_documents(spark, data_dir).select("doc_id", sentencepieces.round_trip(F.col("text"), model).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; shards differ by one row at most."""
    placed = sharding.assign_shards(read_documents(spark, data_dir), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that documents declare in their text."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of credential shapes in every document, and the spans of all secrets found."""
    found = credentials.scan_secrets(read_documents(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir), shingle_words=4, radius=4)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids never takes part in fitting."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).filter(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(training.examples(docs, labels))
    scored = docs.select("doc_id", toxicity.toxicity(filled("text"), model).alias("score"))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find training text that gives answers away."""
    items = spark.read.parquet(posixpath.join(data_dir, "benchmark.parquet"))
    return ranked_search.search(items, read_documents(spark, data_dir), top=10)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding; cosines of 0.9 and more count as near."""
    return embedding_dedup.near_vectors(spark.read.parquet(posixpath.join(data_dir, "embeddings.parquet")), min_cosine=0.9)
