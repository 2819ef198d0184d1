"""Labelled examples for the classifiers that are trained here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 20_000


def examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1; null labels and ids are
    left out. Beyond the limit a repeatable random choice is made. The chosen
    ids are few enough to broadcast, so no text is shuffled.
    """
    usable = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("double").alias("label"))
