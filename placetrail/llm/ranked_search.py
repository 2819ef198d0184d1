"""Ranked lexical search of many items over all documents, without an index.

The terms of all items become one Aho-Corasick automaton, each guarded by a
space on either side so that it matches whole terms only. One pass over a text
then finds every occurrence of every term, and the automaton's outputs lead to
the items that hold the term. A document's score for an item sums, over the
item's terms, a weight that falls with the documents that hold the term times
a share that grows with its occurrences and shrinks with the document's length.

Texts are read once per block of items and never shuffled. Of each text only
its length and its counts of item terms are kept, and each task sends on no
more than its own best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from placetrail.llm.common import filled, stored

# Item text that one automaton holds at most; longer lists are searched in blocks.
BLOCK_BYTES = 8_000_000
# Scores held at once while ranking: documents times items.
CELLS = 1 << 17
_NO_ID = (1 << 63) - 1  # stands for a null id, which pandas could not keep beside long ones

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def folded(text: str) -> bytes:
    """The text in UTF-8 with A-Z in lower case and every separator as a space."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLDED)


def automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each term, given with its number, between two spaces."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)  # one character for each byte
    if terms:
        found.make_automaton()
    return found


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _scan(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, its ``n`` terms and the numbers and counts of those searched for, for each document with a term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = automaton(terms)
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                plain = folded(text)
                if n := len(plain.split()):
                    seen = Counter(map(itemgetter(1), matcher.iter(f" {plain.decode('latin-1')} "))) if terms else {}
                    rows.append((doc_id, n, list(seen.keys()), list(seen.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return stored(docs.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>"))


def _best_of_tasks(docs: DataFrame, items: list[list[str]], top: int) -> DataFrame:
    """``item`` (its place in the list), ``doc_id`` and ``score`` of each task's best documents."""
    item_terms = [{t for text in texts for t in folded(text).split()} for texts in items]
    terms = sorted(set().union(*item_terms))
    number = {t: i for i, t in enumerate(terms)}
    found = _scan(docs, terms)

    documents, length = found.agg(F.count("*"), F.sum("n")).first()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a term searched for
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(terms))], np.int64)

    # held[first[t] : first[t + 1]] are the items with term t.
    pairs = np.array(sorted((number[t], i) for i, own in enumerate(item_terms) for t in own), np.int64).reshape(-1, 2)
    held, first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    at_once = max(1, CELLS // len(items))

    def scores(part: pd.DataFrame) -> np.ndarray:
        """Scores of all items (rows) for these documents (columns)."""
        sizes = part["terms"].map(len).to_numpy(np.int64)
        term, tf = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
        m = 100 - 90 + 90 * part["n"].to_numpy(np.int64) * documents // length
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, sizes)))
        fan = first[term + 1] - first[term]
        nth = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
        item = held[np.repeat(first[term], fan) + nth]
        out = np.zeros((len(items), len(part)), np.int64)
        np.add.at(out, (item, np.repeat(np.repeat(np.arange(len(part)), sizes), fan)), np.repeat(gain, fan))
        return out

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({c: np.empty(0, np.int64) for c in ("item", "doc_id", "score")})
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.iloc[at : at + at_once]
                all_scores = scores(part)
                least = np.ones((len(items), 1), np.int64)
                if len(part) > top:
                    least = np.maximum(least, np.partition(all_scores, -top, axis=1)[:, [-top]])
                item, doc = np.nonzero(all_scores >= least)  # with all ties of the last place
                new = pd.DataFrame({"item": item, "doc_id": part["doc_id"].to_numpy()[doc], "score": all_scores[item, doc]})
                ranked = pd.concat([kept, new]).sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
                kept = ranked.groupby("item").head(top)
        yield kept

    return found.mapInPandas(best, "item int, doc_id long, score long")


def search(
    items: DataFrame, docs: DataFrame, top: int = 10, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``items`` has the text to search for in the column ``text_col`` as well.
    Ranks run from 1 and equal scores rank by ascending id. Only documents with
    a score above 0 are listed, so an item without a term, or with none that a
    document holds, has no row. Null texts have no terms. Rows that share an
    item's id are one item. Document ids are whole numbers; null ids come last,
    and repeated rows are listed each. Empty tables give an empty result.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), filled(text_col).alias("text"))
    asked = stored(items.select(F.col(item_col).alias("item_id"), filled(text_col).alias("text")))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    results = []
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(F.collect_list("text").alias("texts"))
        if listed := own.collect():  # about ``block_bytes`` of text
            ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(listed)], T.StructType([T.StructField("item", T.IntegerType()), asked.schema["item_id"]]))
            results.append(_best_of_tasks(texts, [r["texts"] for r in listed], top).join(F.broadcast(ids), "item").drop("item"))
    if not results:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    best = reduce(DataFrame.unionByName, results)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
