"""Toxicity score by a factorization machine over hashed terms.

Beside a weight, each hashed term has a short vector, and every pair of terms
in a text adds the product of their vectors. The model so learns that an insult
next to the mention of a group is worse than either alone, which a sum of
single weights cannot express. The pairs' part is divided by the number of the
text's terms, since long texts have so many more pairs than short ones.

The model is fitted in a single task from a bounded sample of labelled
documents, and scores texts in all tasks. Every term that a few texts of the
sample share takes part; a penalty keeps the weights of most of them at zero.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
STEMS = (4, 5)
_WORD = re.compile(r"\w+")


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted distinct bucket numbers of the text's lower-cased words and their stems.

    A stem is a word's first letters, so that all inflected forms of an insult
    share a term even where single forms are rare.
    """
    words = set(_WORD.findall((text or "").lower()))
    terms = words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))
    return np.unique(np.fromiter((zlib.crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS for t in terms), np.int32))


@dataclass
class FactorizationMachine:
    """bias + sum of weights + mean over the terms of the dot products of their factors with all others'.

    ``rows`` maps a bucket to its row of ``weights`` and ``factors``; row 0 is
    zero and stands for all buckets that the model does not use.
    """

    bias: float
    rows: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(texts), self.bias, np.float64)
        for i, text in enumerate(texts):
            used = self.rows[text]
            used = used[used > 0]
            if len(used):
                f = self.factors[used].astype(np.float64)
                out[i] += self.weights[used].sum() + 0.5 * (f.sum(axis=0) ** 2 - (f**2).sum(axis=0)).sum() / len(used)
        return out

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        return _probability(self.margins(texts))


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


class _Sparse:
    """Parameters that stay at zero until their gradients add up to more than ``l1``.

    Updates follow the regularised leader with a rate of its own for each
    parameter, which falls as its gradients grow.
    """

    def __init__(self, start: np.ndarray, rate: float, l1: float):
        self.value, self.rate, self.l1 = start, rate, l1
        self.squares = np.zeros_like(start)
        self.lead = -(start * (1 / rate + 1) + np.sign(start) * l1)

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        squares = self.squares[at] + gradient**2
        self.lead[at] += gradient - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * self.value[at]
        self.squares[at] = squares
        lead = self.lead[at]
        beyond = np.sign(lead) * np.maximum(np.abs(lead) - self.l1, 0)
        self.value[at] = -beyond / ((1 + np.sqrt(squares)) / self.rate + 1)


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    factors: int = 4,
    epochs: int | None = None,
    batch: int = 64,
    positive_weight: float = 8.0,
    min_texts: int = 3,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit to the terms and labels (0 or 1) of texts by the log loss.

    Terms that fewer than ``min_texts`` texts have are left out. Toxic texts
    are rare, so each counts ``positive_weight`` times. Unless ``epochs`` is
    given, small samples are shown 10 times and large ones 3 times.
    """
    y = np.asarray(labels, np.float64)
    ratio = (y.sum() + 0.5) / (len(y) + 1)
    rows = np.zeros(BUCKETS, np.int32)
    bias = float(np.log(ratio / (1 - ratio)))
    if not 0 < y.sum() < len(y):
        return FactorizationMachine(bias, rows, np.zeros(1), np.zeros((1, factors)))

    seen = np.zeros(BUCKETS, np.int64)
    for text in texts:
        seen[text] += 1
    kept = np.flatnonzero(seen >= min_texts)
    rows[kept] = np.arange(1, len(kept) + 1)
    used = [r[r > 0] for r in (rows[t] for t in texts)]

    random = np.random.default_rng(seed)
    w = _Sparse(np.zeros(len(kept) + 1), rate=0.1, l1=50.0)
    v = _Sparse(random.normal(0, 0.05, (len(kept) + 1, factors)), rate=0.2, l1=10.0)
    bias_squares, number = 1.0, np.zeros(len(kept) + 1, np.int64)
    for _ in range(epochs or min(10, max(3, 40_000 // len(texts)))):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = np.array([len(used[i]) for i in chosen])
            occurring = np.concatenate([used[i] for i in chosen])
            terms = np.flatnonzero(np.bincount(occurring, minlength=len(number)))
            number[terms] = np.arange(len(terms))
            place = number[occurring]
            text, n = np.repeat(np.arange(len(chosen)), sizes), len(chosen)
            share = (1 / np.sqrt(np.maximum(sizes, 1)))[text]
            own = v.value[terms][place] * share[:, None]
            sums = np.stack([np.bincount(text, own[:, f], n) for f in range(factors)], axis=1)
            pairs = 0.5 * ((sums**2).sum(axis=1) - np.bincount(text, (own**2).sum(axis=1), n))
            error = _probability(bias + np.bincount(text, w.value[terms][place], n) + pairs) - y[chosen]
            error *= np.where(y[chosen] > 0, positive_weight, 1)

            bias_squares += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(bias_squares)
            w.update(terms, np.bincount(place, error[text], len(terms)))
            pull = (error[text] * share)[:, None] * (sums[text] - own)
            v.update(terms, np.stack([np.bincount(place, pull[:, f], len(terms)) for f in range(factors)], axis=1))
    v.value[0] = 0
    return FactorizationMachine(float(bias), rows, w.value.astype(np.float32), v.value.astype(np.float32))


def train(labelled: DataFrame) -> FactorizationMachine:
    """Fit to a table of ``text`` and ``label`` of bounded size, such as ``training.examples`` gives.

    Only the terms' numbers travel to the task that fits, and only the model
    to the driver. A table without rows gives a model that calls texts neither
    toxic nor clean.
    """

    @F.pandas_udf("array<int>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return texts.map(hashed_terms)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, labels = [], []
        for rows in batches:
            texts += [np.asarray(t, np.int32) for t in rows["terms"]]
            labels += rows["label"].to_list()
        if texts:
            yield pd.DataFrame({"model": [pickle.dumps(fit(texts, np.array(labels)))]})

    terms = labelled.select(F.xxhash64("text").alias("order"), terms_of("text").alias("terms"), "label")
    in_one_task = terms.repartition(1).sortWithinPartitions("order", "label").select("terms", "label")
    model = in_one_task.mapInPandas(fitted, "model binary").first()
    return pickle.loads(model["model"]) if model else fit([], np.empty(0))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score of a text, 0 to 1, higher for likelier toxic; null counts as empty.

    Repeated texts get equal scores, and an empty table has none.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([hashed_terms(t) for t in texts]))

    return score(F.coalesce(text, F.lit("")))
