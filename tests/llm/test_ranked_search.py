"""Ranked search against scores computed term by term with plain Python."""

import math
import re
import random
from collections import Counter

from placetrail.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
WORDS = ["the", "The", "of", "ÜBER", "über", "naïve", "x1", "42", "漢字", "rare", "theory", "he", " nbsp"]


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def expected(items, docs, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item_id in {i for i, _, _ in items}:
        wanted = {t for i, text, _ in items if i == item_id for t in terms(text)}
        scored = []
        for doc_id, count in counts:
            score = 0
            for t in wanted & count.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                m = 100 - 90 + 90 * count.total() * n_docs // length
                score += w * (1000000000 * count[t] // (1000 * count[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def texts(seed, n, most):
    pick = random.Random(seed)
    return ["".join(pick.choice(WORDS) + pick.choice([" ", "-", "\n\n", "_", "[", "'"]) for _ in range(pick.randrange(most))) for _ in range(n)]


DOCS = [(i, t, i) for i, t in enumerate(texts(1, 300, 30))] + [
    (None, "the rare 漢字", 1),
    (2**53 + 1, "theory", 1),
    (2**53 + 3, "theory", 1),
    (7, "the rare 漢字", None),
    (7, "the rare 漢字", None),
    (8, None, 1),
    (9, " -- ", 1),
    (10, "long " * 50_000 + "rare", 1),
]
ITEMS = [(i, t, 0) for i, t in enumerate(texts(2, 12, 8))] + [(None, "rare", 0), (3, "theory", 0), (50, None, 0), (51, "absent", 0), (52, "", 0)]
DOC_SCHEMA, ITEM_SCHEMA = "doc_id long, text string, score int", "item_id long, text string, rank int"


def found(spark, items, docs, **options):
    result = ranked_search.search(spark.createDataFrame(items, ITEM_SCHEMA), spark.createDataFrame(docs, DOC_SCHEMA), **options)
    return sorted([tuple(r) for r in result.select("item_id", "rank", "doc_id", "score").collect()], key=str)


def test_best_documents_equal_those_of_a_plain_search(spark):
    assert found(spark, ITEMS, DOCS) == expected(ITEMS, DOCS, 10)


def test_items_searched_in_blocks_give_the_same_documents(spark):
    assert found(spark, ITEMS, DOCS, top=3, block_bytes=60) == expected(ITEMS, DOCS, 3)


def test_empty_tables_give_no_rows(spark):
    assert found(spark, [], DOCS) == found(spark, ITEMS, []) == []
