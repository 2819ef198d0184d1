"""The Merkle manifest against one built with Python's own hashes."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from placetrail.llm import merkle

BIG = 2**53 + 1
SCHEMA = "doc_id long, lang string, text string, n_chars long, leaf int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, more=0):
    doc_id, lang, text, n_chars, _ = row
    values = [doc_id, lang, None if n_chars is None else n_chars + more, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_proofs(leaves, width):
    """The root over ``leaves`` and each leaf's siblings on the way up."""
    proofs, nodes, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + width, len(nodes))) for i in range(0, len(nodes), width)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        nodes, under = [sha("".join(nodes[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def expected(rows, width, changed):
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r)))
    groups = [(lang, list(g)) for lang, g in groupby(order, key=lambda r: r[1])]
    trees = [root_and_proofs([leaf_of(r) for r in g], width) for _, g in groups]
    root, upper = root_and_proofs([subroot for subroot, _ in trees], width)
    out = []
    for at, ((_, group), (subroot, proofs)) in enumerate(zip(groups, trees)):
        for i, (row, proof) in enumerate(zip(group, proofs)):
            folded = root
            if changed(row):
                leaves = [leaf_of(r) for r in group]
                leaves[i] = leaf_of(row, 1)
                subroots = [s for s, _ in trees]
                subroots[at] = root_and_proofs(leaves, width)[0]
                folded = root_and_proofs(subroots, width)[0]
            out.append((row[0], leaf_of(row), subroot, root, sha("".join(proof + upper[at])), folded, folded == root))
    return out


def built(spark, rows, width, height=12):
    docs = spark.createDataFrame(rows, SCHEMA)
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("lang"), n_chars, F.col("text"))
    n = F.col("n_chars")
    table = docs.select("doc_id", "lang", digest(n).alias("leaf"), F.when(F.col("doc_id") % 7 == 0, digest(n + 1)).alias("now"))
    return [tuple(r) for r in merkle.manifest(table, "lang", "doc_id", now_col="now", width=width, height=height).collect()]


def changed(row):
    return row[0] is not None and row[0] % 7 == 0 and row[3] is not None


def ordered(rows):
    return sorted(rows, key=str)


ROWS = [(i * 3, ["en", "de", "ñ", None, "zz"][min(i % 11, 4)], f"text {i} é" * (i % 5), i, i) for i in range(200)]
ODD = [(None, None, None, None, 1), (BIG, "", "", 0, 1), (7, None, "x", None, 1), (7, None, "x", None, 1), (14, "only", "one", 3, None)]


@pytest.mark.parametrize(("width", "height"), [(2, 3), (2, 12), (3, 2)])
def test_manifest_equals_one_built_with_plain_hashes(spark, width, height):
    assert ordered(built(spark, ROWS + ODD, width, height)) == ordered(expected(ROWS + ODD, width, changed))


def test_a_lone_row_is_its_own_root_and_an_empty_table_gives_none(spark):
    (row,) = built(spark, [(3, "en", "lone", 4, 0)], 2)
    assert row[1] == row[2] == row[3] == row[5] and row[4] == sha("") and row[6]
    assert built(spark, [], 2) == []


def test_states_agree_with_the_standard_library():
    digests = np.frombuffer(hashlib.sha512(b"x").digest() * 2, ">u4").reshape(-1, 8).astype(np.uint32)
    hexes = [d.astype(">u4").tobytes().hex() for d in digests]
    for n in (1, 2, 4):
        level = merkle.Level(digests[:n], 4)
        assert level.digests[0].astype(">u4").tobytes().hex() == sha("".join(hexes[:n]))
