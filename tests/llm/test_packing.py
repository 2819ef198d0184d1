"""Packing of texts that break simple tokenising, and of token ids with their pieces."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from placetrail.llm import packing

SCHEMA = "doc_id long, text string, length string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_long_runs_of_white_space_give_the_ids_of_the_tokenizer():
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    encoders = packing.byte_bpe(ranks), packing.byte_bpe(ranks, r"(?s).+")
    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pick = random.Random(1)
    blank = lambda n: "".join(pick.choice(" \n\t  ") for _ in range(n))
    texts = [f"a{' ' * 5000}b", f"{blank(3000)}7", f"x{blank(2500)}", f"é{blank(2100)}<|endoftext|>{blank(4000)}!", blank(2000), " " * 1_000_000 + "end"]
    for text in texts:
        assert packing.encode(text, *encoders).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_piece_where_they_say(spark):
    rows = [(2**53 + 1, "one two three", "x"), (None, None, "x"), (None, "four " * 90, None), (5, "", None), (5, "five six", None), (6, " " * 10**6, None)]
    rows += [(i, "word " * (i % 40), "y") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(docs, ranks, 64).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in rows}
    found = []
    for row in packing.packed_sequences(docs, ranks, packing.Capacity(tokens=64)).collect():
        ids, at = np.frombuffer(row.ids, "<u4"), 0
        assert len(ids) <= 64
        for p in row.pieces:
            assert p.offset == at
            at += p.length
            found.append((p.doc_id, p.piece, p.start, p.length, ids[p.offset : at].tobytes()))
        assert at == len(ids)
    assert sorted(found, key=str) == sorted([(r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in pieces], key=str)
    assert packing.packed_sequences(docs.limit(0), ranks).count() == 0
