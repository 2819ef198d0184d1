"""Packing of tokenised documents into training sequences by vector best-fit.

A document is its token ids and an end mark. Documents longer than a sequence
are cut so that only their first piece may be shorter than a sequence. Pieces
are then placed, longest first, into the open sequence they fill best while
every capacity holds: tokens, documents and attention cost, which grows with
the square of a piece's length. Pieces are dealt at random into batches of at
most about ``BATCH`` rows, packed independently, so memory stays bounded and
the work spreads; a batch wastes a sequence or so at its end.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placetrail.llm.common import filled, stored

BATCH = 16_384
BATCH_BYTES = 1 << 24  # of text, where token ids are packed with their pieces
TEXTS_AT_ONCE = 256

# How byte-level BPE splits a text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# White space as the split pattern understands it.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. Unset limits follow from the tokens and never bind."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


def byte_bpe(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoder for a rank file: one base64 token and its id per line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def encode(text: str, ordinary: tiktoken.Encoding, whole: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text; its special tokens count as such.

    The split pattern looks ahead from every character of a run of white space,
    which fails on very long runs. Such a run is one token sequence up to its
    last character (or to its end, where the text or its part before a special
    token ends too), and nothing merges across its ends, so it is encoded apart, by the encoder ``whole`` that never splits.
    """
    ids, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        ends = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() - (not ends)
        ids += [ordinary.encode_to_numpy(text[at : run.start()], allowed_special="all"), whole.encode_to_numpy(text[run.start() : end])]
        at = end
    return np.concatenate([*ids, ordinary.encode_to_numpy(text[at:], allowed_special="all")])


def token_pieces(
    docs: DataFrame, ranks_path: str, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``start`` is the number of the document's ids before the piece. Null and
    empty texts give one piece with the end mark alone. Repeated rows are cut
    each, ids of any type stay as they are, and an empty table gives an empty
    result. The vocabulary file is read here and travels with the tasks.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, whole = byte_bpe(ranks), byte_bpe(ranks, r"(?s).+")
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encode(text, ordinary, whole), end_id).astype("<u4")
                    first = len(ids) % max_tokens or max_tokens
                    for k, start in enumerate([0, *range(first, len(ids), max_tokens)]):
                        piece = ids[start : first if k == 0 else start + max_tokens]
                        rows.append((doc, k, start, len(piece), piece.tobytes()))
                doc, *columns = zip(*rows)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                arrays = [part.column("doc_id").take(pa.array(doc)), *map(pa.array, columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), filled(text_col).alias("text"))
    schema = T.StructType([texts.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return texts.mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there.

    Longest pieces go first. A piece enters the open bin that leaves the
    smallest weighted norm of what remains of all capacities, each as a share
    of the whole. It opens a bin if it fits none.
    """
    full = capacity.vector()
    weights = np.array(capacity.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1)
    if (needs > full).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    if not len(lengths):
        return bins, offsets
    shares = needs / full
    smallest = shares.min(axis=0)
    spare, names = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)  # of open bins
    n_open = opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = spare[:n_open] - shares[i]
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            at = fits[np.argmin((left[fits] ** 2) @ weights)]
        else:
            at, n_open = n_open, n_open + 1
            spare[at], names[at], opened = 1.0, opened, opened + 1
        bins[i] = names[at]
        offsets[i] = capacity.tokens - round(spare[at, 0] * capacity.tokens)
        spare[at] -= shares[i]
        if (spare[at] < smallest - 1e-12).any():  # nothing fits any more: the last open bin takes its place
            n_open -= 1
            spare[at], names[at] = spare[n_open], names[n_open]
    return bins, offsets


def _placed(pieces: DataFrame, capacity: Capacity, arrange: Callable[[pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """``arrange`` applied to each batch of pieces, which have ``sequence_id`` and ``offset`` by then."""

    def place(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        bins, offsets = best_fit(group["length"].to_numpy(), capacity)
        group = group.drop_columns(["_batch"]).append_column("sequence_id", pa.array(key[0].as_py() * (1 << 32) + bins))
        return arrange(group.append_column("offset", pa.array(offsets)))

    return pieces.groupBy("_batch").applyInArrow(place, schema)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), batch: int = BATCH) -> DataFrame:
    """The columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` needs a column ``length``, at most the tokens a sequence holds,
    and should be narrow: token ids stay in their own table. Offsets run
    gapless from 0 in each sequence. An empty table gives an empty result.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()))
    batches = rows.count() // batch + 1
    dealt = rows.withColumn("_batch", F.pmod(F.xxhash64("_row"), F.lit(batches))).drop("_row")
    schema = T.StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")
    return _placed(dealt, capacity, lambda placed: placed, schema)


def packed_sequences(
    docs: DataFrame, ranks_path: str, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row a training sequence: ``sequence_id``, ``ids`` and ``pieces``.

    Cuts documents as ``token_pieces`` does. ``ids`` are the sequence's token
    ids in the same form, and ``pieces`` lists ``doc_id``, ``piece``, ``start``,
    ``length`` and ``offset`` in order. Ids move once, to the task that packs
    them. Repeated and null document ids do no harm; an empty table gives an
    empty result.
    """
    pieces = token_pieces(docs, ranks_path, capacity.tokens, id_col=id_col, text_col=text_col)
    documents, size = docs.agg(F.count("*"), F.sum(F.octet_length(F.col(text_col)))).first()
    batches = max(documents // BATCH, (size or 0) // BATCH_BYTES) + 1
    columns = ["doc_id", "piece", "start", "length", "offset"]
    listed = T.StructType([pieces.schema[c] for c in columns[:-1]]).add("offset", "long")
    schema = T.StructType().add("sequence_id", "long").add("ids", "binary").add("pieces", T.ArrayType(listed))

    def join(placed: pa.Table) -> pa.Table:
        placed = placed.take(pc.sort_indices(placed.select(["sequence_id", "offset"]), [("sequence_id", "ascending"), ("offset", "ascending")]))
        sequence, ids = placed["sequence_id"].to_numpy(), placed["ids"].combine_chunks()
        starts = np.flatnonzero(np.diff(sequence, prepend=-1))
        bounds = np.append(starts, len(ids)).astype(np.int32)
        # The pieces' ids already lie one after the other in memory, so a sequence only needs its bounds there.
        _, ends, data = ids.buffers()
        limits = np.frombuffer(ends, np.int32)[ids.offset + bounds]
        joined = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(limits), data])
        rows = pa.StructArray.from_arrays([placed[c].combine_chunks() for c in columns], columns)
        return pa.table({"sequence_id": sequence[starts], "ids": joined, "pieces": pa.ListArray.from_arrays(pa.array(bounds), rows)})

    dealt = pieces.withColumn("_batch", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches)))
    return _placed(dealt, capacity, join, schema)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the token ids of every sequence in order.

    Joins the pieces' ids with their places; each sequence gathers at most its
    capacity. Needs ids that are unique over documents.
    """
    there = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return there.groupBy("sequence_id").agg(joined.alias("ids"))
