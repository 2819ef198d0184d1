"""SentencePiece encoding through a table of distinct words, and decoding.

SentencePiece marks white space and prefixes each text with a mark. If no
piece of a model has a mark behind another character, no piece can reach over
the start of a marked word, so every word is segmented on its own. Each task
therefore segments a distinct marked word once, keeps its ids in a table, and
joins the ids of a text's words back in their order. Invented or rare words
would fill the table, so it is emptied at ``TABLE_LIMIT`` words, which costs
repeated work but changes no id. Models whose pieces do cross marks encode
whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
TABLE_LIMIT = 200_000
TEXTS_AT_ONCE = 256  # also the rows sent back at once
_MARKED_WORD = re.compile(" +[^ ]*")
_MARK_INSIDE = re.compile(f"[^{MARK}]{MARK}")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def words_stand_alone(model: bytes) -> bool:
    """Whether the model segments each marked word independently of its neighbours."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, trainer = proto.normalizer_spec, proto.trainer_spec
    return (
        not rules.precompiled_charsmap
        and rules.add_dummy_prefix
        and rules.escape_whitespaces
        and not rules.remove_extra_whitespaces
        and not trainer.treat_whitespace_as_suffix
        and all(p.type in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) and not _MARK_INSIDE.search(p.piece) for p in proto.pieces)
    )


class WordTable:
    """Encodes texts, segmenting each distinct marked word once while it is in the table."""

    def __init__(self, model: bytes, limit: int = TABLE_LIMIT):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.alone = words_stand_alone(model)
        self.limit = limit
        self.ids: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> None:
        # The processor adds the first mark itself; for an empty rest it would not.
        found = self.processor.encode([w[1:] for w in words], num_threads=1)
        self.ids.update((w, np.array(i, np.int32).tobytes()) for w, i in zip(words, found))
        if " " in self.ids:
            self.ids[" "] = np.array([self.processor.piece_to_id(MARK)], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.alone:
            return [np.array(i, np.int32) for i in self.processor.encode(texts, num_threads=1)]
        words = [_MARKED_WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.ids) > self.limit:
            self.ids.clear()
        self._segment(list(set().union(*words) - self.ids.keys()))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, w)), np.int32) for w in words]


def _model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, model_path: str) -> Column:
    """Token ids of ``text``, an array of int; null counts as empty and gives no ids.

    The model file is read here and travels with the tasks.
    """
    model = _model(model_path)

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.Series(table.encode(texts.iloc[at : at + TEXTS_AT_ONCE].tolist()), dtype=object)

    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column, model_path: str) -> Column:
    """The text of an array of token ids; null and empty arrays give the empty text."""
    model = _model(model_path)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for arrays in batches:
            yield pd.Series([processor.decode(a.tolist()) if len(a) else "" for a in arrays], dtype=object)

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, model_path: str) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``decoded``, the text they decode to.

    Both come from one pass, so a task keeps one Python worker instead of two
    and the ids are not sent back to Python.
    """
    model = _model(model_path)

    @F.pandas_udf("ids array<int>, decoded string")
    def both_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids = table.encode(texts.iloc[at : at + TEXTS_AT_ONCE].tolist())
                decoded = [table.processor.decode(i.tolist()) if len(i) else "" for i in ids]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    return both_of(F.coalesce(text, F.lit("")))
