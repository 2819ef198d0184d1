"""Secret scan: known credential shapes, and strings too random to be words.

Three shapes are searched by pattern: assignments to a password-like name,
cloud access ids and long lower-case hexadecimal runs. Beside them, every
long run of one character class is a candidate, judged by the Shannon entropy
of a window that slides over it: the window's character counts are updated by
the character that enters and the one that leaves, never counted afresh.
Candidates made of whole words and numbers, and UUIDs, are not reported. A
placeholder or a repeated character hides only the windows that it touches.

Everything is a column expression over one document, so the scan needs no
shuffle and its cost follows the size of the text.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import filled, let

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGN_VALUE_CHARS = 6
CHUNK = 128

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random_hex", "random_base64")


class CharacterClass(NamedTuple):
    """A class of characters whose long runs are judged by their entropy."""

    kind: str
    run: str
    alphabet: str
    window: int
    min_bits: float


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9])[0-9a-fA-F]{20,}(?![A-Za-z0-9])", _DIGITS + "abcdefABCDEF", 20, 3.0),
    CharacterClass("random_base64", r"[A-Za-z0-9+/_-]{20,}", _DIGITS + _LOWER + _LOWER.upper() + "+/_-", 20, 3.7),
)

# Where a letter meets a digit. A run without such a place is made of words and
# numbers joined by -, _, / or +.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]"
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
# Parts that show nothing about the rest of a run: the key printed in a cloud
# provider's manual, placeholder words, and one character repeated.
PLACEHOLDERS = r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|(?i:example|placeholder|changeme|your[_-])|(.)\1{7,}"

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _chunks(items: Column) -> Column:
    """The array in parts of ``CHUNK`` elements.

    Spark copies an array to append to it, so long results are built in parts.
    """
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
    return let(items, lambda all_items: F.transform(starts, lambda at: F.slice(all_items, at, CHUNK)))


def _running(items: Column, begin: Column, size, place, result: str) -> Column:
    """``place(begin, item)`` of each item, where ``begin`` grows by the ``size`` of every item before it."""
    start = F.struct(begin.alias("at"), F.array().cast(f"array<{result}>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        return F.struct((state["at"] + size(x)).alias("at"), F.concat(state["out"], F.array(place(state["at"], x))).alias("out"))

    return F.aggregate(items, start, step, lambda state: state["out"])


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their offsets in code points."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    gaps = F.transform(between, lambda part: F.length(part))
    steps = let(
        gaps, lambda g: F.transform(found, lambda m, i: F.struct(g[i].alias("gap"), F.length(m).alias("n"), m.alias("m")))
    )
    length = lambda x: x["gap"] + x["n"]
    parts = F.transform(
        _chunks(steps), lambda part: F.struct(F.aggregate(part, F.lit(0), lambda n, x: n + length(x)).alias("n"), part.alias("part"))
    )
    step_type = "struct<gap:int,n:int,m:string>"
    placed = _running(
        parts, F.lit(0), lambda p: p["n"], lambda at, p: F.struct(at.alias("at"), p["part"].alias("part")), f"struct<at:int,part:array<{step_type}>>"
    )

    def span(at: Column, x: Column) -> Column:
        return F.struct((at + x["gap"]).alias("start"), (at + length(x)).alias("end"), x["m"].alias("m"))

    return F.flatten(F.transform(placed, lambda p: _running(p["part"], p["at"], length, span, "struct<start:int,end:int,m:string>")))


def _ranked(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of one kind; texts without a match cost one search only."""
    spans = _matches(text, pattern)
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["m"]))
    rank = F.lit(KINDS.index(kind))
    out = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))
    return F.when(text.rlike(pattern), out).otherwise(F.array().cast(_SPANS))


def max_window_entropy(run: Column, cls: CharacterClass) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of the run.

    With counts c of the window's characters the entropy is
    log2(w) - sum(c * log2(c)) / w. Moving on by one character changes two
    counts, so the sum changes by the difference of their terms.
    """
    w = cls.window
    chars = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(cls.alphabet), c))
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(w + 2)])
    zero = F.array(*[F.lit(0)] * len(cls.alphabet))
    none = F.lit(0)

    def step(state: Column, x: Column) -> Column:
        n_in = F.element_at(state["counts"], x["enters"])
        n_out = F.when(x["leaves"] == none, 0).otherwise(F.element_at(state["counts"], F.greatest(x["leaves"], F.lit(1))))
        gain = terms[n_in + 1] - terms[n_in]
        loss = F.when(x["leaves"] == none, 0.0).otherwise(terms[n_out] - terms[F.greatest(n_out - 1, none)])
        same = x["enters"] == x["leaves"]
        total = state["total"] + F.when(same, 0.0).otherwise(gain - loss)
        counts = F.transform(
            state["counts"],
            lambda n, k: n + (k + 1 == x["enters"]).cast("int") - (k + 1 == x["leaves"]).cast("int"),
        )
        bits = F.when(x["at"] >= w - 1, math.log2(w) - total / w).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["most"], bits).alias("most"))

    def moves(c: Column) -> Column:
        leaving = lambda i: F.when(i >= w, c[F.greatest(i - w, none)]).otherwise(none)
        return F.transform(c, lambda x, i: F.struct(i.alias("at"), x.alias("enters"), leaving(i).alias("leaves")))

    begin = F.struct(zero.alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(let(chars, moves), begin, step, lambda state: state["most"])


def _random(cls: CharacterClass):
    """Whether any window of a run that touches no placeholder is too random for words."""

    def keep(run: Column) -> Column:
        parts = F.filter(F.split(run, PLACEHOLDERS, -1), lambda part: F.length(part) >= cls.window)
        random = F.exists(parts, lambda part: max_window_entropy(part, cls) >= cls.min_bits)
        return F.when(~run.rlike(MIXED) | run.rlike(UUID), False).otherwise(random)

    return keep


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others. Whole parts of those are passed over by their reach."""
    reach = lambda part: F.struct(
        F.array_min(F.transform(part, lambda o: o["start"])).alias("start"), F.array_max(F.transform(part, lambda o: o["end"])).alias("end"), part.alias("part")
    )
    overlap = lambda s, o: (s["start"] < o["end"]) & (o["start"] < s["end"])
    parts = F.transform(_chunks(F.array_sort(others)), reach)
    free = lambda all_parts: F.filter(spans, lambda s: ~F.exists(all_parts, lambda p: overlap(s, p) & F.exists(p["part"], lambda o: overlap(s, o))))
    return F.when(F.size(spans) > 0, let(parts, free)).otherwise(spans)


def _all_spans(texts: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``text`` with ``spans``."""
    text = F.col("text")
    found = texts.select(
        *keep,
        "text",
        F.concat(
            _ranked(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= ASSIGN_VALUE_CHARS),
            _ranked(text, ACCESS, "access"),
            _ranked(text, HEX, "hex"),
        ).alias("known"),
        *[_ranked(text, c.run, c.kind, _random(c)).alias(c.kind) for c in CLASSES],
    )
    known, random_hex, random_base64 = F.col("known"), F.col("random_hex"), F.col("random_base64")
    added = F.concat(_apart(random_hex, known), _apart(_apart(random_base64, known), random_hex))
    names = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform(
        F.array_sort(F.concat(known, added)),
        lambda s: F.struct(s["start"].alias("start"), names[s["rank"]].alias("kind"), s["end"].alias("end")),
    )
    return found.select(*keep, "text", named.alias("spans"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``.

    ``spans`` is an array of (start, kind, end) ordered by start, then kind in
    the order of ``KINDS``; offsets count code points, ends are exclusive.
    Spans found by entropy are added where no known shape matched. Null and
    empty texts have no spans; repeated rows are scanned each; an empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), filled(text_col).alias("text"))
    return _all_spans(texts, "doc_id").select("doc_id", "spans")


def redact(docs: DataFrame, placeholder: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``placeholder``.

    Overlapping spans become one. All rows and columns stay; if there is a
    column ``n_chars``, it follows the text. Null texts stay null.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    spans = _all_spans(docs.select(whole.alias("doc"), filled(text_col).alias("text")), "doc")

    def part(begin: Column, spans: Column) -> Column:
        """The text from ``begin`` to the last end of some spans, without them."""
        text = F.substring(F.col("text"), begin + 1, F.greatest(F.array_max(F.transform(spans, lambda s: s["end"])) - begin, F.lit(0)))

        def step(state: Column, s: Column) -> Column:
            before = F.substring(state["text"], state["at"] - begin + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            put = F.when(s["start"] >= state["at"], F.concat(before, F.lit(placeholder))).otherwise(F.lit(""))
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], put).alias("out"), state["text"].alias("text"))

        state = F.struct(begin.alias("at"), F.lit("").alias("out"), text.alias("text"))
        return F.aggregate(spans, state, step, lambda state: F.struct(state["at"].alias("at"), state["out"].alias("out")))

    def join(state: Column, spans: Column) -> Column:
        return let(part(state["at"], spans), lambda p: F.struct(p["at"].alias("at"), F.concat(state["out"], F.array(p["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    cleaned = F.when(F.size("spans") > 0, F.aggregate(_chunks(F.col("spans")), start, join, rest)).otherwise(F.col(f"doc.`{text_col}`"))
    columns = []
    for field in docs.schema:
        value = F.col(f"doc.`{field.name}`")
        if field.name == text_col:
            value = F.col("cleaned")
        elif field.name == "n_chars":
            value = F.when(F.size("spans") > 0, F.length("cleaned")).otherwise(value).cast(field.dataType)
        columns.append(value.alias(field.name))
    return spans.select("doc", "spans", cleaned.alias("cleaned")).select(*columns)
