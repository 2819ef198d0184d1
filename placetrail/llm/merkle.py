"""Merkle manifest of a dataset, and checks of single rows against its root.

Every row is a leaf. The leaves of one group, such as a language, form a tree
in the order of their ids; the groups' roots, in the order of the groups, form
the last tree above them. A parent's hash covers the hexadecimal digests of its
``width`` children.

Such a digest fills exactly one block of SHA-256, so the state of the hash
between two children is eight numbers. Parents keep a copy of that state before
each child's slot. To check a row, the state before its slot is resumed with
the digest of the row as it is now, then the siblings to the right, level by
level; what lies to the left is never hashed again. Python's own hash objects
cannot leave their process, which is why the block function is written here,
over whole arrays of states.

Trees are cut into blocks of ``width ** height`` neighbouring nodes. A block is
one task's work, its root is a node of the next round, and each row learns the
few states and siblings above its block from there. No task sees a whole tree.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import numbered, stored

# Levels of a block: 4096 rows where parents have two children.
HEIGHT = 12
_WORD = 0xFFFFFFFF


def _cube_root(n: int) -> int:
    root = round(n ** (1 / 3))
    while root**3 > n:
        root -= 1
    while (root + 1) ** 3 <= n:
        root += 1
    return root


# SHA-256 starts from the fractions of the square roots of the first 8 primes and
# adds, round by round, those of the cube roots of the first 64.
_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, isqrt(p) + 1))]
START = np.array([isqrt(p << 64) & _WORD for p in _PRIMES[:8]], np.uint32)
_ADDED = np.array([_cube_root(p << 96) & _WORD for p in _PRIMES], np.uint32)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _rotated(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (rows of 8 words) after one more block (16 words) each."""
    w = list(blocks.T)
    for i in range(16, 64):
        s0 = _rotated(w[i - 15], 7) ^ _rotated(w[i - 15], 18) ^ (w[i - 15] >> np.uint32(3))
        s1 = _rotated(w[i - 2], 17) ^ _rotated(w[i - 2], 19) ^ (w[i - 2] >> np.uint32(10))
        w.append(w[i - 16] + s0 + w[i - 7] + s1)
    a, b, c, d, e, f, g, h = states.T
    for i in range(64):
        t = h + (_rotated(e, 6) ^ _rotated(e, 11) ^ _rotated(e, 25)) + (g ^ (e & (f ^ g))) + _ADDED[i] + w[i]
        u = (_rotated(a, 2) ^ _rotated(a, 13) ^ _rotated(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = t + u, a, b, c, d + t, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def finish(states: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Digests of parents whose states have absorbed that many children."""
    end = np.zeros((len(states), 16), np.uint32)
    end[:, 0], end[:, 15] = 1 << 31, children * 512
    return absorb(states, end)


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8).astype(np.uint32)


def _texts(digests: np.ndarray) -> np.ndarray:
    """Each digest's 64 hexadecimal digits, as bytes."""
    raw = digests.astype(">u4").view(np.uint8).reshape(-1, 32)
    return _HEX[np.stack([raw >> 4, raw & 15], axis=-1)].reshape(-1, 64)


def _blocks(digests: np.ndarray) -> np.ndarray:
    return _texts(digests).view(">u4").astype(np.uint32)


def _packed(rows: np.ndarray) -> list[bytes]:
    return [r.tobytes() for r in rows.astype(">u4")]


class Level:
    """The parents of neighbouring nodes, with the state before each child's slot."""

    def __init__(self, children: np.ndarray, width: int):
        self.width, self.children = width, _blocks(children)
        parents = -(-len(children) // width)
        self.counts = np.minimum(width, len(children) - width * np.arange(parents))
        self.before = np.empty((parents, width, 8), np.uint32)
        state = np.tile(START, (parents, 1))
        for slot in range(width):
            self.before[:, slot] = state
            has = self.counts > slot
            state[has] = absorb(state[has], self.children[slot::width])
        self.digests = finish(state, self.counts)

    def resume(self, nodes: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The parents' digests, had each of ``nodes`` the given digest instead."""
        parent, slot = np.divmod(nodes, self.width)
        state = absorb(self.before[parent, slot], _blocks(digests))
        for right in range(1, self.width):
            has = slot + right < self.counts[parent]
            if has.any():
                state[has] = absorb(state[has], self.children[nodes[has] + right])
        return finish(state, self.counts[parent])

    def siblings(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """The blocks to the left and to the right of a node under its parent."""
        first = node - node % self.width
        return self.children[first:node], self.children[node + 1 : first + self.counts[node // self.width]]


def subtree(leaves: np.ndarray, width: int, most: int, nodes_in_tree: int) -> list[Level]:
    """The levels above neighbouring nodes: up to the tree's root, ``most`` at most."""
    levels = []
    while nodes_in_tree > 1 and len(levels) < most:
        levels.append(Level(levels[-1].digests if levels else leaves, width))
        nodes_in_tree = -(-nodes_in_tree // width)
    return levels


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the byte count in UTF-8, ``:`` and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*parts), 256)


_NODE = "tree string, pos long, n long, digest binary"
_PATH = "states array<binary>, lefts array<binary>, rights array<binary>"


def _rounds(nodes: DataFrame, width: int, height: int) -> list[DataFrame]:
    """``nodes`` and, round by round, the roots of their blocks until each tree has one."""
    size = width**height

    def root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        n = int(block["n"].iloc[0])
        levels = subtree(_words(list(block["digest"])), width, height, n)
        digest = _packed(levels[-1].digests)[0] if levels else block["digest"].iloc[0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "n": [-(-n // size)], "digest": [digest]})

    rounds = [nodes.withColumn("block", F.expr(f"pos div {size}"))]
    while len(rounds) == 1 or (rounds[-1].agg(F.max("n")).first()[0] or 0) > 1:
        above = stored(rounds[-1].select("tree", "pos", "n", "digest", "block").groupBy("tree", "block").applyInPandas(root, _NODE))
        rounds.append(above.withColumn("block", F.expr(f"pos div {size}")))
    return rounds


def _with_paths(nodes: DataFrame, above: DataFrame, width: int, height: int) -> DataFrame:
    """``tree``, ``pos`` and the path to the root of each node, given those of their blocks."""

    def extend(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels = subtree(_words(list(block["digest"])), width, height, int(block["n"].iloc[0]))
        top = [list(parent[c].iloc[0]) for c in ("states", "lefts", "rights")]
        rows = []
        for i, (tree, pos) in enumerate(zip(block["tree"], block["pos"])):
            steps = [(v.before[k // width, k % width].astype(">u4").tobytes(), *map(_text, v.siblings(k))) for v, k in _climb(levels, i, width)]
            rows.append((tree, pos, *(list(own) + rest for own, rest in zip(zip(*steps) if steps else ((), (), ()), top))))
        return pd.DataFrame(rows, columns=["tree", "pos", "states", "lefts", "rights"])

    own = nodes.select("tree", "pos", "n", "digest", "block").groupBy("tree", "block")
    return stored(own.cogroup(above.groupBy("tree", "pos")).applyInPandas(extend, f"tree string, pos long, {_PATH}"))


def _text(blocks: np.ndarray) -> bytes:
    return blocks.astype(">u4").tobytes()


def _climb(levels: list[Level], node: int, width: int):
    for level in levels:
        yield level, node
        node //= width


def _down(rounds: list[DataFrame], top: DataFrame, width: int, height: int) -> DataFrame:
    """Paths of the blocks of the first round, from those of whole trees."""
    for nodes in reversed(rounds[1:-1]):
        top = _with_paths(nodes, top, width, height)
    return top


def manifest(
    rows: DataFrame,
    group_col: str,
    id_col: str,
    leaf_col: str = "leaf",
    now_col: str | None = None,
    width: int = 2,
    height: int = HEIGHT,
) -> DataFrame:
    """The tree over all rows, and what each row's digest as of now makes of its root.

    ``leaf_col`` has the digests (hexadecimal) that the manifest is built from
    and ``now_col`` those to check, null where nothing changed. Returns, for
    each row: ``doc_id``, ``leaf``, ``subroot`` (root of its group), ``root``,
    ``proof_sha256`` (SHA-256 of all siblings' digests on the way to the root,
    left to right, level by level), ``folded_root`` (the root with the checked
    digest in this row's place) and ``verified`` (whether that is the root).

    Groups and ids sort ascending, null first; text sorts by its UTF-8 bytes.
    Null is a group of its own. Rows that share group and id are leaves each,
    in the order of their digests. An empty table gives an empty result.
    """
    if width < 2:
        raise ValueError("a parent needs room for two children")
    group = F.col(group_col).cast("string")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),  # sorts null first
        F.col(id_col).alias("doc_id"),
        F.unhex(F.col(leaf_col)).alias("digest"),
        F.unhex(F.col(now_col) if now_col else F.lit(None).cast("string")).alias("now"),
    )
    inner = _rounds(numbered(leaves, "tree", "doc_id", "digest", "now"), width, height)
    subroots = inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    outer = _rounds(stored(numbered(subroots, "tree", "group")), width, height)

    no_steps = [F.array().cast("array<binary>").alias(c) for c in ("states", "lefts", "rights")]
    whole = outer[-1].select("tree", "pos", *no_steps)
    over_groups = _with_paths(outer[0], _down(outer, whole, width, height), width, height)
    groups = (
        outer[0].join(over_groups, ["tree", "pos"]).join(outer[-1].select("tree", F.col("digest").alias("root")), "tree")
        .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), F.hex("digest").alias("subroot"), F.hex("root").alias("root"), "states", "lefts", "rights")
    )
    blocks = _down(inner, groups.select("tree", "pos", "states", "lefts", "rights"), width, height)

    def fold(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        leaves = _words(list(block["digest"]))
        levels = subtree(leaves, width, height, int(block["n"].iloc[0]))
        now = _words([new if new is not None else old for new, old in zip(block["now"], block["digest"])])
        node = np.arange(len(block))
        for level in levels:
            now = level.resume(node, now)
            node = node // width
        above = [parent[c].iloc[0] for c in ("states", "lefts", "rights")]
        for state, left, right in zip(*above):
            states = absorb(np.tile(_words([state]), (len(now), 1)), _blocks(now))
            siblings = np.frombuffer(right, ">u4").reshape(-1, 16).astype(np.uint32)
            for sibling in siblings:
                states = absorb(states, np.tile(sibling, (len(now), 1)))
            now = finish(states, np.full(len(now), len(left) // 64 + 1 + len(siblings)))
        rest = b"".join(left + right for left, right in zip(*above[1:]))
        beside = [[b"".join(map(_text, level.siblings(k))) for k in range(len(level.children))] for level in levels]
        proofs = [
            hashlib.sha256(b"".join(texts[i // width**k] for k, texts in enumerate(beside)) + rest).hexdigest() for i in range(len(block))
        ]
        return pd.DataFrame(
            {"doc_id": block["doc_id"], "tree": block["tree"], "leaf": block["digest"], "proof_sha256": proofs, "folded": _packed(now)}
        )

    id_text = F.col("doc_id").cast("string").alias("doc_id")  # pandas would round long ids beside a null
    own = inner[0].select("tree", "pos", "n", "digest", "now", id_text, "block").groupBy("tree", "block")
    folded = own.cogroup(blocks.groupBy("tree", "pos")).applyInPandas(
        fold, "doc_id string, tree string, leaf binary, proof_sha256 string, folded binary"
    )
    return folded.join(groups.select("tree", "subroot", "root"), "tree").select(
        F.col("doc_id").cast(leaves.schema["doc_id"].dataType).alias("doc_id"),
        *[F.lower(c).alias(name) for name, c in (("leaf", F.hex("leaf")), ("subroot", F.col("subroot")), ("root", F.col("root")))],
        "proof_sha256",
        F.lower(F.hex("folded")).alias("folded_root"),
        (F.hex("folded") == F.col("root")).alias("verified"),
    )
