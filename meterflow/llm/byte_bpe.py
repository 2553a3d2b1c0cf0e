"""Byte-level BPE over a file of ranked tokens, in which any two tokens merge whose joined bytes are a token.

A text is split into pieces. Over the byte positions of a piece lies a segment
tree; the leaf of a position holds the rank of the pair that starts there, so
the root is the lowest rank and, among equals, the leftmost position. A merge
changes the pairs of its live neighbours only, that is three leaves and the
nodes above them. The trees of many short pieces are worked on together, one
per column of an array; a long piece has a tree of its own.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe import PIECE, in_portions, tokenizer_file, with_column
from meterflow.llm.storage import corpus_table

#: Pieces whose ids a Python worker remembers, in each of two generations.
REMEMBERED = 100_000
#: Longest piece, in bytes, whose tree is one column among others, and columns of an array.
SHORT, COLUMNS = 128, 4096
#: Leaf of a position where nothing can merge.
NOTHING = np.iinfo(np.int64).max


class PositionTrees:
    """Segment trees of equally wide pieces. `levels[0]` has a row per byte position and a column per piece."""

    def __init__(self, leaves: np.ndarray):
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.minimum(below[::2], below[1::2]))

    @property
    def root(self) -> np.ndarray:
        return self.levels[-1][0]

    def update(self, positions: np.ndarray, pieces: np.ndarray, leaves: np.ndarray) -> None:
        """Set one leaf of each piece named, and the nodes above it."""
        self.levels[0][positions, pieces] = leaves
        for below, level in zip(self.levels, self.levels[1:]):
            positions = positions >> 1
            level[positions, pieces] = np.minimum(below[2 * positions, pieces], below[2 * positions + 1, pieces])


class RankedTokens:
    """The tokens of a rank file (base64 of the bytes, then the rank, which is the id as well)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary())
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.merges = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = rank
        pairs = sorted((left << 32 | right, rank) for (left, right), rank in self.merges.items())
        self.pairs, self.pair_ranks = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def leaves(self, left: np.ndarray, right: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
        """rank * width + position of each pair that can merge."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at] * width + positions, NOTHING)

    def merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most `width` bytes, a power of two, as 32-bit integers in bytes."""
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width).T
        position = np.arange(width)[:, None]
        # Beyond its end a piece has id -1, which merges with nothing; one more row closes every column.
        ids = np.full((width + 1, len(pieces)), -1, dtype=np.int64)
        ids[:-1] = np.where(position < np.fromiter(map(len, pieces), np.int64, len(pieces)), self.of_byte[raw], -1)
        following = np.repeat(np.arange(1, width + 2)[:, None], len(pieces), axis=1)
        preceding = np.repeat(np.arange(-1, width)[:, None], len(pieces), axis=1)
        trees = PositionTrees(self.leaves(ids[:-1], ids[1:], position, width))
        live = np.flatnonzero(trees.root != NOTHING)
        while len(live):
            rank, here = np.divmod(trees.root[live], width)
            gone = following[here, live]
            after, before = following[gone, live], preceding[here, live]
            ids[here, live], ids[gone, live] = rank, -1
            following[here, live] = after
            preceding[after, live] = here
            trees.update(gone, live, np.full(len(live), NOTHING))
            trees.update(here, live, self.leaves(rank, ids[after, live], here, width))
            has_before = before >= 0
            before, piece = before[has_before], live[has_before]
            trees.update(before, piece, self.leaves(ids[before, piece], rank[has_before], before, width))
            live = live[trees.root[live] != NOTHING]
        ids = ids[:-1].T
        ends = np.cumsum((ids >= 0).sum(axis=1)) * 4
        found = ids[ids >= 0].astype(np.int32).tobytes()
        return [found[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def merge_one(self, piece: bytes) -> bytes:
        """Ids of one long piece, by the same tree in a plain list: node i is above nodes 2i and 2i + 1."""
        n, width = len(piece), 1 << (len(piece) - 1).bit_length()
        ids = [*self.of_byte[np.frombuffer(piece, np.uint8)].tolist(), None]
        following, preceding = list(range(1, n + 2)), list(range(-1, n))
        nothing = len(self.ranks) * width

        def leaf(position: int) -> int:
            rank = self.merges.get((ids[position], ids[following[position]]))
            return nothing if rank is None else rank * width + position

        tree = [nothing] * width + [leaf(i) for i in range(n)] + [nothing] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(position: int, value: int) -> None:
            node = width + position
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    return
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] != nothing:
            rank, here = divmod(tree[1], width)
            gone = following[here]
            ids[here], ids[gone] = rank, None
            following[here] = following[gone]
            preceding[following[here]] = here
            update(gone, nothing)
            update(here, leaf(here))
            if preceding[here] >= 0:
                update(preceding[here], leaf(preceding[here]))
        return np.array([i for i in ids if i is not None], dtype=np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of `pieces`; a piece that is a token needs no merges."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                self.recent[piece] = np.int32(rank).tobytes()
            elif len(raw) > SHORT:
                self.recent[piece] = self.merge_one(raw)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            for start in range(0, len(group), COLUMNS):
                part = group[start:start + COLUMNS]
                self.recent.update(zip([p for p, _ in part], self.merge_together([raw for _, raw in part], width)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as 32-bit integers in bytes."""
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        split = [PIECE.findall(text) for text in texts]
        unknown = set().union(*split) - self.recent.keys()
        again = unknown & self.older.keys()
        self.recent.update({piece: self.older[piece] for piece in again})
        self.learn(unknown - again)
        return [b"".join(map(self.recent.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every row of ids. The tokens of all rows lie behind each other, so only the rows' ends are new."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("ids without a token")
        rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        ends = np.frombuffer(tokens.buffers()[1], np.int32)[rows] if len(tokens) else np.zeros(len(rows), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.copy()), tokens.buffers()[2]])


@functools.lru_cache(maxsize=1)
def ranked_tokens(path: str) -> RankedTokens:
    """The tokens in file `path`, loaded once per Python worker."""
    return RankedTokens(path)


def encode_bytes(df: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`df` with the token ids of every whole text in `ids_col`, which replaces a column of that name.

    `rank_file` is the path of a rank file, readable on every node. Text that
    spells a special token is ordinary text. A null or empty text has no ids.
    Other columns pass through, repeated rows stay, an empty table stays empty.
    """
    def convert(texts: pa.Array) -> pa.Array:
        encoded = [ids for portion in in_portions(texts) for ids in ranked_tokens(rank_file).encode(portion)]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return with_column(df, ids_col, "array<int>", text_col, convert)


def decode_bytes(df: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """`df` with the bytes of the token ids in `bytes_col`; null ids give no bytes, unknown ids fail."""
    return with_column(df, bytes_col, "binary", ids_col, lambda ids: ranked_tokens(rank_file).decode(ids))


def byte_round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes decoded from them, per document."""
    encoded = encode_bytes(docs.select("doc_id", "text"), rank_file).select("doc_id", "ids")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return (decode_bytes(digests, rank_file)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the multilingual rank file and decoded again."""
    return byte_round_trip(corpus_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
