"""Byte-pair encoding and decoding with a published tokenizer file.

A text is split into pieces, and the ranked merges are applied within each
piece. A segment tree over the ranks of adjacent pairs holds the lowest rank
and its leftmost place at the root; a merge updates the pairs beside it in
logarithmic time, so even a piece of a million symbols takes few seconds.
Short pieces are merged many at a time, with one tree per row of an array, and
remembered by the task.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import corpus_table

#: White space, spelled out because libraries differ in a few control characters.
SPACE = r" \t\n\x0b\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches of text remembered by a task, and the characters that it splits at a time.
REMEMBERED, CHARACTERS = 250_000, 1 << 20
#: Longest piece, in bytes, that is merged together with others.
SHORT = 64
#: Pieces merged at once, few enough for their trees to stay in the processor's cache.
AT_ONCE = 2048
#: Rank of a pair that can't be merged, above that of any pair in a tree.
NEVER = np.iinfo(np.int32).max


#: White space and the run of other characters after it. No piece goes beyond such a stretch.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Pieces of a stretch: contractions, words, numbers, other signs, white space.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The ranked merges: looked up by pair, for whole arrays of pairs at a time."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        table = np.array(pairs, dtype=np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.results = keys[order], order, table[:, 2]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it has none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Rows of symbols, padded with -1, after all merges; -1 where a symbol has gone.

        Each row has a segment tree whose leaves are the places of the pairs'
        left symbols. A leaf holds rank * width + place, so the root of a row is
        its next merge: the lowest rank, leftmost among equals.
        """
        rows, width = symbols.shape
        leaves = 1 << max(1, (width - 1).bit_length())
        symbols = np.concatenate([symbols, np.full((rows, 1), -1, dtype=np.int64)], axis=1)
        places = np.arange(leaves)
        tree = np.full((rows, 2 * leaves), NEVER, dtype=np.int32)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, leaves:leaves + width] = np.where(ranks >= 0, ranks * leaves + places[:width], NEVER)
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(rows, level // 2, 2).min(axis=2)
            level //= 2
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        before = np.tile(np.maximum(np.arange(-1, width), -1), (rows, 1))
        row = np.flatnonzero(tree[:, 1] != NEVER)
        while len(row):
            rank, place = np.divmod(tree[row, 1], leaves)
            gone = after[row, place]
            following = after[row, gone]
            symbols[row, place] = self.results[rank]
            symbols[row, gone] = -1
            after[row, place] = following
            before[row, following] = place
            previous = before[row, place]
            has_previous = previous >= 0
            previous = np.where(has_previous, previous, place)
            changed = np.stack([gone, place, previous])
            values = np.full(changed.shape, NEVER, dtype=np.int32)
            for i, at in ((1, place), (2, previous)):
                ranks = self.rank(symbols[row, at], symbols[row, after[row, at]])
                values[i] = np.where(ranks >= 0, ranks * leaves + at, NEVER)
            changed += leaves
            tree[row, changed] = values
            while changed[0, 0] > 1:
                changed >>= 1
                tree[row, changed] = np.minimum(tree[row, 2 * changed], tree[row, 2 * changed + 1])
            row = row[tree[row, 1] != NEVER]
        return symbols[:, :-1]


def merge_long(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """One long row of symbols after all merges, by the same tree without the overhead of arrays.

    `ranks` gives the rank and the resulting symbol of each mergeable pair.
    """
    n = len(symbols)
    never = n * (len(ranks) + 1)
    leaves = 1 << (n - 1).bit_length()
    symbols, tree = list(symbols), [never] * (2 * leaves)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def next_merge(i: int) -> int:
        pair = ranks.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return pair[0] * n + i if pair else never

    def update(place: int, value: int) -> None:
        place += leaves
        tree[place] = value
        while place > 1:
            value = min(value, tree[place ^ 1])
            place >>= 1
            if tree[place] == value:
                return
            tree[place] = value

    tree[leaves:leaves + n] = [next_merge(i) for i in range(n)]
    for i in range(leaves - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    while tree[1] != never:
        i = tree[1] % n
        gone = after[i]
        symbols[i] = ranks[symbols[i], symbols[gone]][1]
        symbols[gone] = -1
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        update(gone, never)
        update(i, next_merge(i))
        if before[i] >= 0:
            update(before[i], next_merge(before[i]))
    return [s for s in symbols if s >= 0]


class Vocabulary:
    """A byte-level vocabulary with its merges, and the ids of stretches of text already seen."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, to_byte = content["model"]["vocab"], byte_symbols()
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.split_added = re.compile("|".join(sorted(map(re.escape, self.added), key=len, reverse=True)) or r"(?!)")
        self.first = np.zeros(256, dtype=np.int64)
        for symbol, byte in to_byte.items():
            self.first[byte] = ids[symbol]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.merges = Merges(merges)
        self.ranks = {(a, b): (rank, ab) for rank, (a, b, ab) in enumerate(merges)}
        special = set(self.added.values())
        as_bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if i not in special}
        as_bytes |= {i: token.encode() for token, i in self.added.items()}
        # The last one stands for all unknown ids.
        self.tokens = pa.array([as_bytes.get(i, b"") for i in range(max(as_bytes) + 2)], pa.binary())
        # Stretches used since the last clearing, and those used before it.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def merged(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece, as 32-bit integers in bytes."""
        out: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) > SHORT:
                ids = merge_long(self.first[np.frombuffer(raw, np.uint8)].tolist(), self.ranks)
                out[piece] = np.array(ids, dtype=np.int32).tobytes()
            else:
                by_width.setdefault(-(-len(raw) // 4) * 4, []).append((piece, raw))
        portions = [(width, group[i:i + AT_ONCE]) for width, group in by_width.items() for i in range(0, len(group), AT_ONCE)]
        for width, group in portions:
            raw = np.frombuffer(b"".join([r.ljust(width, b"\0") for _, r in group]), np.uint8).reshape(-1, width)
            lengths = np.array([len(r) for _, r in group])
            symbols = self.merges.apply(np.where(np.arange(width) < lengths[:, None], self.first[raw], -1))
            left = symbols >= 0
            ids, ends = symbols[left].astype(np.int32).tobytes(), (np.cumsum(left.sum(axis=1)) * 4).tolist()
            out.update(zip([piece for piece, _ in group], [ids[a:b] for a, b in zip([0, *ends], ends)]))
        return out

    def stretches(self, text: str) -> list[str]:
        """The text's stretches; an added token's own text is one by itself."""
        out, start = [], 0
        for token in self.split_added.finditer(text):
            out += STRETCH.findall(text[start:token.start()])
            out.append(token[0])
            start = token.end()
        return out + STRETCH.findall(text[start:]) if start else STRETCH.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as 32-bit integers in bytes."""
        texts = [self.stretches(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        self.known |= {token: np.int32(i).tobytes() for token, i in self.added.items()}
        unknown = set().union(*texts) - self.known.keys()
        again = unknown & self.earlier.keys()
        self.known |= {stretch: self.earlier[stretch] for stretch in again}
        new = {stretch: PIECE.findall(stretch) for stretch in unknown - again}
        merged = self.merged(set().union(*new.values()))
        self.known |= {stretch: b"".join([merged[p] for p in pieces]) for stretch, pieces in new.items()}
        return [b"".join(map(self.known.__getitem__, text)) for text in texts]

    def forget(self) -> None:
        """Give the memory of the stretches back."""
        self.known, self.earlier = {}, {}

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Text of each row of ids; bytes that form no character become U+FFFD, unknown ids nothing."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        known = np.where((flat >= 0) & (flat < len(self.tokens) - 1), flat, len(self.tokens) - 1)
        tokens = self.tokens.take(pa.array(known))
        ends = np.frombuffer(tokens.buffers()[1], np.int32) if len(tokens) else np.zeros(1, np.int32)
        ends = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])].tolist()
        data = tokens.buffers()[2] or b""
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in file `path`, loaded once per Python worker."""
    return Vocabulary(path)


def in_portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in lists of about CHARACTERS characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        size += len(portion[-1])
        if size >= CHARACTERS:
            yield portion
            portion, size = [], 0
    yield portion


def with_column(df: DataFrame, name: str, kind: str, source: str, convert, finish=lambda: None) -> DataFrame:
    """`df` with column `name`, made from each Arrow batch's column `source` in Python; replaces one of that name.

    `finish` is called at the end of each task; the Python worker lives on for others.
    """
    kept = [f for f in df.schema.fields if f.name != name]
    schema = ", ".join([f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept] + [f"`{name}` {kind}"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = convert(batch.column(batch.schema.get_field_index(source)))
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, made], names=[f.name for f in kept] + [name])
        finish()

    return df.mapInArrow(run, schema)


def encode_texts(df: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`df` with the token ids of every whole text in `ids_col`, which replaces a column of that name.

    `tokenizer` is the path of a byte-level BPE file in JSON, readable on every
    node. The ids are those that the file's own library gives without special
    tokens around the text. A null or empty text has no ids. Other columns
    pass through; an empty table stays empty.
    """
    def convert(texts: pa.Array) -> pa.Array:
        encoded = [ids for portion in in_portions(texts) for ids in vocabulary(tokenizer).encode(portion)]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
        values = pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return with_column(df, ids_col, "array<int>", text_col, convert, lambda: vocabulary(tokenizer).forget())


def decode_ids(df: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """`df` with the text of the token ids in `text_col`; null ids give an empty text."""
    def convert(ids: pa.Array) -> pa.Array:
        return pa.array(vocabulary(tokenizer).decode(ids), pa.string())

    return with_column(df, text_col, "string", ids_col, convert)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer).select("doc_id", "ids")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return (decode_ids(digests, tokenizer)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encoded_round_trip(corpus_table(spark, root, "documents"), tokenizer_file())
