import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from meterflow.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = byte_bpe.ranked_tokens(rank_file).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_equals_the_library(spark, rank_file, library):
    rng = random.Random(3)
    texts = [None, "", " ", "\r\n\t x", "don't we'll I'D", "<|endoftext|> stays text", "naïve 東京 ١٢٣ 🏳️‍🌈 \x85\x1c.", "a" * 5000,
             "the cat sat on the mat\n" * 300] + ["".join(rng.choices("ab é9.\n世", k=rng.randrange(400))) for _ in range(60)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = sorted(tuple(r) for r in byte_bpe.byte_round_trip(docs, rank_file).collect())

    def expected(i, text):
        ids = library.encode_ordinary(text or "")
        return (i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())

    assert got == sorted(expected(i, t) for i, t, _ in rows)


@pytest.mark.parametrize("length", [1, 2, 127, 128, 129, 3000])
def test_pieces_of_any_length(rank_file, library, length):
    tokens = byte_bpe.RankedTokens(rank_file)
    piece = "".join(random.Random(length).choices("abcdet", k=length))
    ids = np.frombuffer(tokens.encode([piece])[0], np.int32).tolist()
    assert ids == library.encode_ordinary(piece)
    raw = piece.encode()
    if tokens.ranks.get(raw) is None:
        together = tokens.merge_together([raw, b"zz"], 1 << (len(raw) - 1).bit_length() if length > 1 else 2)[0]
        assert together == tokens.merge_one(raw)


def test_forgotten_pieces_are_learnt_again(rank_file, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5)
    tokens = byte_bpe.RankedTokens(rank_file)
    texts = [f"word{i % 7} unheardof{i % 11} and xyzzy{i}" for i in range(40)]
    for text in texts:
        assert np.frombuffer(tokens.encode([text])[0], np.int32).tolist() == library.encode_ordinary(text)


def test_empty_table(spark, rank_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.byte_round_trip(empty, rank_file).collect() == []


def test_null_and_unknown_ids(spark, rank_file):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, 65]), (4, [64])], "i int, ids array<int>").coalesce(1)
    token = byte_bpe.ranked_tokens(rank_file).tokens
    got = [bytes(r["decoded"]) for r in byte_bpe.decode_bytes(rows, rank_file).orderBy("i").collect()]
    assert got == [b"", b"", token[64].as_py() + token[65].as_py(), token[64].as_py()]
    with pytest.raises(Exception, match="out of bounds|without a token"):
        byte_bpe.decode_bytes(spark.createDataFrame([([10 ** 8],)], "ids array<int>"), rank_file).collect()
