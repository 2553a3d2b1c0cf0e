"""Corpus operators against brute force, round trips and held-out labels, on small rows with odd ones among them."""

import base64
import hashlib
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from meterflow.llm import (bpe, components, hash_forest, lm_scores, ngram_join, personal_data, source_mix,
                           top_k_search, toxicity, warc)
from meterflow.llm.storage import checkpointed
from meterflow.llm.words import word_hashes

DOC = "doc_id long, text string, source string, row string, removed string"


def words(rng, n, prefix="w"):
    return " ".join(f"{prefix}{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(rng.standard_normal((300, 12)).round(1))]
    rows += [(300 + i, rows[7][1], "copy") for i in range(30)]
    odd = [(400, None, ""), (401, [1.0, None], ""), (402, [float("nan")] * 12, ""), (403, [], ""), (404, [1.0] * 5, ""), (None, [1.0] * 12, "")]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")


def test_exact_top_k(spark, vectors):
    rows, df = vectors
    found = top_k_search.top_k_inner_product(df, "vec_id", "embedding", F.col("_id") % 50 == 0, k=5).collect()
    table = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    for query in range(0, 330, 50):
        scores = table @ table[query]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [
            (rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert not top_k_search.top_k_inner_product(df.limit(0), "vec_id", "embedding", F.lit(True)).count()


def test_hash_forest_finds_most_neighbours(vectors):
    rows, df = vectors
    found = hash_forest.approximate_neighbours(df, "vec_id", "embedding", F.col("_id") % 20 == 0, k=20).collect()
    table = np.array([v for _, v, _ in rows])
    hits = total = 0
    for query in range(0, 330, 20):
        scores = table @ table[query]
        best = {i for _, i in sorted((-s, i) for i, s in enumerate(scores) if i != query)[:20]}
        mine = [r for r in found if r.query_id == query]
        assert len(mine) == 20 and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits, total = hits + len(best & {r.vec_id for r in mine}), total + 20
    assert hits >= 0.9 * total


def test_bpe_equals_the_library_and_decodes_back(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.tokenizer_file())
    rng = random.Random(5)
    pieces = ["the", " house", "  ", "\n", "é", "漢字", "😀", "'ll", "123", "<|endoftext|>", "\x1c", " ", "ß", "!?", "\x00"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(300)] + ["", None, "ab" * 5000, "a" * 64]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(df, bpe.tokenizer_file()), bpe.tokenizer_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_components_have_their_smallest_node(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(300 + i, 301 + i) for i in range(40)] + [(500, 600 + i) for i in range(50)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert found == {x: root(x) for x in linked}


def test_ngram_join_equals_all_pairs(spark):
    rng = random.Random(2)
    base = words(rng, 120).split()
    texts = [words(rng, 60) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(120)] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0], "a b", "A  B", "", None, " \t\n"]
    df = spark.createDataFrame([(i, t, "s", "r", "x") for i, t in enumerate(texts)], DOC)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = {r.id: (r.size, r.component) for r in ngram_join.similar_documents(df, n=4, percent=85).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert not ngram_join.similar_documents(df.limit(0)).count()


def test_words_of_a_text_are_hashed_alike_wherever_they_stand():
    rng = random.Random(5)
    texts = ["", None, " \t\n", "a", " A  b\r\n", "é É\x1c", f"{'x' * 70} y {'X' * 70}", f"{'x' * 64}{'y' * 6} {'y' * 6}", *[words(rng, 300) for _ in range(20)]]
    seen = {}
    for text in texts:
        expected, found = (text or "").encode().lower().split(), word_hashes(text).tolist()
        assert len(found) == len(expected) and all(seen.setdefault(w, h) == h for w, h in zip(expected, found))
    assert len(set(seen.values())) == len(seen)


def test_ngram_join_writes_less_than_its_texts(spark, monkeypatch):
    rng, sizes = random.Random(6), {}
    table = ngram_join.Workspace.table

    def measured(self, df, name):
        written = table(self, df, name)
        sizes[name] = sum(f.stat().st_size for f in Path(self.path.removeprefix("file:"), name).glob("*.parquet"))
        return written

    monkeypatch.setattr(ngram_join.Workspace, "table", measured)
    texts = [words(rng, 2000) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    assert {r.id for r in ngram_join.similar_documents(df).collect() if r.component != r.id} == {100}
    assert 0 < sum(sizes.values()) < sum(map(len, texts))


def test_ngram_join_links_members_of_one_prefix_group(spark, monkeypatch):
    # Triples of which only the last two are similar; without frequent n-grams, some share their whole prefix.
    monkeypatch.setattr(ngram_join, "frequent_ngrams", lambda sets: np.empty(0, np.int64))
    rng = random.Random(8)
    texts = []
    for i in range(80):
        first = words(rng, 43, f"t{i}x")
        second = [*first.split()[:-4], "four", "other", "words", f"here{i}"]
        texts += [first, " ".join(second), " ".join([*second[:-1], f"there{i}"])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    expected = {}
    for i in range(0, len(texts), 3):
        a, b, c = sets[i:i + 3]
        assert 100 * len(b & c) >= 85 * len(b | c) and all(100 * len(a & x) < 85 * len(a | x) for x in (b, c))
        expected |= {i: i, i + 1: i + 1, i + 2: i + 1}
    assert {r.id: r.component for r in ngram_join.similar_documents(df, n=4, percent=85).collect()} == expected


def test_toxicity_on_held_out_labels(spark):
    # Made-up insults, for the test only.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        text = words(rng, 40, "q").split() + (rng.sample(["glarnok", "frumpel", "zotwit"], 2) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400)
    assert 0 <= found[None] < 0.5
    assert toxicity.without_toxic(docs, model).count() == 1 + sum(not r[2] for r in rows)


def test_lm_scores_equal_counting(spark):
    texts = ["a b a b c", "a b c d", "b c", "", None, "x", "a b a b c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [(t or "").split() for t in texts]
    for row in lm_scores.score_documents(df).collect():
        rest = [t for i, t in enumerate(tokens) if i != row.id]
        ones, pairs = [x for t in rest for x in t], [p for t in rest for p in zip(t, t[1:])]
        total, own = 0.0, tokens[row.id]
        for i, word in enumerate(own):
            score = max(ones.count(word), 0.5) / len(ones)
            if i:
                pair = pairs.count((own[i - 1], word))
                score = pair / ones.count(own[i - 1]) if pair else 0.4 * score
            total += math.log(score)
        assert row.log_score == pytest.approx(total) and row.n_words == len(own)


def test_personal_data_spans(spark):
    # Addresses, numbers and the key are made up for the test.
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'é😀 a@b.co and 10.0.0.256, 10.0.0.25; token = "{key}"', "a@b.c_d@e.f", "4111 1111-1111 1111", "+1 (555) 010-9999 x", "", None,
             "9" * 20000, "x" * 50000 + "@a.b", "1.2.3.4.5.6.7.8"] + [f'secret: "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: [(s.kind, (texts[r.id])[s.start:s.end]) for s in r.spans] for r in personal_data.personal_data(df).collect()}
    assert found[0] == [("email", "a@b.co"), ("ip", "10.0.0.25"), ("secret", key)]
    assert found[1] == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert found[2] == [("card", texts[2])] and found[3] == [("phone", "+1 (555) 010-9999")]
    assert found[4] == found[5] == [] and found[7] == [("email", texts[7])]
    assert found[8] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, rng.randrange(1, 60)), ["a", "b", "b", "b", "c", None][i % 6], "r", "x") for i in range(1200)] + [(9999, None, "a", "r", "x")]
    df = spark.createDataFrame(rows, DOC)
    mix = source_mix.mix_sources(df).collect()
    assert sum({r.source: r.target for r in mix}.values()) == pytest.approx(sum(r.size for r in mix))
    for source in ("a", "b", "c", None):
        mine = [r for r in mix if r.source == source]
        assert mine[0].target <= 3 * mine[0].source_size
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 3 * max(r.size for r in mine)
        assert max(r.copies for r in mine) <= 3
    assert sorted(map(str, mix)) == sorted(map(str, source_mix.mix_sources(df.repartition(7)).collect()))
    assert source_mix.mixed_documents(df).count() == sum(r.copies for r in mix)
    assert source_mix.mixed_documents(df).columns == df.columns


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://www.b.example/x?y=1", "<p>é</p>"), (2, "http://a.example/", None), (3, None, ""), (4, "http://a.example/", "<p>é</p>"), (5, "bad url\n[", "z" * 100000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = checkpointed(warc.write_archives(df, str(tmp_path / "warc")))
    files = warc.write_index(captures, str(tmp_path / "index"))
    found = {r.page_id: r for r in warc.read_captures(captures, files).collect()}
    keeper = {"<p>é</p>": 4, "": 3, "z" * 100000: 5}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and row.payload_bytes == len(payload)
        kept = keeper[html or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if kept == page_id else ("revisit", kept))
        assert row.payload == (payload if kept == page_id else None)


def test_word_blocks_are_small(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(1))}" for _ in range(2000)) for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    (block,) = lm_scores.packed(df, "doc_id", "text").collect()
    assert len(block.words) < 2 * 50 * 2000
    hashes = np.frombuffer(block.vocabulary, np.uint64)[lm_scores.unsqueezed(block.words, np.uint32)]
    assert (hashes == np.concatenate([word_hashes(t) for t in texts])).all()
    for values in (hashes, hashes[:0]):
        assert (lm_scores.unsqueezed(lm_scores.squeezed(values), np.uint64) == values).all()


def test_counting_ngrams_takes_one_python_worker_a_task(spark):
    df = spark.createDataFrame([(1, "a b c d"), (2, "a b c e"), (3, None)], "id long, text string").coalesce(1)
    counted = ngram_join.repeated_ngrams(df, 2)
    assert sorted(r.n for r in counted.collect()) == [2, 2]
    assert counted._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_similar_texts_are_verified_without_shuffling_their_sets(spark):
    texts = [(1, "a b c d"), (1, None), (1, ""), (2, "A b c d"), (2, " "), (3, "x y z"), (3, ""), (4, "a b c d e")]
    df = spark.createDataFrame(texts, "id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 4)], "a long, b long")
    found = ngram_join.verified(pairs, df, 2, 75)
    assert sorted(map(tuple, found.collect())) == [(1, 2), (1, 4), (2, 4)]
    assert "grams" not in found._jdf.queryExecution().executedPlan().toString()
