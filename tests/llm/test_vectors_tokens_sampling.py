"""Clustering, token files and importance resampling on small made-up rows, against plain versions of the same definitions."""

import hashlib
import os
import random
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doccorpus.llm import clusters, importance, token_files

LETTERS = ["a", "b", "Z", "é", "漢", "1", "2", "'s", "'", "!", "_", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", "　", "\x1c",
           "​", "﻿", "<|endoftext|>", "\x00", " the", "ing", "👍", "́", " word.", " ça", "ß", "'t", "²", ".\nNext"]


def made_up(seed, longest=14):
    rng = random.Random(seed)
    return "".join(rng.choice(LETTERS) for _ in range(rng.randrange(longest)))


# -- clusters -------------------------------------------------------------------------------------


def plain_clusters(vectors, k, rounds):
    """``vectors`` as (id, components) pairs in any order; ids are unique."""
    vectors = [(i, [floor(64 * x) for x in v]) for i, v in vectors]
    vectors.sort(key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in vectors[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in vectors if near(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: near(v) for i, v in vectors}
    sums = Counter()
    for distance, n in found.values():
        sums[n] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, sums[n], sum(sums.values()), digests[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("n, width", [(0, 3), (1, 3), (3, 7), (90, 3), (90, 100)])
def test_clusters_equal_a_plain_version(spark, n, width):
    rng = random.Random(n)
    rows = [(i, [rng.choice([-1, 0, 1]) + rng.random() / 8 for _ in range(7)]) for i in range(n)]
    rows += [(n + k, list(rows[0][1])) for k in range(5) if rows]  # copies, and ties with them
    odd = [None, [], [1.0] * 6, [1.0] * 8, [None] + [1.0] * 6, [float("nan")] + [1.0] * 6, [float("inf")] * 7]
    table = [(i, v, "x", 1) for i, v in rows] + [(1000 + k, v, None, None) for k, v in enumerate(odd)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, chunk string, cluster_no int").repartition(3)
    found = clusters.cluster_vectors(vectors, clusters=4, dims=7, width=width).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_clusters(rows, 4, 3)


def test_very_large_components_do_not_overflow(spark):
    vectors = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0]), (None, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = clusters.cluster_vectors(vectors, clusters=1, dims=2, rounds=1).collect()
    assert len(found) == 3 and all(0 <= r.distance <= r.inertia for r in found)


# -- token files ----------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_library(tokenizer):
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for seed in range(20_000):
        text = made_up(seed)
        assert np.frombuffer(encode(text), np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_batches_equal_the_library_and_keep_few_words(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED", 50)
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [f"{made_up(k, 3)}{'abcdefghij'[k % 10]}{'klmnopq'[k % 7]}" for k in range(300)]
    texts = [made_up(k) for k in range(3000)] + [None, "", " ".join(words), "\n".join(words)]
    for at in range(0, len(texts), 200):
        part = texts[at : at + 200]
        ids, sizes = encode.batch(pa.array(part, pa.string()), 5)
        found = np.split(ids.to_numpy(), np.cumsum(sizes)[:-1])
        assert [list(f) for f in found] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 5] for t in part]
    assert all(len(kept) <= 50 for kept in (encode.pieces, *encode.after.values()))


def test_token_files_hold_the_stream_and_give_any_part_of_it(spark, tokenizer, scratch):
    texts = {k: made_up(k, 60) for k in range(300)} | {7: None, 8: "", 9: "word " * 30_000}
    rows = [(i, t, 5, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, tokens string").repartition(5)
    token_files.write_tokens(docs, scratch, page_rows=20)
    stream, want = [], {}
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (len(stream), len(ids), crc32(np.array(ids, "<u4").tobytes()))
        stream += ids
    found = token_files.read_tokens(spark, scratch)
    assert {r[0]: tuple(r)[1:] for r in token_files.checksums(found).collect()} == want

    for first, stop in ((0, 1), (200, 900), (want[9][0] + 5, want[9][0] + 6), (len(stream) - 1, len(stream) + 50), (len(stream), None), (None, 0)):
        part = sorted(token_files.read_tokens(spark, scratch, first, stop).collect(), key=lambda r: r.start)
        low, high = first or 0, len(stream) if stop is None else stop
        assert [r.id for r in part] == [i for i, (at, n, _) in sorted(want.items()) if at + n > low and at < high]
        assert all(r.tokens == stream[r.start : r.start + r.n_tokens] for r in part)

    name = next(n for n in sorted(os.listdir(f"{scratch}/tokens")) if n.endswith(".parquet"))
    group = pq.ParquetFile(f"{scratch}/tokens/{name}").metadata.row_group(0)
    columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings and columns["ends"].encodings == ("DELTA_BINARY_PACKED",)
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_no_documents_give_no_tokens(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch)
    assert token_files.checksums(token_files.read_tokens(spark, scratch)).collect() == []


# -- importance resampling ------------------------------------------------------------------------


def plain_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c > "\x7f" or "0" <= c <= "9" or "a" <= c <= "z" else " " for c in low).split(" ")


def plain_features(text):
    words = [w for w in plain_words(text) if w]
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_crcs_from_prefixes_equal_those_of_the_ngrams(monkeypatch, block):
    monkeypatch.setattr(importance, "BLOCK", block)
    for text in [made_up(seed, 40) for seed in range(300)] + ["x" * 5000 + " " + "é" * 70_000 + " b", "", "  ", "a"]:
        found = list(importance.text_features(text.encode(), 3))
        words, features = plain_features(text)
        assert sum(n for n, _ in found) == words
        assert sorted(b for _, buckets in found for b in buckets.tolist()) == sorted(features)


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(2)
    names = "river stone house green quiet light walks under over bridge".split()
    texts = [None, "", "one two"] + [" ".join(rng.choice(names) for _ in range(rng.randrange(10, 60))) for _ in range(200)]
    texts += [texts[5]] * 60  # copies
    target = ["quiet light under the bridge", None, "green river, green stone"]
    docs = [plain_features(t) for t in texts]
    here, there = Counter(b for _, f in docs for b in f), Counter(b for t in target for b in plain_features(t)[1])
    all_here, all_there = sum(here.values()) + 10_000, sum(there.values()) + 10_000
    want, enough = {}, []
    for i, (words, features) in enumerate(docs):
        weight = sum(floor(1000 * log((there[b] + 1) * all_here / ((here[b] + 1) * all_there))) for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(features), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None]
        enough += [i] if words >= 20 else []
    for rank, i in enumerate(sorted(enough, key=lambda i: (-want[i][2], i))[: len(enough) * 5 // 100]):
        want[i][3] = rank + 1
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, id int, weight int").repartition(4)
    found = importance.resample(rows, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == want


def test_resampling_without_documents_or_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).collect() == []
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (1, None)], none.schema)
    found = importance.resample(docs, none, percent=50).orderBy(F.col("rank").asc_nulls_last()).collect()
    assert [r["rank"] for r in found] == [1, None, None]
