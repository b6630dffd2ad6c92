"""Encoders, prefix counts and token files against the tokenizers library."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from khonha.llm.bpe import WORD_TOKENIZER, WordEncoder, encode_documents, tokenizer_path
from khonha.llm.prefix_counts import (
    SPACED_TOKENIZER, TokenCounter, add_prefix_counts, count_tokens, longest_fitting, tokens_within,
)
from khonha.llm.token_shards import (
    WaveletMatrix, count_tokens_in_shards, find_token, read_token_shards, write_token_shards,
)
from khonha.session import scratch_path

PARTS = ["a", "b", "the", "'", "S", "s ", "don't", "'re", "'lly", "<|endoftext|>", "<|", "́",
         "é", "ΑΣ", " ", "  ", "\n", "\x1c", "漢字", "ไทย", "😀👍🏽", "aaaa", "!!!!", "12", "²", "\xa0"]
TEXTS = [None, "", " ", "the cat sat", "The cat's hat.\n\n  And more ", "x" * 5000, "ab " * 20000,
         "one <|endoftext|> two", "same", "same"]


def random_texts(n):
    pick = random.Random(7)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS + random_texts(200))] + [(None, "odd", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")


def test_word_encoder_equals_the_library():
    path = tokenizer_path(WORD_TOKENIZER)
    own, library = WordEncoder(path), Tokenizer.from_file(path)
    for text in random_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents(docs):
    path = tokenizer_path(WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    out = encode_documents(docs, path, decoded_col="decoded")
    assert out.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    rows = out.collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_prefix_counts_equal_encoding_each_prefix():
    path = tokenizer_path(SPACED_TOKENIZER)
    counter, library = TokenCounter(path), Tokenizer.from_file(path)
    for text in random_texts(1000):
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids)
                  for i in range(len(text) + 1)]
        assert counter.prefix_counts(text) == wanted, text
        assert counter.count(text) == wanted[-1]
        for limit in (0, 3, 6):
            assert counter.fitting(text, limit) == max(
                i for i, n in enumerate(wanted) if n <= limit), (text, limit)


def test_counted_documents(docs):
    path = tokenizer_path(SPACED_TOKENIZER)
    library = Tokenizer.from_file(path)
    for row in count_tokens(docs, path, 50).collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.n_tokens == n
        assert (row.fitting_chars == len(row.text or "")) == (n <= 50)
    assert count_tokens(docs.limit(0), path, 50).count() == 0


def test_saved_prefix_counts_answer_any_cut(spark, docs):
    path = tokenizer_path(SPACED_TOKENIZER)
    library, folder = Tokenizer.from_file(path), scratch_path(spark, "prefix-counts")
    add_prefix_counts(docs, path, table_col="token_ids").write.parquet(folder)
    saved = spark.read.parquet(folder)
    assert saved.columns == ["doc_id", "text", "n_tokens", "token_ids"]
    table = F.col("token_ids")
    rows = saved.select("text", tokens_within(table, F.lit(9)).alias("cut"),
                        tokens_within(table, F.lit(10 ** 9)).alias("whole"),
                        *[longest_fitting(table, n).alias(f"fits{n}") for n in (0, 3)]).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        counts = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(40)]
        assert row.cut == counts[9]
        assert row.whole == len(library.encode(text, add_special_tokens=False).ids)
        for limit in (0, 3):
            if len(text) < 40:
                assert row[f"fits{limit}"] == max(
                    i for i, n in enumerate(counts[:len(text) + 1]) if n <= limit)
    assert add_prefix_counts(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("size", [0, 1, 511, 512, 5000])
def test_wavelet_matrix_answers_like_the_plain_sequence(size):
    tokens = np.random.default_rng(size).integers(0, 900, size) ** 2 % 49_408
    matrix = WaveletMatrix.of(tokens)
    assert matrix.tokens().tolist() == tokens.tolist()
    for at in range(0, size, max(size // 20, 1)):
        token = int(tokens[at])
        places = np.flatnonzero(tokens == token)
        assert matrix[at] == token
        assert matrix.count(token) == len(places)
        assert matrix.count(token, at) == (places < at).sum()
        assert [matrix.find(token, i) for i in range(len(places))] == places.tolist()
    assert matrix.count(60_000) == 0 and matrix.find(60_000) is None


def test_token_files_round_trip(spark, docs):
    path = tokenizer_path(WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    folder = scratch_path(spark, "shards")
    write_token_shards(docs.repartition(5), folder, path, end_id=2, tokens_per_shard=300)
    got = sorted(read_token_shards(spark, folder).collect(), key=lambda r: r.start)
    texts = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for row, doc in zip(got, texts, strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    encoded = [(doc.doc_id, [*library.encode(doc.text or "", add_special_tokens=False).ids, 2])
               for doc in texts]
    common = Counter(t for _, ids in encoded for t in ids).most_common(4)[-1][0]
    counts = count_tokens_in_shards(spark, folder, [2, common, 40_000]).collect()
    assert {r.token: r.n for r in counts} == {
        t: sum(ids.count(t) for _, ids in encoded) for t in (2, common, 40_000)}
    places = Counter((r.doc_id, r.place) for r in find_token(spark, folder, common).collect())
    assert places == Counter((i, at) for i, ids in encoded for at, t in enumerate(ids) if t == common)
    empty = scratch_path(spark, "shards")
    write_token_shards(docs.limit(0), empty, path, end_id=2)
    assert read_token_shards(spark, empty).count() == 0
