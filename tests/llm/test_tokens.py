"""Encoding, decoding and counting against the tokenizer libraries themselves."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lavka.llm import byte_bpe, token_counts

PARTS = ["a", "b", " ", "  ", "\n", "\t", " \n ", "1", "'s", "É", "!?", "語", "\x1c", "\x85", "　", "word", "<|endoftext|>", "x" * 50]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return token_counts.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def random_texts(n):
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("leaf", [1, 5, 64])
def test_joined_halves_equal_encoding_at_once(ranks, leaf):
    codec = byte_bpe.TreeCodec(ranks, leaf_chars=leaf)
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in random_texts(1500):
        ids = codec.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_round_trip_of_odd_texts(odd_docs, no_docs, ranks):
    back = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).collect()
    assert sorted(bytes(r["data"]) for r in back) == sorted((r["text"] or "").encode() for r in odd_docs.collect())
    checked = byte_bpe.encode_and_check(odd_docs, ranks, with_ids=True)
    assert all(r["n_tokens"] == len(r["ids"]) for r in checked.collect())
    assert byte_bpe.encode_and_check(no_docs, ranks).count() == 0


def test_counts_equal_the_library(vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counter = token_counts.TokenCounter(vocabulary)
    for text in random_texts(3000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


def test_counting_forgets_and_stays_right(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    counter = token_counts.TokenCounter(vocabulary)
    fresh = token_counts.TokenCounter(vocabulary)
    assert counter.count("some words make no tokens of theirs") == sum(map(fresh.count, ["some", " words", " make", " no", " tokens", " of", " theirs"]))


def test_counts_of_odd_texts(odd_docs, no_docs, vocabulary):
    rows = token_counts.count_tokens(odd_docs, vocabulary, limit=100).collect()
    assert len(rows) == odd_docs.count()
    by_size = {r["n_bytes"]: r for r in rows}
    assert by_size[0]["n_tokens"] == 0 and not by_size[0]["over_limit"]
    assert by_size[15000]["over_limit"]
    assert np.all([r["n_tokens"] <= r["n_bytes"] for r in rows])
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0
