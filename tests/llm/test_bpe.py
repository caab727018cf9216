"""Test the BPE automaton against reference merges, and full texts against `tokenizers`."""

import os
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models

from blocktally.llm import bpe, word_cache
from blocktally.llm.bpe_automaton import TokenAutomaton
from blocktally.llm.documents import read_table
from blocktally.llm.tokenizer_files import load_tokenizer
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.WordEncoder(tokenizer)


@pytest.fixture(scope="module")
def byte_level_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def byte_level(byte_level_file):
    tokenizer = load_tokenizer(byte_level_file)
    return tokenizer, bpe.make_text_encoder(tokenizer)


def apply_reference_merges(word, merges):
    tokens = ["ab".index(letter) for letter in word]
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            index = pairs.index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=10),
    st.text("ab"),
)
def test_automaton_matches_reference_merges(candidate_pairs, word):
    vocab, merges = ["a", "b"], []
    for pair in candidate_pairs:
        left, right = (n % len(vocab) for n in pair)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton({0: "a", 1: "b"}, merges)
    assert automaton.encode(word) == apply_reference_merges(word, merges)
    for first, second in product(vocab, repeat=2):
        assert automaton.encode(first + second) == apply_reference_merges(
            first + second, merges
        )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aAeéhnrst'Σİ\u0301\u00a0 .1"), max_size=5))
def test_encoding_arbitrary_text_matches_library(tokenizer, encoder, texts):
    actual = word_cache.WordCache(encoder)(pa.array(texts, pa.string())).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_does_not_affect_encoding(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 60)
    cache = word_cache.WordCache(encoder)
    for text in ["one two", "two three four five six seven", "seven one eight"]:
        assert cache(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


def test_round_trip_matches_library(spark, sample_dir, tokenizer, small_batches):
    sample = collect_rows(
        read_table(spark, sample_dir).select("doc_id", "text", "source").limit(150)
    )
    rows = sample + make_edge_case_rows()
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in texts), ids)
        )
    assert_rows(bpe.round_trip(documents(spark, rows)), expected)


def test_encoding_and_decoding_as_separate_steps(spark):
    encoded = bpe.encode(documents(spark, [(1, "Hello, WORLD"), (None, None)]))
    expected = [(1, "hello</w> ,</w> world</w>"), (None, "")]
    assert_rows(bpe.decode(encoded).select("doc_id", "decoded"), expected)


def test_decoding_skips_unknown_ids(spark, tokenizer):
    rows = [(1, [320, 10**6, -1, None, 49407]), (2, None)]
    encoded = spark.createDataFrame(rows, ["doc_id", "ids"])
    decoded = tokenizer.decode([320, 10**6, 49407], skip_special_tokens=False)
    assert_rows(bpe.decode(encoded).drop("ids"), [(1, decoded), (2, "")])


def test_empty_table(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aAeéhnrst'\u00a0 \n\t.1"), max_size=5))
def test_byte_level_encoding_with_whitespace_matches_library(byte_level, texts):
    tokenizer, encoder = byte_level
    actual = encoder(pa.array(texts, pa.string())).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_byte_level_round_trip_is_lossless(spark, byte_level_file, small_batches):
    rows = make_edge_case_rows()
    tokenizer = load_tokenizer(byte_level_file)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text, _ in rows
    ]
    encoded = bpe.encode(documents(spark, rows), byte_level_file)
    assert_rows(bpe.decode(encoded, byte_level_file), expected)


def test_decoding_invalid_utf8_matches_library(spark, byte_level_file):
    tokenizer = load_tokenizer(byte_level_file)
    ids = tokenizer.encode("漢😀字").ids
    rows = list(enumerate([ids[1:], ids[:-1], ids[::-1], list(range(256)), [10**6]]))
    decoded = bpe.decode(
        spark.createDataFrame(rows, ["doc_id", "ids"]), byte_level_file
    )
    assert_rows(
        decoded, [(n, token_ids, tokenizer.decode(token_ids)) for n, token_ids in rows]
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.WordEncoder(Tokenizer(models.WordLevel({"word": 0}, "word")))
    lstrip_tokenizer = load_tokenizer()
    lstrip_tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="lstrip"):
        bpe.WordEncoder(lstrip_tokenizer)
