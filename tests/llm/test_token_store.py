"""Test the wavelet matrix against NumPy arrays and the token store against tokenizer output."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktally.llm.token_store import EOS_TOKEN_ID, TokenStore
from blocktally.llm.tokenizer_files import load_tokenizer
from blocktally.llm.wavelet import WaveletMatrix
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    collect_ordered_docs,
    make_numbered_rows,
    make_edge_case_rows,
)


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    st.sampled_from([1, 2, 5, 256, 257, 49_408, 200_000]),
    st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_numpy(length, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=length)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 1, vocab_size - 1, 4 * vocab_size, *ids[:3].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == np.sum(ids == token)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_store_round_trip_and_lookups_match_tokenizer(
    spark, tmp_path, small_batches, file
):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], file)
    generator = TextGenerator()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(
        session,
        make_numbered_rows([generator.text(n % 30) for n in range(150)])
        + make_edge_case_rows(),
    )
    store = TokenStore(session, tmp_path / "tokens")
    store.write(docs, tokenizer_path, shard_tokens=3000)
    assert len(list((tmp_path / "tokens").glob("*.zstd.parquet"))) > 12

    tokenizer, expected, token_rows = load_tokenizer(tokenizer_path), [], []
    for doc_id, text in collect_ordered_docs(docs):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.append((doc_id, len(token_rows), np.array(ids, "<u4").tobytes()))
        token_rows += [(token, doc_id, index) for index, token in enumerate(ids)]
    assert_rows(store.documents(), expected)

    stream = [token for token, _, _ in token_rows]
    assert_rows(store.tokens(9000, 21_000), list(enumerate(stream))[9000:21_000])
    query_tokens = [stream[500], EOS_TOKEN_ID]
    assert_rows(
        store.counts([*query_tokens, 10**6]),
        [(token, stream.count(token)) for token in query_tokens],
    )
    occurrences = [
        (*row[1:], offset)
        for offset, row in enumerate(token_rows)
        if row[0] == stream[500]
    ]
    assert_rows(store.occurrences(stream[500]), occurrences)


def test_empty_table(spark, tmp_path):
    store = TokenStore(spark, tmp_path / "tokens")
    store.write(documents(spark, []))
    assert store.documents().collect() == store.counts([EOS_TOKEN_ID]).collect() == []
