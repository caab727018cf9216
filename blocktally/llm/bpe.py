"""BPE encoding and decoding with a tokenization automaton. Neither step requires a shuffle.

The tokenizer file must describe a byte-level BPE, with or without an end-of-word suffix. Its
normaliser and pre-tokenizer split the text into words; only `TokenAutomaton` applies the merges.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from blocktally.llm.batches import (
    Batches,
    lengths_to_offsets,
    broadcast_to_workers,
    slice_batches,
)
from blocktally.llm.bpe_automaton import TokenAutomaton
from blocktally.llm.documents import sanitised_text
from blocktally.llm.tokenizer_files import drops_white_space, load_tokenizer
from blocktally.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Added to the code point of a word's last symbol to give it a distinct end-of-word variant.
_WORD_END_OFFSET = 0x1000
_BYTES_PER_LABEL = 8
_PATH_CACHE_SIZE = 1 << 14
# Model and added-token options for which the `tokenizers` library would produce different ids.
_UNSUPPORTED_OPTIONS = """
    dropout continuing_subword_prefix ignore_merges normalized single_word lstrip rstrip
""".split()
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each row as (doc_id, ids), matching `tokenizers` without adding special tokens.

    Null or empty text yields no ids. Rows are encoded independently, so null document ids and
    duplicate rows are preserved. Other columns are not read, and empty input gives an empty result.
    """
    encoder = _make_batch_encoder(docs.sparkSession, load_tokenizer(tokenizer_path))
    return _select_texts(docs).mapInArrow(encoder, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `ids` to text, including special tokens, and return (doc_id, ids, decoded).

    As in `tokenizers`, tokens are joined by single spaces if the file specifies no decoder. A
    byte-level decoder restores the original bytes, with U+FFFD for truncated characters.
    Out-of-vocabulary ids are skipped, and null `ids` are treated as an empty array.
    """
    ids_df = encoded.select(
        F.col("doc_id").cast("long"),
        F.coalesce("ids", F.array()).cast("array<int>").alias("ids"),
    )
    return ids_df.mapInArrow(
        _make_batch_decoder(load_tokenizer(tokenizer_path)), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode each row, returning (doc_id, n_tokens, ids_sha256, decoded_sha256, ids).

    The checksums cover the space-separated decimal ids and the UTF-8 decoded text, respectively.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    encoder = _make_batch_encoder(docs.sparkSession, tokenizer)
    decoder = _make_batch_decoder(tokenizer)
    # With a single mapInArrow, each task needs one Python worker and sends its ids to the JVM once.
    decoded = _select_texts(docs).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes a batch of texts to token ids, for use inside a task."""
    encoder = WordEncoder(tokenizer)
    if drops_white_space(tokenizer):
        return WordCache(encoder)
    return lambda texts: encoder(texts.to_pylist())


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))


def _make_batch_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[Batches], Batches]:
    get_encoder = broadcast_to_workers(spark, make_text_encoder(tokenizer))

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
            )

    return encode_batches


def _make_batch_decoder(tokenizer: Tokenizer) -> Callable[[Batches], Batches]:
    n_ids = max(tokenizer.get_vocab().values()) + 1
    tokens = [tokenizer.id_to_token(token_id) for token_id in range(n_ids)]
    if tokenizer.decoder is None:
        id_to_token, join_tokens = pa.array(tokens), _join_by_spaces
    elif isinstance(tokenizer.decoder, decoders.ByteLevel):
        id_to_token, join_tokens = _tokens_to_bytes(tokens), _join_bytes
    else:
        raise ValueError("Expected a tokenizer with a byte-level decoder or with none")

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids", _BYTES_PER_LABEL):
            ids = batch["ids"].flatten()
            in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, n_ids))
            batch_tokens = id_to_token.take(pc.if_else(in_range, ids, None))
            n_valid_before = lengths_to_offsets(
                batch_tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = n_valid_before[
                lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            ]
            token_lists = pa.ListArray.from_arrays(offsets, batch_tokens.drop_null())
            yield batch.append_column("decoded", join_tokens(token_lists))

    return decode_batches


def _tokens_to_bytes(tokens: list[str | None]) -> pa.Array:
    """Convert byte-level tokens to raw bytes.

    Printable bytes represent themselves; the rest map in order to symbols starting at U+0100.
    """
    symbols = sorted(ByteLevel.alphabet())
    symbol_to_byte = dict(
        zip(symbols, sorted(range(256), key=lambda byte: chr(byte) not in symbols))
    )

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(symbol_to_byte.get, token))
            if symbol_to_byte.keys() >= set(token)
            else token.encode()
        )

    return pa.array([token and to_bytes(token) for token in tokens], pa.binary())


def _join_by_spaces(paths: pa.ListArray) -> pa.Array:
    return pc.binary_join(paths, " ")


def _join_bytes(paths: pa.ListArray) -> pa.Array:
    texts = pc.binary_join(paths, b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class WordEncoder:
    """Encodes words or texts by matching special tokens, then running the automaton on the rest."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("Expected a byte-level BPE")
        if unsupported := [
            name
            for name in _UNSUPPORTED_OPTIONS
            if any(x.get(name) for x in (model, *added_tokens))
        ]:
            raise ValueError(
                f"The tokenizer has settings that are not supported: {unsupported}"
            )
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        alphabet = {}
        for symbol in sorted(ByteLevel.alphabet()):
            alphabet[vocabulary[symbol]] = symbol
            if self._suffix:
                alphabet[vocabulary[symbol + self._suffix]] = _mark_word_end(symbol)
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        self._automaton = TokenAutomaton(alphabet, merges)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._any_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __call__(self, texts: list[str]) -> pa.Array:
        encode_word = lru_cache(_PATH_CACHE_SIZE)(self._automaton.encode)
        return pa.array(
            [self._encode(text, encode_word) for text in texts], TOKEN_IDS_TYPE
        )

    def _encode(self, text: str, encode_word: Callable[[str], list[int]]) -> list[int]:
        ids = []
        for segment in filter(None, self._any_special.split(text)):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(segment):
                ids += encode_word(_mark_word_end(word) if self._suffix else word)
        return ids


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)
