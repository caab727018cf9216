"""Word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Caching text encoder built on `encode_words`, which returns a list of token ids per word.

    Texts are split on ASCII whitespace, so this suits tokenizers that drop whitespace. The cache
    keeps the first `CACHE_BYTES` of entries, which are likely to include the most frequent words.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._known = pa.schema(
            {"word": pa.string(), "ids": TOKEN_IDS_TYPE}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        text_offsets = np.concatenate(([0], np.cumsum(word_lists.value_lengths())))
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
        encoded = pa.table(
            [misses, self._encode_words(misses.to_pylist())], schema=self._known.schema
        )
        if self._known.nbytes + encoded.nbytes <= CACHE_BYTES:
            self._known = pa.concat_tables([self._known, encoded])
        entries = pa.concat_tables([hits, encoded])
        indices = pc.index_in(words, entries["word"].combine_chunks())
        return entries["ids"].combine_chunks().take(indices)
