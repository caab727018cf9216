"""Store a tokenized corpus as one wavelet matrix per shard.

Each shard is a single-row, zstd-compressed Parquet file containing the bit planes, their rank
directory, and the document ids and end offsets. Spark writes and commits the files, so any file
system works and failed tasks leave no partial output. Lookups run per shard, without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blocktally.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack,
    broadcast_to_workers,
    slice_batches,
)
from blocktally.llm.documents import DOC_KEY, key_columns, sanitised_text
from blocktally.llm.tokenizer_files import drops_white_space, load_tokenizer
from blocktally.llm.wavelet import WaveletMatrix
from blocktally.llm.word_cache import TOKEN_IDS_TYPE, WordCache

EOS_TOKEN_ID = 2
SHARD_TOKENS = 1 << 21
WORDS_PER_CALL = 256
POSITIONS_PER_BATCH = 1 << 16
# `part` is the partition that wrote the shard; `offset` is its token offset within that partition.
SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, ends array<long>,"
    " planes binary, ranks binary"
)


class Shard(NamedTuple):
    """A loaded shard. `start` is its corpus offset; `bounds` holds its document boundaries."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


class TokenStore:
    """A directory of token shards. Positions are zero-based offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        eos_token_id: int = EOS_TOKEN_ID,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each text, append `eos_token_id`, and write to a new directory in `doc_id` order.

        A shard ends with the document that brings it to `shard_tokens`, so documents are never
        split. Null or empty text is stored as just the EOS token. Duplicate rows are kept, ties on
        id are ordered by a hash of the text, and null ids sort last. Other columns are not read,
        and empty input produces a store with no shards.
        """
        get_encoder = broadcast_to_workers(
            self.spark, _make_text_encoder(load_tokenizer(tokenizer_path))
        )

        def build_shards(batches: Batches) -> Batches:
            encoded_batches = (
                batch.drop_columns("text").append_column(
                    "ids", get_encoder()(batch["text"])
                )
                for batch in slice_batches(batches)
            )
            offset = 0
            for documents in _group_into_shards(encoded_batches, shard_tokens):
                shard = _build_shard_row(documents, offset, eos_token_id)
                offset += shard["n_tokens"][0].as_py()
                yield shard

        (
            docs.select(
                *key_columns(),
                F.col("doc_id").cast("long"),
                sanitised_text().alias("text")
            )
            .orderBy(*DOC_KEY)
            .select(F.spark_partition_id().alias("part"), "doc_id", "text")
            .mapInArrow(build_shards, SHARD_SCHEMA)
            .write.options(
                maxRecordsPerFile=1, **{"parquet.enable.dictionary": "false"}
            )
            .parquet(self.path, compression="zstd")
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, start, ids), with `ids` packed as little-endian uint32, including EOS."""

        def read_documents(shard: Shard) -> Iterator[list]:
            ids = pack(shard.matrix.to_array().astype("<u4"), shard.bounds)
            yield [shard.doc_ids, shard.start + shard.bounds[:-1], ids]

        return self._each_shard(read_documents, "doc_id long, start long, ids binary")

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return (position, token) for positions in [start, stop)."""

        def read_tokens(shard: Shard) -> Iterator[list]:
            end = min(stop - shard.start, shard.matrix.length)
            for batch_start in range(
                max(start - shard.start, 0), end, POSITIONS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + POSITIONS_PER_BATCH, end)
                )
                yield [shard.start + positions, shard.matrix.access(positions)]

        return self._each_shard(
            read_tokens, "position long, token long", range(start, stop)
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return (token, count) for the `tokens` present in the corpus, without decoding shards."""
        unique_ids = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[list]:
            yield list(
                np.array(
                    [unique_ids, [shard.matrix.count(t) for t in unique_ids]], np.int64
                )
            )

        shard_counts = self._each_shard(count_tokens, "token long, count long").filter(
            "count > 0"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return (doc_id, index within the document, position) for each occurrence of `token`."""

        def find_occurrences(shard: Shard) -> Iterator[list]:
            pos = shard.matrix.occurrences(token)
            doc_idx = np.searchsorted(shard.bounds, pos, "right") - 1
            yield [
                shard.doc_ids.take(doc_idx),
                pos - shard.bounds[doc_idx],
                shard.start + pos,
            ]

        return self._each_shard(
            find_occurrences, "doc_id long, index long, position long"
        )

    def _each_shard(
        self,
        func: Callable[[Shard], Iterator[list]],
        schema: str,
        positions: range | None = None,
    ) -> DataFrame:
        """Apply `func` to each shard, optionally pruning shards by a range of `positions`.

        `func` yields lists of columns. One token total per writer task is collected to the driver.
        """
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)
        part_totals = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
        part_starts = dict(
            zip(part_totals, accumulate(part_totals.values(), initial=0))
        )
        if positions is not None:
            shards = shards.filter(
                _shard_pruning_filter(positions, part_starts, part_totals)
            )
        column_names = [column.split()[0] for column in schema.split(",")]

        def map_shards(batches: Batches) -> Batches:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                planes = row["planes"].as_buffer()
                ranks = row["ranks"].as_buffer()
                shard = Shard(
                    part_starts[row["part"].as_py()] + row["offset"].as_py(),
                    row["doc_ids"].values,
                    np.concatenate(([0], row["ends"].values)),
                    WaveletMatrix.from_bytes(row["n_tokens"].as_py(), planes, ranks),
                )
                yield from (
                    pa.record_batch(columns, column_names) for columns in func(shard)
                )

        return shards.mapInArrow(map_shards, schema)


def _shard_pruning_filter(
    positions: range, starts: dict[int, int], totals: dict[int, int]
) -> Column:
    """Build a pushdown predicate that skips irrelevant shards using Parquet statistics."""
    return F.col("part").isin(
        [
            p
            for p, start in starts.items()
            if positions.start - totals[p] < start < positions.stop
        ]
    )


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    if drops_white_space(tokenizer):
        return WordCache(partial(_encode_words, tokenizer))
    return lambda texts: pa.array(
        [
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ],
        TOKEN_IDS_TYPE,
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Tokenize words in batches to reduce call overhead, then split the ids by word offset."""
    encoded_batches = [pa.array([], TOKEN_IDS_TYPE)]
    for batch_start in range(0, len(words), WORDS_PER_CALL):
        batch = words[batch_start : batch_start + WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        encoded_batches.append(
            pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
        )
    return pa.concat_arrays(encoded_batches)


def _group_into_shards(
    encoded_batches: Batches, shard_tokens: int
) -> Iterator[pa.Table]:
    """Buffer documents into tables, flushing each once it reaches `shard_tokens`, including EOS."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in encoded_batches:
        while len(batch):
            doc_ends = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            n_rows = min(
                int(np.searchsorted(doc_ends, remaining_tokens)) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - doc_ends[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_shard_row(
    documents: pa.Table, offset: int, eos_token_id: int
) -> pa.RecordBatch:
    ids = documents["ids"].combine_chunks()
    lengths = ids.value_lengths().to_numpy()
    matrix = WaveletMatrix.build(
        np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_token_id)
    )
    list_offsets = [0, len(documents)]
    return pa.record_batch(
        {
            "part": documents["part"][:1].combine_chunks(),
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, documents["doc_id"].combine_chunks()
            ),
            "ends": pa.ListArray.from_arrays(
                list_offsets, lengths_to_offsets(lengths + 1)[1:]
            ),
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
    )
