"""Latent semantic analysis by randomised SVD (Halko, Martinsson and Tropp, 2011) on Spark.

The full matrix is never materialised. Each task multiplies its passages by a thin basis and Spark
sums the products. Only that sum, with one row per matrix column, is orthogonalised on the driver.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.llm.batches import Batches, mark_run_starts, pack, slice_batches, unpack
from blocktally.llm.passages import (
    N_TERMS,
    TERM_BITS,
    PassageMatrix,
    Vocabulary,
    split_alphanumeric_words,
    hashes_to_terms,
)

OVERSAMPLING = 8
POWER_ITERATIONS = 1
# Floor on relative document frequency. Rarer terms get the same IDF, so that none dominates.
RARE_SHARE = 0.01
ROWS_PER_STRIPE = 256
# A text's latent vectors use several times as much memory as the text itself.
VECTOR_WEIGHT = 4
# Eigenvalues below this fraction of the largest are rounding noise.
_NOISE_FLOOR = 1e-6


def inverse_document_frequencies(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Return the IDF over `texts` of each of the `N_TERMS` terms, followed by a 0 for padding."""

    def count_document_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(N_TERMS, np.int64)
        for batch in slice_batches(batches):
            words = split_alphanumeric_words(batch["text"])
            text_idx = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
            pairs = np.sort(text_idx << TERM_BITS | hashes_to_terms(words.hashes))
            counts += np.bincount(
                pairs[mark_run_starts(pairs)] & (N_TERMS - 1), minlength=N_TERMS
            )
        terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": terms, "n": counts[terms]})

    partial_counts = texts.select("text").mapInArrow(
        count_document_frequencies, "term long, n long"
    )
    total_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_TERMS)
    frequencies[total_counts["term"].to_numpy()] = total_counts["n"].to_numpy()
    return compute_idf(frequencies, n_texts)


def compute_idf(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute smoothed IDF weights from document frequencies.

    Smoothing adds 1 / `RARE_SHARE` documents, so that no term looks common in a very small corpus.
    """
    relative_frequencies = np.maximum(
        frequencies / (n_texts + 1 / RARE_SHARE), RARE_SHARE
    )
    return np.append(-np.log(relative_frequencies), 0).astype(np.float32)


def fit_basis(
    texts: DataFrame, queries: PassageMatrix, vocabulary: Vocabulary, rank: int
) -> np.ndarray:
    """Return the top `rank` right singular vectors of the passages of `texts` stacked on `queries`.

    Both matrices are weighted equally regardless of row count, so the space represents the corpus
    but still distinguishes the queries. The random initial basis is drawn from the queries' span.

    Each power iteration scans `texts` once. The vectors are then computed from the last product by
    the Nystrom method (section 5.4 of the paper), which needs no additional pass.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        query_product = queries.transposed_times(queries.times(basis)) / len(
            queries.text
        )
        return query_product + _mean_gram_product(texts, vocabulary, basis)

    random_matrix = np.random.default_rng(0).standard_normal(
        (len(queries.text), rank + OVERSAMPLING)
    )
    product = queries.transposed_times(random_matrix)
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    factor = (
        product
        @ eigenvectors
        / np.sqrt(np.maximum(eigenvalues, _NOISE_FLOOR * eigenvalues[-1]))
    )
    return np.linalg.svd(factor, full_matrices=False).U[:, :rank].astype(np.float32)


def _mean_gram_product(
    texts: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis / n`, where A is the matrix of the n passages in `texts`.

    The partial sums from each task are aggregated by row stripe.
    """
    stripe_offsets = np.append(np.arange(0, len(basis), ROWS_PER_STRIPE), len(basis))
    schema = "first_row long, n_passages long, sums binary"

    def compute_partial_sums(batches: Batches) -> Batches:
        total, n_passages = np.zeros(basis.shape), 0
        for batch in slice_batches(batches, weight=VECTOR_WEIGHT):
            matrix = PassageMatrix(split_alphanumeric_words(batch["text"]), vocabulary)
            total += matrix.transposed_times(matrix.times(basis))
            n_passages += len(matrix.text)
        sums = pack(total.ravel(), stripe_offsets * basis.shape[1])
        yield pa.record_batch(
            {
                "first_row": stripe_offsets[:-1],
                "n_passages": [n_passages] * len(sums),
                "sums": sums,
            }
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        # Every task emits each stripe once, so keep only a running sum per stripe in memory.
        sums, counts = {}, Counter()
        for batch in slice_batches(batches, "sums"):
            for first_row, n_passages, values in zip(*batch.to_pydict().values()):
                sums[first_row] = sums.get(first_row, 0) + np.frombuffer(values)
                counts[first_row] += n_passages
        for first_row, total in sums.items():
            yield pa.record_batch(
                {
                    "first_row": [first_row],
                    "n_passages": [counts[first_row]],
                    "sums": [total.tobytes()],
                }
            )

    partial_sums = texts.select("text").mapInArrow(compute_partial_sums, schema)
    merged_sums = partial_sums.repartition("first_row").mapInArrow(
        merge_partial_sums, schema
    )
    stripes = merged_sums.toArrow().sort_by("first_row")
    if not len(stripes):
        return np.zeros(basis.shape)
    total = unpack(stripes["sums"], np.float64)[0].reshape(basis.shape)
    return total / max(stripes["n_passages"][0].as_py(), 1)
