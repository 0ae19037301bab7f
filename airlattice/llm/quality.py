"""Text quality scoring by weighted k-NN over labelled documents, using latent semantic analysis (LSA).

A text's terms are its words, its character-class trigrams (shapes), and the distances between repeated words.
A truncated SVD of the labelled examples' TF-IDF matrix defines the latent space (Deerwester
et al., 1990). The example vectors are broadcast, and every document is compared with all of them.
"""

import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airlattice.llm.hashing import between, mix64, word_hashes
from airlattice.llm.learning import labelled_examples, unit_rows
from airlattice.llm.ragged import Ragged, run_starts
from airlattice.llm.texts import (
    WorkerSingleton,
    map_blocks,
    split_oversized_block,
    sanitize_text,
)
from airlattice.workspace import collect_bounded

_WORD_TERMS = 1024
_SHAPE_TERMS = 992
_RECURRENCE_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS
_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-12


def _shape_tables() -> tuple[np.ndarray, int, np.ndarray]:
    """Return the byte-to-class table, the class count and the trigram-to-term table. Each symbol is its own class."""
    byte = np.arange(256, dtype=np.uint8)
    masks = [
        between(byte, "a", "z") | (byte >= 0x80),
        between(byte, "A", "Z"),
        between(byte, "0", "9"),
        byte < 0x20,
    ]
    classes, byte_to_class = np.unique(
        np.select(masks, list(b"aA0\n"), np.arange(256)), return_inverse=True
    )
    trigram_to_term = (
        mix64(np.arange(len(classes) ** 3, dtype=np.uint64)) % _SHAPE_TERMS
    )
    return (
        byte_to_class.astype(np.uint16),
        len(classes),
        trigram_to_term.astype(np.int32),
    )


def _shape_terms(texts: Ragged, tables: tuple[np.ndarray, int, np.ndarray]) -> Ragged:
    """Return the term for the character-class trigram ending at each byte, left-padding each text with newlines."""
    byte_to_class, num_classes, trigram_to_term = tables
    trigrams = shifted = byte_to_class.take(texts.values)
    for weight in (num_classes, num_classes**2):
        shifted = np.roll(shifted, 1)
        shifted[texts.offsets[:-1][texts.lengths > 0]] = byte_to_class[ord("\n")]
        trigrams = trigrams + shifted * np.uint16(weight)
    return Ragged(trigram_to_term.take(trigrams), texts.offsets)


def _recurrence_terms(words: Ragged) -> Ragged:
    """Encode each word's log2 distance from its previous occurrence, and whether it continues a repeated phrase."""
    word_keys = words.values + words.owners.view(np.uint64)
    order = np.argsort(word_keys, kind="stable")
    lags = np.zeros(len(order), np.int64)
    lags[order] = np.where(run_starts(word_keys[order]), 0, order - np.roll(order, 1))
    lag_buckets = np.minimum(np.frexp(lags)[1], _RECURRENCE_TERMS // 2 - 1)
    return Ragged(
        2 * lag_buckets + ((lags > 0) & (lags == np.roll(lags, 1))), words.offsets
    )


def _term_frequencies(
    texts: Ragged, tables: tuple[np.ndarray, int, np.ndarray]
) -> np.ndarray:
    """Return square-root term frequencies per text, normalized within each feature group to weight groups equally."""

    def sqrt_frequencies(chunks: Iterable[Ragged], num_terms: int) -> np.ndarray:
        counts = sum(
            np.array([np.bincount(row, minlength=num_terms) for row in terms])
            for terms in chunks
        )
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    words = word_hashes(texts)
    feature_groups = (
        sqrt_frequencies(
            [Ragged((words.values % _WORD_TERMS).view(np.int64), words.offsets)],
            _WORD_TERMS,
        ),
        sqrt_frequencies(
            (_shape_terms(chunk, tables) for chunk in split_oversized_block(texts)),
            _SHAPE_TERMS,
        ),
        sqrt_frequencies([_recurrence_terms(words)], _RECURRENCE_TERMS),
    )
    return np.hstack(feature_groups) * (words.lengths > 0)[:, None]


def _latent_basis(frequencies: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the LSA projection of term frequencies by randomized SVD of their TF-IDF matrix (Halko et al., 2011)."""
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0)),
        dtype=np.float32,
    )
    tfidf = frequencies * idf
    tfidf /= np.maximum(np.sqrt(np.einsum("ij,ij->i", tfidf, tfidf)), _TIE_TOLERANCE)[
        :, None
    ]
    subspace = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, dimensions + 16), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(tfidf.T @ (tfidf @ subspace))[0]
    singular_vectors = np.linalg.svd(tfidf @ subspace, full_matrices=False)[2][
        :dimensions
    ]
    return (idf[:, None] * (subspace @ singular_vectors.T)).astype(np.float64)


@dataclass(frozen=True)
class ExampleIndex:
    """A k-NN index holding the LSA `basis` and the training examples' unit `vectors` and `labels`."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def vote(self, frequencies: np.ndarray) -> np.ndarray:
        scores = np.full(
            len(frequencies), self.labels.mean() if len(self.labels) else 0.5
        )
        if k := min(self.neighbours, len(self.labels)):
            similarities = unit_rows(frequencies @ self.basis) @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            text_idx, example_idx = np.nonzero(
                similarities >= kth_similarity - _TIE_TOLERANCE
            )
            weights = (
                np.maximum(similarities[text_idx, example_idx], 0) ** self.sharpness
            )
            positive, total = (
                np.bincount(text_idx, votes)
                for votes in (weights * self.labels[example_idx], weights)
            )
            np.divide(positive, total, out=scores, where=total > 0)
        return np.round(scores * frequencies.any(axis=1), 9)


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from 0 to 1. The broadcast vectors hold at most `max_examples` * `dimensions` values."""

    voters: WorkerSingleton[ExampleIndex]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        target: str = "quality",
        max_examples: int = 4096,
        dimensions: int = 48,
        neighbours: int = 15,
        sharpness: float = 16,
    ) -> Self:
        """Train on the 0/1 column `target` of `labels`, using at most `max_examples` documents with non-null labels.

        The nearest `neighbours` examples vote, including any tied at the cutoff. Each vote is weighted by cosine
        similarity raised to `sharpness`, so a rare kind of text can only be outvoted by very similar examples.
        """
        tables = _shape_tables()

        # The rows are sparse, so compressing them greatly reduces the memory needed to collect them into one matrix.
        def compress_frequencies(texts: Ragged) -> pa.Array:
            return pa.array(
                zlib.compress(row) for row in _term_frequencies(texts, tables)
            )

        examples = labelled_examples(docs, labels, [target], max_examples)
        examples = examples.select(
            "doc_id",
            col("targets")[0],
            map_blocks(col("text"), compress_frequencies, "binary"),
        )
        rows = sorted(collect_bounded(examples, "examples", max_examples))
        frequencies = np.empty((len(rows), _NUM_TERMS), np.float32)
        targets = np.empty(len(rows))
        for i, (_doc_id, label, compressed) in enumerate(rows):
            frequencies[i], targets[i] = (
                np.frombuffer(zlib.decompress(compressed), np.float32),
                label,
            )
        basis = _latent_basis(frequencies, dimensions)
        vectors = np.vstack(
            [unit_rows(chunk @ basis) for chunk in np.array_split(frequencies, 16)]
        )
        return cls(
            WorkerSingleton(
                docs.sparkSession,
                ExampleIndex,
                basis,
                vectors,
                targets,
                neighbours,
                sharpness,
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the weighted fraction of each text's nearest neighbours that have label 1.

        A null or blank text scores 0. A text with no similar examples gets the mean training label, or 0.5 if there
        are no examples (e.g. after training on an empty table). Texts are never truncated. The score depends only on
        the text, so duplicate rows get the same score and other columns have no effect.
        """
        index, tables = self.voters, _shape_tables()

        def score_block(texts: Ragged) -> pa.Array:
            return pa.array(index.get().vote(_term_frequencies(texts, tables)))

        return map_blocks(
            sanitize_text(text), score_block, "double", max_rows=_BLOCK_ROWS
        )
