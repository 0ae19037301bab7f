"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter, in any script, maps to a random bipolar vector derived from its code point. A trigram vector binds
its letter vectors, each rotated by its position, and a text vector bundles (sums) its trigram vectors. A language
prototype bundles the texts in that language, and a text is assigned to the nearest prototype by cosine similarity.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from airlattice.llm.hashing import mix64
from airlattice.llm.learning import as_lists, unit_rows
from airlattice.llm.ragged import Ragged, run_starts
from airlattice.llm.texts import (
    lower_case,
    map_blocks,
    slice_batches,
    split_oversized_block,
    sanitize_text,
)
from airlattice.workspace import collect_bounded

UNDETERMINED = "und"

_MAX_LANGUAGES = 8192
_BLOCK_LIMITS = {"max_bytes": 1 << 19, "max_rows": 192}
_TRIGRAMS_PER_BATCH = 256
_TRIGRAMS_PER_CHUNK = 1 << 16
_TRIGRAM_SPACE_SHAPE = (sys.maxunicode + 1,) * 3


@dataclass(frozen=True)
class _Trigrams:
    """A block's distinct trigrams as rows of code points, with per-text counts sorted by trigram."""

    letters: np.ndarray
    trigram: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, middles: slice = slice(None)) -> Self:
        """Count the trigrams centred on each letter, treating anything but letters and combining marks as a space.

        Characters outside the `middles` slice of the block are used only as context.
        """
        lowered = lower_case(texts)
        codes = np.frombuffer(
            Ragged.from_arrow(lowered).values.tobytes().decode().encode("utf-32-le"),
            "<i4",
        )
        chars = Ragged.from_lengths(codes, pc.utf8_length(lowered).to_numpy())
        categories = {
            code: unicodedata.category(chr(code))[0]
            for code in np.flatnonzero(np.bincount(codes)).tolist()
        }
        marks, letters = (
            [code for code in categories if categories[code] == category]
            for category in "ML"
        )
        alphabet = np.array([ord(" "), *marks, *letters])
        size = len(alphabet)
        char_ids = np.zeros(
            max([*categories, ord(" ")]) + 1,
            np.int32 if size**3 * len(texts) < 1 << 31 else np.int64,
        )
        char_ids[alphabet] = np.arange(size)

        middle = char_ids.take(codes)
        before = np.roll(middle, 1)
        after = np.roll(middle, -1)
        non_empty = chars.lengths > 0
        before[chars.offsets[:-1][non_empty]] = after[
            chars.offsets[1:][non_empty] - 1
        ] = 0
        keys = ((before * size + middle) * size + after) * len(
            texts
        ) + chars.owners.astype(middle.dtype)
        keys, counts = np.unique(
            keys[middles][middle[middles] > len(marks)], return_counts=True
        )
        trigrams, text_indices = np.divmod(keys, len(texts))
        is_new = run_starts(trigrams)
        alphabet_indices = np.column_stack(
            np.unravel_index(trigrams[is_new], (size, size, size))
        )
        return cls(
            alphabet[alphabet_indices], np.cumsum(is_new) - 1, text_indices, counts
        )

    @classmethod
    def of_stretches(cls, parts: Iterable[Ragged]) -> Iterator[Self]:
        """Count trigrams across all `parts` of one oversized text and yield them in chunks of bounded size."""
        keys, counts, window = [], [], " "
        for segment in chain((part.values.tobytes().decode() for part in parts), " "):
            window = window[-2:] + segment
            trigrams = cls.of(
                Ragged.from_arrow(pa.array([window])), middles=slice(1, -1)
            )
            keys.append(np.ravel_multi_index(trigrams.letters.T, _TRIGRAM_SPACE_SHAPE))
            counts.append(trigrams.counts)
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(counts))
        split_points = range(_TRIGRAMS_PER_CHUNK, len(unique_keys), _TRIGRAMS_PER_CHUNK)
        for chunk_keys, chunk_counts in zip(
            np.split(unique_keys, split_points), np.split(totals, split_points)
        ):
            letters = np.column_stack(
                np.unravel_index(chunk_keys, _TRIGRAM_SPACE_SHAPE)
            )
            yield cls(
                letters,
                np.arange(len(chunk_keys)),
                np.zeros(len(chunk_keys), np.int64),
                chunk_counts,
            )


def bound_bits(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each row of code points into a bit-packed vector. A set bit encodes -1, so XOR acts as multiplication."""
    alphabet, inverse = np.unique(letters, return_inverse=True)
    words = dimensions // 64
    vectors = mix64(
        alphabet.astype(np.uint64)[:, None] * words + np.arange(words, dtype=np.uint64)
    ).view(np.uint8)
    bound = np.zeros((len(letters), dimensions // 8), np.uint8)
    for position, column in enumerate(inverse.T):
        bound ^= np.roll(vectors, position, axis=1)[column]
    return bound


def bundle(texts: Ragged, groups: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each group of texts.

    Each trigram is weighted by the bit length of its count in the full text, so repeated words do not dominate.
    """
    parts = list(split_oversized_block(texts))
    chunks = _Trigrams.of_stretches(parts) if len(parts) > 1 else [_Trigrams.of(texts)]
    return sum(_bundle_trigrams(trigrams, groups, dimensions) for trigrams in chunks)


def _bundle_trigrams(
    trigrams: _Trigrams, groups: np.ndarray, dimensions: int
) -> np.ndarray:
    bits = bound_bits(trigrams.letters, dimensions)
    group_ids = groups[trigrams.text]
    num_groups = groups.max() + 1
    flat_indices = (
        group_ids * _TRIGRAMS_PER_BATCH + trigrams.trigram % _TRIGRAMS_PER_BATCH
    )
    batch_offsets = np.arange(0, len(bits) + _TRIGRAMS_PER_BATCH, _TRIGRAMS_PER_BATCH)
    weights = np.frexp(trigrams.counts)[1]
    negative_sums = np.zeros((num_groups, dimensions), np.float32)
    for offset, (start, stop) in zip(
        batch_offsets, pairwise(np.searchsorted(trigrams.trigram, batch_offsets))
    ):
        sign_bits = np.unpackbits(
            bits[offset : offset + _TRIGRAMS_PER_BATCH], axis=1
        ).astype(np.float32)
        batch_weights = np.bincount(
            flat_indices[start:stop],
            weights[start:stop],
            num_groups * _TRIGRAMS_PER_BATCH,
        )
        negative_sums += (
            batch_weights.reshape(num_groups, -1)[:, : len(sign_bits)].astype(
                np.float32
            )
            @ sign_bits
        )
    return np.bincount(group_ids, weights, num_groups)[
        :, None
    ] - 2 * negative_sums.astype(np.float64)


@dataclass(frozen=True)
class LanguageProfiles:
    """The sorted `languages` and their unit-length prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, label_col: str = "lang", dimensions: int = 2048
    ) -> Self:
        """Fit prototypes on all texts with a language label and at least one letter. Rows are not deduplicated.

        `dimensions` must be a multiple of 64. Higher values reduce noise in the cosine similarities, which helps
        distinguish closely related languages.
        """

        def bundle_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch, texts in slice_batches(
                batches, max_bytes=2 << 20, max_rows=4096
            ):
                labels = batch["language"].dictionary_encode()
                vectors = bundle(texts, labels.indices.to_numpy(), dimensions)
                for label, vector in zip(labels.dictionary.to_pylist(), vectors):
                    totals[label] = totals.get(label, 0) + vector.astype(np.int64)
            if totals:
                yield pa.record_batch(
                    {
                        "language": list(totals),
                        "vector": as_lists(np.array(list(totals.values()))),
                    }
                )

        labelled = docs.select(
            docs[label_col].cast("string").alias("language"),
            sanitize_text().alias("text"),
        ).dropna()
        summed = (
            labelled.mapInArrow(bundle_partition, "language string, vector array<long>")
            .select("language", posexplode("vector").alias("dimension", "value"))
            .groupBy("language", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("language")
            .agg(
                sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                    "vector"
                )
            )
        )
        profiles = sorted(
            row
            for row in collect_bounded(summed, "languages", _MAX_LANGUAGES)
            if any(row.vector)
        )
        prototypes = np.array([row.vector for row in profiles], float).reshape(
            -1, dimensions
        )
        return cls(tuple(row.language for row in profiles), unit_rows(prototypes))

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the nearest `language` and its cosine similarity `score`, floored at 0.

        Ties go to the first language in sort order. Returns `und` and 0 if the text is null or has no letters, or
        if the model has no languages (e.g. it was fitted on empty input). Texts are never truncated and other
        columns are ignored, so duplicate rows get the same result.
        """

        def identify_block(texts: Ragged) -> pa.Array:
            vectors = bundle(texts, np.arange(len(texts)), self.prototypes.shape[1])
            similarities = np.round(unit_rows(vectors) @ self.prototypes.T, 9)
            undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
            nearest = np.column_stack([similarities, undetermined_scores]).argmax(
                axis=1
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(nearest)
            return pa.StructArray.from_arrays(
                [labels, similarities.max(axis=1, initial=0)], ["language", "score"]
            )

        return map_blocks(
            sanitize_text(text),
            identify_block,
            "language string, score double",
            **_BLOCK_LIMITS
        )
