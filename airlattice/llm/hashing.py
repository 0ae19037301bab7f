"""Vectorized 64-bit hashing of words and word shingles for a block of texts."""

import numpy as np

from airlattice.llm.ragged import Ragged, concat_ranges, lengths_to_offsets
from airlattice.llm.texts import WHITE_SPACE, split_oversized_block

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset and `beyond` extra offsets, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def word_spans(texts: Ragged, in_word: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and lengths of the byte runs marked by `in_word`."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends - starts + 1


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte span. Spans must be non-empty."""
    counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, counts) << 3
    chunks = sliding_uint64(data)[np.repeat(starts, counts) + chunk_offsets]
    remaining = np.repeat(lengths, counts) - chunk_offsets
    chunks &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(counts)[:-1],
    )


def word_hashes(texts: Ragged) -> Ragged:
    """Split each text on ASCII whitespace and hash its words, lowercasing only A to Z."""

    def hash_words(part: Ragged) -> Ragged:
        starts, lengths = word_spans(part, is_non_whitespace(part.values))
        return Ragged(
            span_hashes(lower_ascii(part.values), starts.values, lengths),
            starts.offsets,
        )

    return Ragged.from_stretches(
        [hash_words(part) for part in split_oversized_block(texts, WHITE_SPACE)]
    )


def shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's word shingles.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = word_hashes(texts)
    padding = shingle_size - 1
    starts = words.offsets[:-1] + padding * np.arange(len(words))
    num_positions = len(words.values) + padding * len(words)
    padded = np.zeros(num_positions + padding, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    rolling_hashes = np.zeros(num_positions, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + num_positions]
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    return Ragged.from_lengths(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    ).distinct()
