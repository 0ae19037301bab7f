"""MinHash signatures of word shingles: LSH band keys to generate candidate pairs, and odd sketches to filter them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one hashed bit for each MinHash sample. Samples shared by two
texts cancel when their sketches are XORed, so the Hamming distance reflects only the samples that differ.
Fewer differing samples mean fewer collisions, so the sketch is most accurate for highly similar texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, floor, greatest, lit, log

from airlattice.llm.hashing import mix64, shingle_sets
from airlattice.llm.learning import as_lists
from airlattice.llm.ragged import Ragged, bounded_spans
from airlattice.llm.texts import BLOCK_BYTES, BLOCK_ROWS, map_blocks

_SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest binary, buckets array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class MinHasher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` percent.

    For a pair exactly at the threshold, banding and sketch filtering each have a false negative rate below `miss`.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 4
    least_samples: int = 256
    sketch_words: int = 16
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    @property
    def samples(self) -> int:
        return max(self.least_samples, self.bands * self.band_rows)

    @property
    def greatest_distance(self) -> int:
        """The Hamming distance cutoff, which a pair at the threshold exceeds with probability below `miss`.

        The number of differing samples is binomially distributed, and each one flips two random bits.
        """
        num_bits = 64 * self.sketch_words
        threshold = self.percent / 100
        distances = np.arange(num_bits + 1)
        pmf = np.zeros(num_bits + 1)
        mismatch_pmf = np.polynomial.polynomial.polypow(
            [threshold, 1 - threshold], self.samples
        )
        probs = (distances == 0).astype(float)
        for mismatch_prob in mismatch_pmf:
            pmf += mismatch_prob * probs
            for _flip in range(2):
                probs = np.roll(probs * (1 - distances / num_bits), 1) + np.roll(
                    probs * distances / num_bits, -1
                )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss))

    def signature(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, a 128-bit `set_digest`, `buckets` (one per band) and the odd `sketch`."""
        return map_blocks(text, self._sign, _SIGNATURE_SCHEMA)

    def shingles(self, text: Column) -> Column:
        """Return the hashes of each text's distinct shingles."""

        def hash_shingles(texts: Ragged) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

        return map_blocks(text, hash_shingles, "array<long>")

    def distance(self, sketch: Column, other: Column) -> Column:
        """Return the Hamming distance between two odd sketches."""
        return sum(
            bit_count(sketch[word].bitwiseXOR(other[word]))
            for word in range(self.sketch_words)
        )

    def similarity(self, sketch: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity from two odd sketches; return 0 if they differ as much as random bits."""
        num_bits = 64 * self.sketch_words
        estimate = 1 + num_bits / (4 * self.samples) * log(
            1 - 2 * self.distance(sketch, other) / num_bits
        )
        return greatest(estimate, lit(0.0))

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match one of `size` shingles, given `overlap` shared shingles."""
        return floor((100 + self.percent) * overlap / self.percent) - size

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return `node` and `other` for the pairs whose `text` and `other_text` match by exact Jaccard similarity."""

        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = Ragged.from_arrow(batch["text"]), Ragged.from_arrow(
                    batch["other_text"]
                )
                for start, stop in bounded_spans(
                    sides[0].offsets + sides[1].offsets, 2 * BLOCK_BYTES, BLOCK_ROWS
                ):
                    left, right = (
                        shingle_sets(side.span(start, stop), self.shingle_words)
                        for side in sides
                    )
                    overlaps = np.array(
                        [
                            len(np.intersect1d(*pair, assume_unique=True))
                            for pair in zip(left, right)
                        ]
                    )
                    is_match = 100 * overlaps >= self.percent * (
                        left.lengths + right.lengths - overlaps
                    )
                    yield batch.select(["node", "other"]).slice(
                        start, stop - start
                    ).filter(is_match)

        return pairs.mapInArrow(verify_pairs, "node long, other long")

    def _sign(self, texts: Ragged) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        digests = np.zeros((len(sets), 2), np.uint64)
        min_hashes = np.zeros((self.samples, len(sets)), np.uint64)
        digests.T[:, non_empty] = [
            np.add.reduceat(values, starts)
            for values in (sets.values, mix64(sets.values))
        ]

        # The shingles are already hashed, so multiplying by an odd number is a good enough permutation.
        sample_ids = np.arange(self.samples, dtype=np.uint64)
        shingles = sets.values.astype(np.uint32)
        permuted = np.empty(len(sets.values), np.uint32)
        min_hashes[:, non_empty] = [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in mix64(sample_ids).astype(np.uint32) | 1
        ]
        samples = mix64(min_hashes.T | sample_ids << 32)

        banded = samples[:, : self.bands * self.band_rows].reshape(
            len(sets), self.bands, self.band_rows
        )
        num_bits = 64 * self.sketch_words
        bit_indices = (samples % num_bits).astype(np.int64) + num_bits * np.arange(
            len(sets)
        )[:, None]
        parities = np.bincount(bit_indices.ravel(), minlength=num_bits * len(sets)) & 1
        sketches = (
            np.packbits(parities.astype(bool))
            .view(np.int64)
            .reshape(len(sets), self.sketch_words)
        )
        buckets = banded.sum(axis=2).astype(np.int64)
        columns = [
            sets.lengths,
            pa.array(map(bytes, digests)),
            as_lists(buckets),
            as_lists(sketches),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_digest", "buckets", "sketch"]
        )
