"""FracMinHash document sketches (Irber et al., 2022).

A sketch retains every shingle whose hash falls in the lowest fixed fraction of the hash space. Sketch size grows
with text length, and the same shingles are retained in every document. The fraction of one sketch found in
another therefore estimates containment even for texts of very different sizes, and the sketch of a corpus is the
union of its document sketches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    count,
    explode,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
)

from airlattice.llm.hashing import GOLDEN_GAMMA, sliding_uint64, mix64
from airlattice.llm.ragged import Ragged, concat_ranges
from airlattice.llm.texts import map_blocks, split_oversized_block, sanitize_text

# Byte shingles need no word segmentation, so they work for any script.
SHINGLE_BYTES = 16

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_MAX_HASH = (1 << 63) - 1
_BLOCK_BYTES = 1 << 16


def shingle_hashes(texts: Ragged) -> Ragged:
    """Return the 63-bit hash of every shingle, in order. Short or empty texts are padded to one full shingle."""
    pad_lengths = np.maximum(SHINGLE_BYTES - texts.lengths, 0)
    data = np.insert(texts.values, np.repeat(texts.offsets[1:], pad_lengths), _PADDING)
    padded = Ragged.from_lengths(data, texts.lengths + pad_lengths)
    half_hashes = mix64(sliding_uint64(data, beyond=8))
    hashes = (mix64(half_hashes[:-8] * GOLDEN_GAMMA + half_hashes[8:]) >> 1).view(
        np.int64
    )
    counts = padded.lengths - SHINGLE_BYTES + 1
    return Ragged.from_lengths(
        hashes[concat_ranges(padded.offsets[:-1], counts)], counts
    )


@dataclass(frozen=True)
class Sketcher:
    """Samples one in `scale` shingles. Only sketches with the same scale can be compared or merged."""

    scale: int = 32

    def sketch(self, text: Column | str = "text") -> Column:
        """Return the sampled hashes of the full text in ascending order, treating null as empty.

        If a text is so short that no hash is sampled, its minimum hash is kept to distinguish it from other texts.
        Sketch size is proportional to text length, with no cap. Identical texts have identical sketches regardless
        of other columns, and repeated shingles are deduplicated.
        """
        threshold = _MAX_HASH // self.scale

        def sample(hashes: Ragged) -> Ragged:
            cutoffs = np.maximum(
                np.minimum.reduceat(hashes.values, hashes.offsets[:-1]), threshold
            )
            return hashes.where(hashes.values <= np.repeat(cutoffs, hashes.lengths))

        def sketch_block(texts: Ragged) -> pa.Array:
            parts = [
                sample(shingle_hashes(part))
                for part in split_oversized_block(texts, overlap=SHINGLE_BYTES - 1)
            ]
            return sample(Ragged.from_stretches(parts)).distinct().to_lists()

        return map_blocks(
            sanitize_text(text), sketch_block, "array<long>", max_bytes=_BLOCK_BYTES
        )

    def merged(self, docs: DataFrame) -> DataFrame:
        """Return the sketch of a whole corpus, with one row per `hash` because it grows with the corpus."""
        return docs.select(explode(self.sketch()).alias("hash")).distinct()

    def contained_in(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return each distinct `doc_id` in `docs` with the estimated `containment` of its shingles in `corpus`.

        Rows with the same ID, including null, are merged into one document. Extra columns are ignored. Empty
        `docs` returns no rows, and an empty `corpus` gives a containment of zero.
        """
        hashes = docs.select("doc_id", explode(self.sketch()).alias("hash")).distinct()
        joined = hashes.join(
            self.merged(corpus).withColumn("found", lit(True)), "hash", "left"
        )
        return joined.groupBy("doc_id").agg(
            (count("found") / count("*")).alias("containment")
        )


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate from two sketches the fraction of the query's shingles that also occur in the reference."""
    return size(array_intersect(query, reference)) / size(query)


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
