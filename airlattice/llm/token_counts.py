"""Exact token counts, with long documents tokenised in overlapping chunks that are then realigned.

Chunk boundaries fall on arbitrary characters, so a chunk's first and last tokens may be wrong. Adjacent chunks
are merged at a byte offset in their overlap that is a safe split point in both encodings: the first chunk's
tokens are correct up to that offset, and the second's from it onwards. If any overlap has no such offset, the
document is retried with larger overlaps, in the worst case as a single chunk.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    isnotnull,
    isnull,
    lead,
    map_keys,
    octet_length,
    try_element_at,
    when,
)

from airlattice.llm.ragged import Ragged, concat_ranges, lengths_to_offsets
from airlattice.llm.texts import (
    DOCUMENT_KEY,
    WorkerSingleton,
    map_blocks,
    explode_copies,
    slice_batches,
    split_by_size,
    spread_chunks,
)
from airlattice.llm.vocabulary import (
    ENCODING_BLOCK_LIMITS,
    BlockEncoder,
    EncodedBlock,
    shared_encoder,
)
from airlattice.tasks import extend_schema
from airlattice.workspace import checkpoint_as_table

_OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_size: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row of `docs`, including duplicate rows and null ids.

    Counts match the `tokenizers` library without added special tokens; null and empty texts have 0 tokens.
    Texts of up to `chunk_size` bytes are counted without a shuffle; longer ones are split across tasks, never
    truncated. Counts do not depend on `chunk_size` or `overlap`. Extra columns are ignored, and empty input
    returns no rows.
    """
    if overlap < 1:
        raise ValueError("Chunks must overlap by at least one character.")
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def count_block(texts: Ragged) -> pa.Array:
        return pa.array(encoder.get().encode(texts).ids.lengths)

    short_docs, pending_docs = split_by_size(docs, chunk_size)
    n_tokens = map_blocks(col("text"), count_block, "long", **ENCODING_BLOCK_LIMITS)
    results = [
        short_docs.select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            n_tokens.alias("n_tokens"),
        )
    ]
    while True:
        chunks = spread_chunks(pending_docs, max(chunk_size, 2 * overlap), overlap)
        doc_counts = checkpoint_as_table(
            _merge_chunk_counts(_encode_with_offsets(chunks, encoder))
        )
        results.append(
            explode_copies(
                doc_counts.where("aligned").select(
                    "doc_id", "n_bytes", "n_tokens", "copies"
                )
            )
        )
        unaligned_docs = doc_counts.where("NOT aligned")
        if unaligned_docs.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending_docs = checkpoint_as_table(
            pending_docs.join(unaligned_docs, "digest", "left_semi")
        )
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_with_offsets(
    chunks: DataFrame, encoder: WorkerSingleton[BlockEncoder]
) -> DataFrame:
    """Count each chunk's `tokens`, and map split points in its `head` and `tail` overlaps to preceding token counts."""
    passthrough_cols = [*DOCUMENT_KEY, "copies", "start"]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches, **ENCODING_BLOCK_LIMITS):
            encoded = encoder.get().encode(texts)
            start = batch["start"].to_numpy()
            stop = start + texts.lengths
            shift = texts.offsets[:-1] - start
            head = _split_points_between(
                encoded, start, batch["head_end"].to_numpy(), shift
            )
            tail = _split_points_between(
                encoded, batch["tail_start"].to_numpy(), stop, shift
            )
            added_cols = {
                "stop": stop,
                "tokens": encoded.ids.lengths,
                "head": head,
                "tail": tail,
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | added_cols
            )

    added_schema = "stop long, tokens long, head map<long, long>, tail map<long, long>"
    return chunks.mapInArrow(
        encode_batches, extend_schema(chunks, passthrough_cols, added_schema)
    )


def _split_points_between(
    encoded: EncodedBlock, low: np.ndarray, high: np.ndarray, shift: np.ndarray
) -> pa.Array:
    """Map each chunk's split points strictly between `low` and `high` to the number of its tokens before them.

    Offsets are relative to the document; adding `shift` converts them to block offsets.
    """
    first_index = np.searchsorted(encoded.cut_offsets, low + shift, "right")
    counts = np.maximum(
        np.searchsorted(encoded.cut_offsets, high + shift, "left") - first_index, 0
    )
    split_indices = concat_ranges(first_index, counts)
    offsets = encoded.cut_offsets[split_indices] - np.repeat(shift, counts)
    tokens_before = encoded.ids_before_cut[split_indices] - np.repeat(
        encoded.ids.offsets[:-1], counts
    )
    return pa.MapArray.from_arrays(lengths_to_offsets(counts), offsets, tokens_before)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk counts per document. Totals are valid only if all adjacent chunks are `aligned`."""
    next_head = lead("head").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("start"))
    split_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", split_point) - try_element_at(
        "next_head", split_point
    )
    return (
        chunks.withColumn("next_head", next_head)
        .withColumn(
            "share", when(isnull("next_head"), col("tokens")).otherwise(net_tokens)
        )
        .groupBy(*DOCUMENT_KEY, "copies")
        .agg(
            F.max("stop").alias("n_bytes"),
            F.sum("share").alias("n_tokens"),
            every(isnotnull("share")).alias("aligned"),
        )
    )
