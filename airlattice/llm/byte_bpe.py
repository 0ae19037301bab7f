"""Byte-level BPE as a tree reduction over the monoid of encodings.

Because `join(encode(a), encode(b)) == encode(a + b)`, a text can be split at any position, and the chunks can be
encoded in any task and joined associatively. The lower levels of the tree run within a single task. The subtrees
of a long document run in separate tasks and are combined after a shuffle.
"""

import base64
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from airlattice.llm.firm_cuts import BYTE_LEVEL_PATTERN, SafeSplitFinder
from airlattice.llm.ragged import Ragged
from airlattice.llm.texts import (
    DOCUMENT_KEY,
    WorkerSingleton,
    map_blocks,
    explode_copies,
    split_by_size,
    spread_chunks,
)
from airlattice.llm.vocabulary import TOKEN_ID_DTYPE

_INITIAL_MERGE_WINDOW = 4
# tiktoken's regex engine overflows its stack on a match of about a million characters.
_MATCHER_CHARS = 500_000


class _TreeCodec:
    """Encodes, joins and decodes within a single task. Each leaf holds at most `leaf` characters or token IDs."""

    def __init__(self, rank_lines: bytes, leaf: int):
        pairs = map(bytes.split, filter(None, rank_lines.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bytes_of = {rank: token for token, rank in self._ranks.items()}
        self._merger = self._library(BYTE_LEVEL_PATTERN)
        self._cuts = SafeSplitFinder()
        self._leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._merge(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Join two encodings by re-encoding a window around their boundary.

        The window doubles until each side reaches a safe split point or an end of the text. Text on one side of a
        safe split point cannot affect tokens on the other, so tokens outside the window are final.
        """
        if not left or not right:
            return left + right
        offsets, start, stop = range(1, _INITIAL_MERGE_WINDOW), None, None
        while start is None or stop is None:
            if start is None:
                start = self._first_firm(
                    left, (len(left) - offset for offset in offsets)
                )
            if stop is None:
                stop = self._first_firm(right, offsets)
            offsets = range(offsets.stop, 2 * offsets.stop)
        window = self._merger.decode_bytes(left[start:] + right[:stop]).decode()
        return left[:start] + self._merge(window) + right[stop:]

    def join_all(self, parts: Sequence[np.ndarray]) -> list[int]:
        if len(parts) == 1:
            return parts[0].tolist()
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle]), self.join_all(parts[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._merger.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _first_firm(self, ids: list[int], positions: Iterable[int]) -> int | None:
        for position in positions:
            if position in (0, len(ids)):
                return position
            before = b"".join(
                map(self._bytes_of.get, ids[max(position - 2, 0) : position])
            )
            if self._cuts.between(before, self._bytes_of[ids[position]]):
                return position
        return None

    def _merge(self, text: str) -> list[int]:
        if len(text) <= _MATCHER_CHARS:
            return self._merger.encode_ordinary(text)
        matches = regex.findall(BYTE_LEVEL_PATTERN, text)
        return [
            token
            for match in matches
            for token in self._match_merger.encode_ordinary(match)
        ]

    @cached_property
    def _match_merger(self) -> tiktoken.Encoding:
        return self._library("(?s).+")

    def _library(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _pack_token_ids(encodings: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        [np.fromiter(ids, TOKEN_ID_DTYPE, len(ids)).tobytes() for ids in encodings],
        pa.binary(),
    )


class BytePairCodec:
    """Encodes and decodes text using a `.tiktoken` rank file, without special tokens.

    Token IDs are stored in binary columns as little-endian unsigned 32-bit integers. Results do not depend on
    `leaf_size` or the subtree size.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str | Path, leaf_size: int = 2048
    ):
        self._tree = WorkerSingleton(
            spark, _TreeCodec, Path(ranks_file).read_bytes(), leaf_size
        )

    def encode(self, docs: DataFrame, subtree_size: int = 1 << 16) -> DataFrame:
        """Return one (`doc_id`, `ids`) row per input row, including duplicates and rows with a null `doc_id`.

        Null or empty text yields no tokens. Texts are never truncated, and only those larger than `subtree_size`
        bytes are shuffled. Extra columns are ignored, and empty input returns no rows.
        """
        codec = self._tree

        def encode_block(texts: Ragged) -> pa.Array:
            return _pack_token_ids(
                codec.get().encode(text.tobytes().decode()) for text in texts
            )

        @arrow_udf("binary")
        def join_subtrees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for parts in batch:
                    yield _pack_token_ids(
                        [
                            codec.get().join_all(
                                list(Ragged.from_arrow(parts.values, TOKEN_ID_DTYPE))
                            )
                        ]
                    )

        ids = map_blocks(col("text"), encode_block, "binary").alias("ids")
        short_docs, long_docs = split_by_size(docs, subtree_size)
        encoded_long_docs = (
            spread_chunks(long_docs, subtree_size)
            .select(*DOCUMENT_KEY, "copies", "start", ids)
            .groupBy(*DOCUMENT_KEY, "copies")
            .agg(sort_array(collect_list(struct("start", "ids"))).alias("subtrees"))
            .select("doc_id", join_subtrees("subtrees.ids").alias("ids"), "copies")
        )
        return short_docs.select("doc_id", ids).unionByName(
            explode_copies(encoded_long_docs)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes, preserving nulls. The result is valid UTF-8 if the IDs encode a complete text."""
        codec = self._tree

        def decode_block(rows: Ragged) -> pa.Array:
            return pa.array(
                [codec.get().decode(row.view(TOKEN_ID_DTYPE)) for row in rows],
                pa.binary(),
            )

        return when(
            ids.isNotNull(), map_blocks(coalesce(ids, lit(b"")), decode_block, "binary")
        )
