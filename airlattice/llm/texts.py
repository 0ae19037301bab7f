"""Pass texts to Python tasks in size-bounded blocks, and distribute long documents across tasks in chunks."""

import re
from collections.abc import Callable, Iterable
from typing import Any, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    unhex,
)

from airlattice.llm.ragged import Ragged, bounded_spans
from airlattice.tasks import RowDict, flat_map_rows

# Sized so that NumPy's temporary arrays for one block roughly fit in the CPU cache.
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 512
STRETCH_BYTES = 1 << 20
ANY_CHARACTER = re.compile(rb"[^\x80-\xbf]")
WHITE_SPACE = re.compile(rb"[ \t-\r]")

# Composite key that distinguishes long documents even when ids are duplicated or null.
DOCUMENT_KEY = ("doc_id", "digest")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[Ragged]:
    """Yield a batch in blocks, then release unused memory to the OS because workers are reused across tasks."""
    rows = Ragged.from_arrow(texts)
    for start, stop in bounded_spans(rows.offsets, max_bytes, max_rows):
        yield rows.span(start, stop)
    pa.system_memory_pool().release_unused()


def split_oversized_block(
    texts: Ragged, split_pattern: re.Pattern[bytes] = ANY_CHARACTER, overlap: int = 0
) -> Iterator[Ragged]:
    """Split a block holding one oversized text to keep NumPy's temporaries small. Yield other blocks unchanged."""
    start, data = 0, texts.values
    while len(texts) == 1 and (
        boundary := split_pattern.search(
            data, start + STRETCH_BYTES, len(data) - overlap
        )
    ):
        yield Ragged.from_lengths(
            data[start : boundary.start() + overlap],
            [boundary.start() + overlap - start],
        )
        start = boundary.start()
    yield Ragged.from_lengths(data[start:], [len(data) - start]) if start else texts


def lower_case(texts: Ragged) -> pa.Array:
    """Return the texts as an Arrow string array with Unicode-aware lowercasing applied."""
    return pc.utf8_lower(texts.to_binary().view(pa.large_string()))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield size-bounded slices of the batches, each paired with its `text` column as a block."""
    for batch in batches:
        start = 0
        for texts in blocks(batch["text"], max_bytes, max_rows):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def map_blocks(
    column: Column,
    func: Callable[[Ragged], pa.Array],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply `func` block by block in an Arrow UDF. `column` must be string or binary and contain no nulls."""

    @arrow_udf(return_type)
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, blocks(batch, max_bytes, max_rows))

    return apply_to_blocks(column)


class WorkerSingleton[T]:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., T], *arguments: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def split_by_size(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split documents into those within `max_bytes`, which need no shuffle, and longer ones with a text `digest`."""
    texts = ids_and_texts(docs)
    is_long = octet_length("text") > max_bytes
    return texts.where(~is_long), texts.where(is_long).withColumn(
        "digest", unhex(sha2("text", 256))
    )


def spread_chunks(long_docs: DataFrame, stride: int, overlap: int = 0) -> DataFrame:
    """Split documents into chunks that start every `stride` characters, and shuffle the chunks across tasks.

    Each chunk's `text` extends `overlap` characters into the next chunk. `start`, `head_end` and `tail_start` are
    the byte offsets where the chunk starts, its leading overlap ends and its trailing overlap starts. Duplicate
    rows are aggregated before the shuffle and counted in `copies`.
    """

    def split_document(row: RowDict) -> Iterator[RowDict]:
        text, byte_start = row["text"], 0
        for char_start in range(0, max(len(text) - overlap, 1), stride):
            chunk = text[char_start : char_start + stride + overlap]
            head_end, tail_start = (
                byte_start + len(chunk[:length].encode())
                for length in (overlap, stride)
            )
            yield {
                "start": byte_start,
                "head_end": head_end,
                "tail_start": tail_start,
                "text": chunk,
            }
            byte_start = tail_start

    added_schema = "start long, head_end long, tail_start long, text string"
    chunks = flat_map_rows(
        long_docs,
        split_document,
        added_schema,
        keep=DOCUMENT_KEY,
        batch_rows=max(1, BLOCK_BYTES // stride),
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and drop that column."""
    return df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")
