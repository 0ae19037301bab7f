"""Read and write token ids as flat binary files that a training job can memory-map.

A folder contains numbered shards, which together store the documents in ascending `doc_id` order:

- `part-NNNNNN.tokens`: token ids as uint16, or uint32 if the vocabulary requires it;
- `part-NNNNNN.offsets`: each document's start offset in that file, plus the final end offset, as uint64;
- `part-NNNNNN.doc_ids`: document ids as int64.

All files are little-endian and have no header. The Parquet table `manifest` is written last and has one row per
shard. Its `base` column is the token count of all preceding shards, which converts shard offsets to global ones.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64, zeroifnull

from airlattice import storage
from airlattice.llm.ragged import Ragged, bounded_spans
from airlattice.llm.texts import ids_and_texts, slice_batches
from airlattice.llm.vocabulary import (
    ENCODING_BLOCK_LIMITS,
    TOKEN_ID_DTYPE,
    max_token_id,
    shared_encoder,
)
from airlattice.tasks import RowDict, iter_rows
from airlattice.workspace import get_parallelism, locate

# Documents with a null id sort first; `unnamed` is their count in each shard.
_SHARD_SCHEMA = (
    "shard long, documents long, unnamed long, tokens long, token_bytes long"
)
_OFFSET, _DOC_ID = "<u8", "<i8"
_READ_TOKENS, _READ_DOCUMENTS = 1 << 20, 8192


def _file_name(shard_id: int, extension: str) -> str:
    return f"part-{shard_id:06d}.{extension}"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_bytes: int = 128 << 20,
) -> None:
    """Encode each row of `docs`, append `end_id`, and write the token ids to a folder that has no manifest yet.

    A null or empty text is written as `end_id` alone. Duplicate rows are preserved. Rows with the same id are
    ordered by text hash, and null ids sort first. Each shard covers about `shard_bytes` of text, and documents are
    never split across shards. Extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    texts = ids_and_texts(docs)
    folder = locate(spark, folder)
    if storage.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    encoder = shared_encoder(spark, tokenizer_file)
    token_bytes = 2 if max(max_token_id(tokenizer_file), end_id) < 1 << 16 else 4

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_blocks = (
            (batch["doc_id"], encoder.get().encode(block).ended_with(end_id))
            for batch, block in slice_batches(batches, **ENCODING_BLOCK_LIMITS)
        )
        if first_block := next(encoded_blocks, None):
            manifest_row = _write_shard(
                folder,
                TaskContext.get().partitionId(),
                chain([first_block], encoded_blocks),
                token_bytes,
            )
            yield pa.RecordBatch.from_pylist([manifest_row])

    text_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 16))).first()[0]
    num_task_waves = max(1, round(text_bytes / shard_bytes / get_parallelism(spark)))
    sort_keys = col("doc_id"), xxhash64("text")
    shards = (
        texts.repartitionByRange(num_task_waves * get_parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    preceding_window = (
        Window.partitionBy("token_bytes")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shards.withColumn(
        "base", zeroifnull(F.sum("tokens").over(preceding_window))
    ).write.parquet(f"{folder}/manifest")


def _write_shard(
    folder: str,
    shard_id: int,
    blocks: Iterable[tuple[pa.Array, Ragged]],
    token_bytes: int,
) -> RowDict:
    num_docs = num_null_ids = num_tokens = 0
    with (
        storage.AtomicFileWriter(folder) as writer,
        writer.create(_file_name(shard_id, "tokens")) as token_file,
        writer.create(_file_name(shard_id, "offsets")) as offset_file,
        writer.create(_file_name(shard_id, "doc_ids")) as doc_id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for doc_ids, token_ids in blocks:
            token_file.write(token_ids.values.astype(f"<u{token_bytes}"))
            offset_file.write((token_ids.offsets[1:] + num_tokens).astype(_OFFSET))
            doc_id_file.write(doc_ids.fill_null(0).to_numpy().astype(_DOC_ID))
            num_docs += len(doc_ids)
            num_null_ids += doc_ids.null_count
            num_tokens += len(token_ids.values)
    return {
        "shard": shard_id,
        "documents": num_docs,
        "unnamed": num_null_ids,
        "tokens": num_tokens,
        "token_bytes": token_bytes,
    }


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, and token `ids` as little-endian 32-bit integers."""
    folder = locate(spark, folder)
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            yield from _read_shard(folder, shard)

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, ids binary"
    )


def _read_shard(folder: str, shard: RowDict) -> Iterator[pa.RecordBatch]:
    def load_array(extension: str, dtype: str) -> np.ndarray:
        return memory_map_file(
            f"{folder}/{_file_name(shard['shard'], extension)}", dtype
        )

    tokens = Ragged(
        load_array("tokens", f"<u{shard['token_bytes']}"),
        load_array("offsets", _OFFSET).view(np.int64),
    )
    doc_ids = load_array("doc_ids", _DOC_ID)
    if (len(tokens.values), len(tokens), len(doc_ids)) != (
        shard["tokens"],
        shard["documents"],
        shard["documents"],
    ):
        raise ValueError(
            f"Shard {shard['shard']} of {folder} does not match its manifest."
        )
    for start, stop in bounded_spans(tokens.offsets, _READ_TOKENS, _READ_DOCUMENTS):
        token_ids = tokens.span(start, stop)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[start:stop], mask=np.arange(start, stop) < shard["unnamed"]
                ),
                "start": tokens.offsets[start:stop] + shard["base"],
                "ids": Ragged(
                    token_ids.values.astype(TOKEN_ID_DTYPE), token_ids.offsets
                )
                .to_binary()
                .cast(pa.binary()),
            }
        )


def memory_map_file(location: str, dtype: str) -> np.ndarray:
    """Memory-map a shard file. Files on remote storage cannot be mapped and are read into memory instead."""
    filesystem, path = storage.resolve(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, dtype, mode="r"))
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
