"""Split large CSV files into record-aligned byte ranges for parallel reads.

Quoted fields can contain line breaks, so a task that starts mid-file cannot tell whether it is inside
quotes; this is why Spark reads a multi-line CSV file in a single task. Here each task scans its split
for both starting states, and a window over the file's splits resolves the actual quote state.
"""

import codecs
import re
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from airlattice import storage
from airlattice.sources.csv_text import RECORD
from airlattice.tasks import RowDict, flat_map_rows

_LINE_END = re.compile(rb"[\r\n]")
_SCAN_RESULT_SCHEMA = (
    "struct<first_record_at: bigint, records: bigint, ends_in_quotes: boolean>"
)


def _find_next_line_start(stream: BinaryIO, offset: int) -> int:
    """Return the first line start at or after `offset`, or an offset at or past EOF if there is none."""
    stream.seek(max(offset - 1, 0))
    while offset and (block := stream.read(4096)):
        if line_end := _LINE_END.search(block):
            return stream.tell() - len(block) + line_end.end()
    return stream.tell()


def _scan_split(piece: RowDict) -> Iterator[RowDict]:
    with storage.open_file(piece["location"]) as stream:
        end = _find_next_line_start(stream, piece["end"])
        start = stream.seek(_find_next_line_start(stream, piece["start"]))
        lines = stream.read(end - start).removeprefix(b"" if start else codecs.BOM_UTF8)

    def scan_from(offset: int) -> RowDict:
        last_match = deque(enumerate(RECORD.finditer(lines, offset), 1), maxlen=1)
        count, last_end = (
            (last_match[0][0], last_match[0][1].end()) if last_match else (0, None)
        )
        return {
            "first_record_at": start + offset,
            "records": count,
            "ends_in_quotes": last_end == len(lines),
        }

    continuation_end = RECORD.match(b'"' + lines).end() - 1
    in_quotes_scan = (
        scan_from(continuation_end)
        if continuation_end < len(lines)
        else {"records": 0, "ends_in_quotes": True}
    )
    yield {"if_outside": scan_from(0), "if_within": in_quotes_scan}


def whole_file_splits(files: DataFrame) -> DataFrame:
    """Return one split per file, covering the entire file."""
    zero = lit(0).cast("long")
    return files.withColumns(
        {"start": zero, "end": col("size"), "first_record_no": zero}
    )


def split_files(files: DataFrame, split_bytes: int, num_partitions: int) -> DataFrame:
    """Return splits of about `split_bytes`, with the file's columns plus `start`, `end` and `first_record_no`."""
    offsets_df = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits_df = offsets_df.withColumn("end", col("start") + split_bytes).repartition(
        num_partitions
    )
    scanned_df = flat_map_rows(
        splits_df,
        _scan_split,
        f"if_outside {_SCAN_RESULT_SCHEMA}, if_within {_SCAN_RESULT_SCHEMA}",
        keep=offsets_df.columns,
    )

    # A split either ends in the same quote state in both scans (a sync point), or preserves or flips its start state.
    # The actual state is therefore the parity of `if_outside.ends_in_quotes` counted from the last sync point.
    file_window = Window.partitionBy("location").orderBy("start")
    end_state_if_outside = col("if_outside.ends_in_quotes")
    is_sync_point = end_state_if_outside == col("if_within.ends_in_quotes")
    sync_window = Window.partitionBy("location", "stretch").orderBy("start")
    resolved_df = (
        scanned_df.withColumn("stretch", count_if(is_sync_point).over(file_window))
        .withColumn(
            "ends_in_quotes", count_if(end_state_if_outside).over(sync_window) % 2 == 1
        )
        .withColumn(
            "begins_in_quotes", lag("ends_in_quotes", default=False).over(file_window)
        )
        .withColumn(
            "reading",
            when(col("begins_in_quotes"), col("if_within")).otherwise(
                col("if_outside")
            ),
        )
        .where((col("reading.records") > 0) | (col("start") == 0))
    )
    return resolved_df.select(
        *files.columns,
        col("reading.first_record_at").alias("start"),
        coalesce(lead("reading.first_record_at").over(file_window), "size").alias(
            "end"
        ),
        (F.sum("reading.records").over(file_window) - col("reading.records")).alias(
            "first_record_no"
        ),
    )
