"""Bin packing of documents into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size, each a representative sample of the length distribution. A
pool has several islands, each evolved in its own task. Between epochs, a shuffle migrates each island's elite to the
next island in the ring; only lengths and bin ids are shuffled. Evolution concentrates a pool's unused capacity in a
few bins. These underfilled bins are then repacked across all pools, so packing pools separately wastes little space.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airlattice.llm.island import Island
from airlattice.llm.ragged import Ragged, concat_ranges
from airlattice.llm.texts import ids_and_texts, slice_batches
from airlattice.llm.vocabulary import ENCODING_BLOCK_LIMITS, shared_encoder
from airlattice.workspace import get_parallelism, checkpoint_as_table

_POPULATION_SCHEMA = "pool long, island long, sizes array<long>, packings array<binary>, bins long, spread long"
_BIN_DTYPE = "<i4"
_REMNANT_BINS = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for each pool of about `pool_size` pieces; `children` counts offspring per island per epoch."""

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0


def token_pieces(
    docs: DataFrame, tokenizer_file: str | Path, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row of `docs`, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, a `piece` index, its `start` and `length` in tokens, and its token `ids` as little-endian
    32-bit integers. A null or empty text yields one piece containing only `eos_id`. Duplicate rows and rows with null
    ids also yield pieces. Extra columns are ignored, and empty input returns no rows.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches, **ENCODING_BLOCK_LIMITS):
            token_ids = encoder.get().encode(texts).ended_with(eos_id)
            piece_counts = -(-token_ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_ids.lengths[doc_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": Ragged.from_lengths(token_ids.values, lengths)
                    .to_binary()
                    .cast(pa.binary()),
                }
            )

    return ids_and_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and an `offset` so each sequence fills contiguously from 0.

    Existing columns with those names are replaced, and all others are preserved. Duplicate rows are packed separately.
    A row whose length is null or outside [1, `capacity`] gets nulls. Ties between equal lengths are broken by row
    order, so the result is deterministic for the same input and partitioning. Empty input returns no rows.

    All columns are checkpointed, but only those used downstream are shuffled in the final join. To keep that shuffle
    small, derive any small values you need from large columns before calling this function.
    """
    input_df = pieces.drop("sequence_id", "offset")
    size = when(col("length").between(1, capacity), col("length").cast("long"))
    item_id = monotonically_increasing_id()
    with_ids = input_df.select(
        item_id.alias("item"), size.alias("size"), struct("*").alias("row")
    )
    items = checkpoint_as_table(with_ids)
    sizes = items.where(isnotnull("size")).select("item", "size")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "item")
    offset = F.sum("size").over(sequence_window) - col("size")
    assignments = _assign_sequences(sizes, sizes.count(), capacity, config).select(
        "item", "sequence_id", offset.alias("offset")
    )
    return items.join(assignments, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one training row per `sequence_id`, with its `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_sequences(
    sizes: DataFrame, num_items: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each of the `num_items` items to a sequence, returning `item`, `size` and `sequence_id`."""

    @arrow_udf("array<int>")
    def decode_bin_ids(packings: pa.Array) -> pa.Array:
        return Ragged.from_arrow(packings, _BIN_DTYPE).to_lists()

    num_pools = max(1, math.ceil(num_items / config.pool_size))
    pools = checkpoint_as_table(
        sizes.groupBy(pmod(xxhash64("item"), lit(num_pools)).alias("pool"))
        .agg(
            sort_array(collect_list(struct("size", "item")), asc=False).alias("members")
        )
        .select(
            "pool",
            col("members.size").alias("sizes"),
            col("members.item").alias("items"),
        )
    )
    assignments = checkpoint_as_table(
        pools.join(_best_packings(pools, num_pools, capacity, config), "pool")
        .select(
            "pool",
            inline(arrays_zip("items", "sizes", decode_bin_ids("packing"))).alias(
                "item", "size", "bin"
            ),
        )
        .select(
            "item",
            "size",
            (col("bin").cast("long") * num_pools + col("pool")).alias("sequence_id"),
        )
    )
    sequence_id = col("sequence_id")
    needs_repack = sequence_id < _REMNANT_BINS * num_pools
    num_repack_items, num_bins = (
        assignments.where(needs_repack)
        .agg(count("*"), count_distinct(sequence_id))
        .first()
    )
    if num_pools == 1 or num_repack_items > num_items // 2:
        return assignments
    repacked = _assign_sequences(
        assignments.where(needs_repack), num_repack_items, capacity, config
    )
    if repacked.select(sequence_id).distinct().count() >= num_bins:
        return assignments
    retained = assignments.where(~needs_repack).withColumn(
        "sequence_id", 2 * sequence_id
    )
    return retained.unionByName(repacked.withColumn("sequence_id", 2 * sequence_id + 1))


def _best_packings(
    pools: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best `packing` for each `pool` across all its islands."""
    # Set the partition count explicitly, or Spark would coalesce these small but compute-heavy partitions.
    num_tasks = max(
        get_parallelism(pools.sparkSession), num_pools * config.islands // 16
    )

    def apply_epoch(populations: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(island_rows: pa.Table) -> pa.Table:
            return _run_epoch(island_rows, capacity, config, epoch)

        by_island = populations.repartition(num_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        return by_island.applyInArrow(evolve_island, _POPULATION_SCHEMA)

    island_ids = sequence(lit(0).cast("long"), lit(config.islands - 1))
    empty_islands = pools.select("pool", explode(island_ids).alias("island"), "sizes")
    populations = reduce(apply_epoch, range(config.epochs), empty_islands)
    best = F.min(struct("bins", "spread", col("packings")[0].alias("packing")))
    return populations.groupBy("pool").agg(best["packing"].alias("packing"))


def _run_epoch(
    island_rows: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve an island's population and migrants; return the survivors, plus the elite keyed to the next island."""
    pool_id = island_rows["pool"][0].as_py()
    island_id = island_rows["island"][0].as_py()
    sizes = island_rows["sizes"].drop_null()[0].values.to_numpy()
    prior_packings = (
        sorted(island_rows["packings"].combine_chunks().flatten().to_pylist())
        if epoch
        else []
    )
    rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
    island = Island(
        sizes,
        capacity,
        (np.frombuffer(packing, _BIN_DTYPE) for packing in prior_packings),
        rng,
    )
    if not prior_packings:
        island.populate(config.population)
    island.evolve(config.children, config.population)

    survivors = [
        island.emptiest_first(packing).astype(_BIN_DTYPE).tobytes()
        for packing in island.packings
    ]
    num_bins, spread = island.cost(island.packings[0])
    return pa.table(
        {
            "pool": [pool_id, pool_id],
            "island": [island_id, (island_id + 1) % config.islands],
            "sizes": [sizes, None],
            "packings": [survivors, survivors[:1]],
            "bins": [num_bins, num_bins],
            "spread": [spread, spread],
        }
    )
