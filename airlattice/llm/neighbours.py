"""Approximate nearest neighbour search by inner product over learned partitions.

Each vector is stored in the partition that the router ranks highest for it. A query probes its top-ranked
partitions, and every vector in them is scored exactly.

Input DataFrames need the columns `vec_id` and `embedding`; other columns are ignored. A row is dropped if its id is
null, or if its vector is null, all zeros, or contains a null or non-finite value. Rows are deduplicated by id,
keeping the lexicographically largest vector. Vectors of different lengths are compared as if zero-padded. If either
the index or the query table is empty, the result is empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from airlattice.llm.learning import as_lists, as_matrix, bounded_sample
from airlattice.llm.ragged import Ragged
from airlattice.llm.router import Router
from airlattice.workspace import get_parallelism, checkpoint_as_table

# Each task holds one block of indexed vectors and one of queries, 32 MiB each, and scores them one tile at a time.
_BLOCK_NUMBERS = 1 << 22
_GRAPH_BLOCKS = 4
_TILE_SCORES = 1 << 20
_SAMPLE_PER_PARTITION = 16
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index holding the `rows` with their partition id `part`, the `router` and the partition `sizes`."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    block: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        partitions: int = 64,
        sample_size: int = 16_384,
        degree: int = 10,
        block: int | None = None,
    ) -> Self:
        """Learn partitions from the k-NN graph (k = `degree`) of `sample_size` vectors, then index every row.

        Partitions of any size are searched in blocks of about `block` vectors.
        """
        vectors = checkpoint_as_table(_clean_embeddings(embeddings))
        dim = vectors.agg(F.max(size("vector"))).first()[0] or 1
        vectors = _resize_vectors(vectors, dim)
        block = block or max(1, _BLOCK_NUMBERS // dim)
        sample = checkpoint_as_table(
            _assign_single_partition(bounded_sample(vectors, "vec_id", sample_size))
        )
        nodes = sample.toArrow().sort_by("vec_id")
        graph_block_size = min(block, sample_size // _GRAPH_BLOCKS + 1)
        knn_graph = _exact_knn(
            sample, [len(nodes)], sample, [len(nodes)], degree, dim, graph_block_size
        ).toArrow()
        edges = np.searchsorted(
            nodes["vec_id"],
            np.column_stack([knn_graph["query_id"], knn_graph["vec_id"]]),
        )
        num_partitions = max(1, min(partitions, len(nodes) // _SAMPLE_PER_PARTITION))
        router = Router.fit(as_matrix(nodes["vector"], dim), edges, num_partitions)
        rows = checkpoint_as_table(vectors.withColumn("part", _route(router)[0]))
        return cls(rows, router, _count_by(rows, "part", num_partitions), block)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's `k` nearest neighbours in its top `probes` partitions, excluding its own id.

        More partitions are probed if these hold too few rows. The result has `query_id`, a 1-based `rank`,
        `vec_id` and the inner product as `score`. Ties are broken by ascending `vec_id`.
        """
        router, sizes = self.router, self.sizes

        @arrow_udf("array<long>")
        def select_partitions(vectors: pa.Array) -> pa.Array:
            routes = router.routes(as_matrix(vectors, router.width))
            preceding_rows = np.cumsum(sizes[routes], axis=1) - sizes[routes]
            is_probed = ((np.arange(router.parts) < probes) | (preceding_rows <= k)) & (
                sizes[routes] > 0
            )
            return Ragged.from_lengths(
                routes[is_probed], is_probed.sum(axis=1)
            ).to_lists()

        routed = checkpoint_as_table(
            self._prepared(queries).withColumn("part", select_partitions("vector"))
        )
        routed = routed.withColumn("part", explode("part"))
        return _exact_knn(
            self.rows,
            sizes,
            routed,
            _count_by(routed, "part", router.parts),
            k,
            router.width,
            self.block,
        )

    def recall_curve(
        self, queries: DataFrame, k: int, num_queries: int = 512
    ) -> np.ndarray:
        """Return recall by probe count (0, 1, 2, ...), measured against brute-force search on `num_queries` queries."""
        sample = checkpoint_as_table(
            _assign_single_partition(
                bounded_sample(
                    self._prepared(queries), "vec_id", num_queries, salt="trial"
                )
            )
        )
        ground_truth = _exact_knn(
            _assign_single_partition(self.rows),
            [self.sizes.sum()],
            sample,
            [num_queries],
            k,
            self.router.width,
            self.block,
        )
        routes = sample.select(
            col("vec_id").alias("query_id"), _route(self.router).alias("route")
        )
        neighbours = self.rows.join(
            broadcast(ground_truth.join(routes, "query_id")), "vec_id"
        )
        probes = array_position("route", col("part")).alias("probes")
        hit_counts = _count_by(
            neighbours.select(probes), "probes", self.router.parts + 1
        )
        return (
            np.cumsum(hit_counts) / hit_counts.sum()
            if hit_counts.any()
            else np.ones(len(hit_counts))
        )

    def probes_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.95
    ) -> int:
        """Return the minimum number of probes that reaches `recall` on the measured recall curve."""
        return max(1, int(np.searchsorted(self.recall_curve(queries, k), recall)))

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return _resize_vectors(_clean_embeddings(queries), self.router.width)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _resize_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    padding = array_repeat(lit(0.0), dim - size("vector"))
    return vectors.withColumn("vector", F.slice(concat("vector", padding), 1, dim))


def _assign_single_partition(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("part", lit(0).cast("long"))


def _route(router: Router) -> Column:
    @arrow_udf("array<long>")
    def rank_partitions(vectors: pa.Array) -> pa.Array:
        return as_lists(router.routes(as_matrix(vectors, router.width)))

    return rank_partitions("vector")


def _count_by(df: DataFrame, column: str, num_values: int) -> np.ndarray:
    """Return the row count for each value of `column` in `range(num_values)`."""
    counts = dict(df.groupBy(column).count().collect())
    return np.array([counts.get(value, 0) for value in range(num_values)])


def _exact_knn(
    rows: DataFrame,
    row_counts: Sequence[int],
    queries: DataFrame,
    query_counts: Sequence[int],
    k: int,
    dim: int,
    block: int,
) -> DataFrame:
    """Return each query's exact k-NN within its partitions. Both sides are split into blocks based on their counts."""
    row_blocks, query_blocks = (
        np.maximum(-(-np.array(counts) // block), 1)
        for counts in (row_counts, query_counts)
    )
    cell_keys = ["part", "row_block", "query_block"]
    # Set the partition count explicitly, or Spark would coalesce these small but compute-heavy partitions.
    num_tasks = max(
        get_parallelism(rows.sparkSession),
        int(np.dot(row_counts, np.divide(query_counts, block**2))),
    )

    def replicate_to_cells(
        df: DataFrame,
        own_col: str,
        own_blocks: np.ndarray,
        other_col: str,
        other_blocks: np.ndarray,
    ) -> DataFrame:
        own_count, other_count = (
            lit(blocks.tolist())[col("part")] for blocks in (own_blocks, other_blocks)
        )
        replicated = df.select(
            # Alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
            *(col(name).alias(name) for name in ("vec_id", "vector", "part")),
            pmod(F.hash("vec_id"), own_count).alias(own_col),
            explode(sequence(lit(0), other_count - 1)).alias(other_col),
        )
        return replicated.repartition(num_tasks, *cell_keys)

    def rerank(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _top_k_in_cell(index_table, query_table, k, dim)

    index_groups = replicate_to_cells(
        rows, "row_block", row_blocks, "query_block", query_blocks
    ).groupBy(*cell_keys)
    query_groups = replicate_to_cells(
        queries, "query_block", query_blocks, "row_block", row_blocks
    ).groupBy(*cell_keys)
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        rerank, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _top_k_in_cell(
    index_table: pa.Table, query_table: pa.Table, k: int, dim: int
) -> pa.Table:
    """Select candidates by matrix product, then rescore in a fixed summation order so rounding cannot break ties."""
    ids = index_table["vec_id"].to_numpy()
    vectors = as_matrix(index_table["vector"], dim).T.copy()
    max_norm = np.linalg.norm(vectors, axis=0).max(initial=0)
    kth = -min(k + 1, len(ids))
    results = [pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})]
    for tile in (
        query_table.to_batches(max(1, _TILE_SCORES // len(ids))) if len(ids) else ()
    ):
        query_ids, queries = tile["vec_id"].to_numpy(), as_matrix(tile["vector"], dim)
        approx_scores = queries @ vectors
        cutoffs = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoffs[:, None]) & (query_ids[:, None] != ids)
        )
        scores = sum(
            query_coord[query_idx] * row_coord[row_idx]
            for query_coord, row_coord in zip(queries.T, vectors)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx[top_k]],
                    "vec_id": ids[row_idx[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)
