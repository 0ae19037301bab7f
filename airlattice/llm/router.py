"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's nearest-neighbour graph is split into balanced partitions with a small edge cut. A classifier is
then trained to predict, from a vector's direction, which partitions contain its neighbours.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from airlattice.llm.learning import minimise, unit_rows

_MAX_IMBALANCE = 0.1
_REFINEMENT_ROUNDS = 30
_WEIGHT_PENALTY = 1e-6


def balanced_parts(
    vectors: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return the partition id of each node. `edges` has one row of two node indices per edge.

    Partitions are initialised by median splits along principal directions. Nodes then move to the partition with
    most of their neighbours, highest gain first, as long as every partition stays within 10% of the mean size.
    """
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    partition_ids = np.zeros(num_nodes, np.int64)
    for partition_id, nodes in enumerate(
        _bisect(unit_rows(vectors), np.arange(num_nodes), num_partitions)
    ):
        partition_ids[nodes] = partition_id
    src, dst = np.vstack([edges, edges[:, ::-1]]).T
    min_size = np.ceil((1 - _MAX_IMBALANCE) * num_nodes / num_partitions)
    max_size = np.floor((1 + _MAX_IMBALANCE) * num_nodes / num_partitions)
    for _ in range(_REFINEMENT_ROUNDS):
        neighbour_counts = _count_by_node_and_partition(
            src, partition_ids[dst], num_nodes, num_partitions
        )
        targets = neighbour_counts.argmax(axis=1)
        sizes = np.bincount(partition_ids, minlength=num_partitions)
        # Only a random half of the nodes may move per round, otherwise neighbours would keep swapping partitions.
        gain = (
            neighbour_counts.max(axis=1)
            - neighbour_counts[np.arange(num_nodes), partition_ids]
        ) * (rng.random(num_nodes) < 0.5)
        candidates = np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]
        candidates = candidates[
            _cumcount(targets[candidates]) < (max_size - sizes)[targets[candidates]]
        ]
        candidates = candidates[
            _cumcount(partition_ids[candidates])
            < (sizes - min_size)[partition_ids[candidates]]
        ]
        partition_ids[candidates] = targets[candidates]
    return partition_ids


def _bisect(
    unit_vectors: np.ndarray, nodes: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    if num_partitions == 1:
        return [nodes]
    centred = unit_vectors[nodes] - unit_vectors[nodes].mean(axis=0)
    axis = centred[0]
    for _ in range(8):
        axis = unit_rows((centred @ axis @ centred)[None])[0]
    sorted_nodes = nodes[np.argsort(centred @ axis, kind="stable")]
    half = num_partitions // 2
    split = len(nodes) * half // num_partitions
    return _bisect(unit_vectors, sorted_nodes[:split], half) + _bisect(
        unit_vectors, sorted_nodes[split:], num_partitions - half
    )


def _count_by_node_and_partition(
    nodes: np.ndarray, partition_ids: np.ndarray, num_nodes: int, num_partitions: int
) -> np.ndarray:
    return np.bincount(
        nodes * num_partitions + partition_ids, minlength=num_nodes * num_partitions
    ).reshape(num_nodes, num_partitions)


def _cumcount(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return counts


@dataclass(frozen=True)
class Router:
    """A softmax classifier with one column of `weights` per partition. The last row is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, edges: np.ndarray, num_partitions: int) -> Self:
        """Partition the graph, then train on soft labels: the partition distribution of each node and its neighbours."""
        partition_ids = balanced_parts(vectors, edges, num_partitions)
        num_nodes = len(vectors)
        targets = _count_by_node_and_partition(
            np.r_[edges[:, 0], :num_nodes],
            np.r_[partition_ids[edges[:, 1]], partition_ids],
            num_nodes,
            num_partitions,
        )
        targets, features = targets / targets.sum(axis=1, keepdims=True), _with_bias(
            vectors
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ params.reshape(-1, num_partitions)
            logits -= logits.max(axis=1, keepdims=True)
            exp_logits = np.exp(logits)
            row_sums = exp_logits.sum(axis=1, keepdims=True)
            cross_entropy = np.log(row_sums).sum() - np.vdot(targets, logits)
            gradient = features.T @ (exp_logits / row_sums - targets)
            penalty = _WEIGHT_PENALTY * num_nodes
            return (
                cross_entropy + penalty * params @ params / 2,
                gradient.ravel() + penalty * params,
            )

        return cls(
            minimise(
                loss_and_gradient, features.shape[1] * num_partitions, steps=30
            ).reshape(-1, num_partitions)
        )

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    @property
    def width(self) -> int:
        return self.weights.shape[0] - 1

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, ranked by descending probability."""
        return np.argsort(-_with_bias(vectors) @ self.weights, axis=1, kind="stable")


def _with_bias(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [unit_rows(vectors), np.full(len(vectors), vectors.shape[1] ** -0.5)]
    )
