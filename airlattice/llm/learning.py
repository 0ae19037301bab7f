"""Shared training utilities for the small models: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exists,
    isnotnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from airlattice.llm.texts import ids_and_texts
from airlattice.workspace import checkpoint_as_table

_SAMPLE_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, key: str, max_rows: int, salt: str = "") -> DataFrame:
    """Sample up to `max_rows` rows with the lowest hashes of the unique `key`, independent of partitioning.

    A prefilter drops most surplus rows first, so the task that selects the final sample receives little data.
    """
    key_hash = pmod(xxhash64(lit(salt), key), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.5 * max_rows + 200) / max(df.count(), 1))
    return (
        df.where(key_hash <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, target_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample and checkpoint up to `max_rows` labelled documents: `doc_id`, full `text` and `targets` as doubles.

    For duplicate IDs, labels are averaged and the lexicographically greatest text is kept. Documents with no
    non-null label are excluded.
    """
    texts = ids_and_texts(docs)
    means = array(*(avg(labels[name].cast("double")) for name in target_cols))
    labels_by_id = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(means.alias("targets"))
        .where(exists("targets", isnotnull))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    examples = texts.join(
        broadcast(bounded_sample(labels_by_id, "doc_id", max_rows)), "doc_id"
    )
    return checkpoint_as_table(
        examples.groupBy("doc_id", "targets").agg(F.max("text").alias("text"))
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, target_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample and checkpoint up to `max_rows` distinct labelled texts: `digest`, full `text` and `targets` as doubles.

    Labels are averaged per ID, then across IDs that share a text. Texts are deduplicated before sampling so that
    duplicates do not count towards the limit. Texts with no non-null label are excluded.
    """
    texts = ids_and_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    labels_by_id = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            array(*(avg(labels[name].cast("double")) for name in target_cols)).alias(
                "targets"
            )
        )
        .where(exists("targets", isnotnull))
    )
    means = array(*(avg(col("targets")[i]) for i in range(len(target_cols))))
    joined = texts.select("doc_id", "digest").distinct().join(labels_by_id, "doc_id")
    deduped = checkpoint_as_table(
        joined.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), means.alias("targets")
        )
    )
    examples = texts.join(
        broadcast(bounded_sample(deduped, "digest", max_rows)), ["doc_id", "digest"]
    )
    return checkpoint_as_table(
        examples.groupBy("digest", "targets").agg(F.max("text").alias("text"))
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric Arrow lists, each of length `width`, to matrix rows. Null elements become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS from the zero vector on a smooth convex `objective` that returns its value and gradient."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and step @ step > 1e-20:
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-7 * abs(loss) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
