"""Toxicity classification with a chain of linear classifiers, one per category (Read et al., 2011).

Each classifier is a logistic regression on the rates of words and word prefixes in the full text, plus the
probabilities predicted by all earlier classifiers. Training uses out-of-fold predictions for those inputs, so each
classifier weights its predecessors by how well they perform on unseen text.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_list,
    element_at,
    lit,
    lower,
    pmod,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from airlattice.llm.hashing import (
    LOW_BYTE_MASKS,
    between,
    sliding_uint64,
    mix64,
    span_hashes,
    word_spans,
)
from airlattice.llm.learning import as_lists, as_matrix, labelled_texts, minimise
from airlattice.llm.ragged import Ragged
from airlattice.llm.texts import (
    WHITE_SPACE,
    lower_case,
    map_blocks,
    slice_batches,
    split_oversized_block,
    sanitize_text,
)

# Keywords that assign toxic examples to categories when the labels have none. They never flag a text by themselves.
SEED_WORDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
}
MAX_EXAMPLES = 16_384

_PREFIX_LENGTHS = range(4, 9)
_FOLDS = 4
# Rates are per this many words. It is also added to each word count, so a single word cannot dominate a short text.
_PRIOR_WORDS = 100
# Feature selection: a term must be at least e times as common in the category, with p < 0.001 by log-likelihood ratio.
_LEAST_LOG_RATIO, _LEAST_EVIDENCE = 1.0, 5.4
_TERM_PENALTY, _SHARED_PENALTY = 1.0, 0.1


def _extract_terms(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix, and the word count of each text."""
    texts = Ragged.from_arrow(lower_case(texts))
    data = texts.values
    starts, lengths = word_spans(
        texts, between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    )
    word_rows = starts.owners
    leading_bytes = sliding_uint64(data)[starts.values]
    term_rows = [word_rows]
    hashes = [span_hashes(data, starts.values, lengths)]
    for prefix_length in _PREFIX_LENGTHS:
        long_enough = np.flatnonzero(lengths >= prefix_length)
        term_rows.append(word_rows[long_enough])
        hashes.append(mix64(leading_bytes[long_enough] & LOW_BYTE_MASKS[prefix_length]))
    return (
        np.concatenate(term_rows),
        np.concatenate(hashes).view(np.int64),
        starts.lengths,
    )


@dataclass(frozen=True)
class _TermRateMatrix:
    """Sparse (COO) matrix of term rates, with one row for each of `size` texts and one column per candidate term."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: Ragged, vocabulary: np.ndarray) -> Self:
        occurrences = []
        word_counts = 0
        width = len(vocabulary) + 1
        for term_rows, hashes, chunk_word_counts in map(
            _extract_terms, split_oversized_block(texts, WHITE_SPACE)
        ):
            columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
            matched = np.flatnonzero(columns >= 0)
            occurrences.append(term_rows[matched] * width + columns[matched])
            word_counts += chunk_word_counts
        flat_indices, counts = np.unique(
            np.concatenate(occurrences), return_counts=True
        )
        rows, columns = np.divmod(flat_indices, width)
        return cls(
            rows,
            columns,
            counts * _PRIOR_WORDS / (word_counts[rows] + _PRIOR_WORDS),
            len(texts),
        )

    def of_terms(self, mask: np.ndarray) -> Self:
        """Return the submatrix of the columns selected by the boolean `mask`."""
        indices = np.flatnonzero(mask[self.columns])
        return _TermRateMatrix(
            self.rows[indices],
            (np.cumsum(mask) - 1)[self.columns[indices]],
            self.values[indices],
            self.size,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for a single category."""

    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def margins(self, rates: _TermRateMatrix, earlier: np.ndarray) -> np.ndarray:
        return (
            rates.times(self.term_weights)
            + (earlier * self.earlier_weights).sum(axis=1)
            + self.bias
        )

    def probabilities(self, rates: _TermRateMatrix, earlier: np.ndarray) -> np.ndarray:
        return _logistic(self.margins(rates, earlier))


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain. Each category has weights for the terms found to predict it in the training data."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[CategoryClassifier, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Fit a chain to the 0/1 columns `categories` of `labels`, in that order, using at most `max_examples` texts.

        Duplicate texts are merged into one example and their labels averaged. A null label excludes the example from
        that category only. A category with no positive examples predicts probability 0 for every text.
        """
        return cls._train(
            labelled_texts(docs, labels, categories, max_examples), categories
        )

    @classmethod
    def fit_from_flag(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        flag: str = "toxic",
        seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Fit a chain like `fit`, but from a single binary toxicity label.

        A toxic example is assigned to every category with a matching seed word, or to `other_abuse` if none match.
        The last classifier in the chain predicts the flag itself.
        """
        examples = labelled_texts(docs, labels, [flag], max_examples)
        toxic = col("targets")[0]
        words = split(lower(when(toxic > 0, col("text")).otherwise("")), r"\P{L}+")
        seed_matches = [
            arrays_overlap("words", lit(list(seeds))).cast("int")
            for seeds in seed_words.values()
        ]
        no_seed_match = (sum(seed_matches, lit(0)) == 0).cast("int")
        targets = array(
            *(toxic * indicator for indicator in (*seed_matches, no_seed_match)), toxic
        )
        relabelled = examples.withColumn("words", words).select(
            "digest", "text", targets.alias("targets")
        )
        return cls._train(relabelled, [*seed_words, "other_abuse", flag])

    @classmethod
    def _train(cls, examples: DataFrame, categories: Sequence[str]) -> Self:
        examples = examples.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
        terms = _candidate_terms(examples, len(categories))
        rates, targets, folds = _training_matrix(examples, terms, len(categories))
        classifiers = []
        earlier = np.empty((rates.size, 0))
        for target in targets.T:
            labelled = ~np.isnan(target)
            out_of_fold_probs = np.zeros(rates.size)
            classifiers.append(_fit_link(rates, len(terms), earlier, target, labelled))
            for fold in range(_FOLDS if len(classifiers) < len(categories) else 0):
                fold_classifier = _fit_link(
                    rates, len(terms), earlier, target, labelled & (folds != fold)
                )
                out_of_fold_probs[folds == fold] = fold_classifier.probabilities(
                    rates, earlier
                )[folds == fold]
            earlier = np.column_stack([earlier, out_of_fold_probs])
        return cls(tuple(categories), terms, tuple(classifiers))

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return an array column of per-category probabilities, all 0 for a null or empty text."""

        def run_chain(texts: Ragged) -> pa.Array:
            rates = _TermRateMatrix.of(texts, self.terms)
            earlier = np.empty((len(texts), 0))
            for classifier in self.links:
                earlier = np.column_stack(
                    [earlier, classifier.probabilities(rates, earlier)]
                )
            return as_lists(earlier * (texts.lengths > 0)[:, None])

        return map_blocks(sanitize_text(text), run_chain, "array<double>")

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, the last classifier's `score`, `is_toxic` (`score >= threshold`) and each `p_<category>`.

        Null or empty texts score 0, and very long texts are scored without truncation. Duplicate rows and null ids
        are scored like any other row, extra columns are ignored, and an empty input returns no rows.
        """
        probs = col("probabilities")
        score = element_at("probabilities", -1)
        return docs.select(
            "doc_id", self.probabilities().alias("probabilities")
        ).select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).alias("is_toxic"),
            *(
                probs[index].alias(f"p_{name}")
                for index, name in enumerate(self.categories[:-1])
            ),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that `classify` marks as toxic, leaving the rest unchanged. Requires no shuffle."""
        return docs.where(element_at(self.probabilities(), -1) < threshold)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _candidate_terms(examples: DataFrame, num_categories: int) -> np.ndarray:
    """Return the hashes of terms that pass feature selection for any category, on all examples or with a fold held out.

    Examples with the same fold and targets are equivalent for this test, so document frequencies are aggregated per
    (fold, targets) group, identified by the `kind` column.
    """
    examples = examples.withColumn("kind", to_json(struct("fold", "targets")))
    groups = (
        examples.groupBy("kind", "fold", "targets").count().toArrow().sort_by("kind")
    )
    group_keys = groups["kind"].combine_chunks()
    targets = as_matrix(groups["targets"], num_categories)
    folds = groups["fold"].to_numpy()
    sizes = groups["count"].to_numpy()

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches, max_bytes=2 << 20):
            term_rows, hashes, _ = _extract_terms(texts)
            terms = pa.array(hashes).dictionary_encode()
            flat_indices = pc.unique(
                terms.indices.to_numpy().astype(np.int64) * len(texts) + term_rows
            ).to_numpy()
            term_ids, rows = np.divmod(flat_indices, len(texts))
            group_id_by_row = pc.index_in(batch["kind"], group_keys).to_numpy()
            flat_indices, counts = np.unique(
                term_ids * len(group_keys) + group_id_by_row[rows], return_counts=True
            )
            term_ids, group_ids = np.divmod(flat_indices, len(group_keys))
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(term_ids),
                    "kind": group_ids,
                    "texts": counts,
                }
            )

    def select_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, selected = batch[
                "counts"
            ].value_parent_indices().to_numpy(), np.zeros(len(batch), bool)
            group_ids, counts = (
                field.to_numpy() for field in batch["counts"].flatten().flatten()
            )
            for target, held_out_fold in product(targets.T, range(-1, _FOLDS)):
                used = ~np.isnan(target) & (folds != held_out_fold)
                positive = np.where(used, target, 0)
                if 0 < sizes @ positive < sizes @ used:
                    pos_counts, doc_freqs = (
                        np.bincount(term_ids, counts * w[group_ids], len(batch))
                        for w in (positive, used)
                    )
                    selected |= (
                        _log_ratios(
                            pos_counts, doc_freqs, sizes @ positive / (sizes @ used)
                        )
                        > 0
                    )
            yield batch.select(["term"]).filter(selected)

    term_counts = (
        examples.select("text", "kind")
        .mapInArrow(count_doc_freqs, "term long, kind long, texts long")
        .groupBy("term", "kind")
        .agg(F.sum("texts").alias("texts"))
        .groupBy("term")
        .agg(collect_list(struct("kind", "texts")).alias("counts"))
    )
    return np.sort(
        term_counts.mapInArrow(select_terms, "term long").toArrow()["term"].to_numpy()
    )


def _training_matrix(
    examples: DataFrame, terms: np.ndarray, num_categories: int
) -> tuple[_TermRateMatrix, np.ndarray, np.ndarray]:
    """Collect the examples' term rates, targets and fold assignments to the driver."""

    def build_sparse_rows(texts: Ragged) -> pa.Array:
        rates = _TermRateMatrix.of(texts, terms)
        cells = pa.StructArray.from_arrays(
            [rates.columns, rates.values], ["term", "rate"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rates.rows, np.arange(len(texts) + 1)), cells
        )

    table = (
        examples.select(
            "digest",
            "targets",
            "fold",
            map_blocks(
                col("text"),
                build_sparse_rows,
                "array<struct<term: long, rate: double>>",
            ).alias("cells"),
        )
        .toArrow()
        .sort_by("digest")
    )
    cells = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in cells.flatten().flatten())
    rates = _TermRateMatrix(
        cells.value_parent_indices().to_numpy(), columns, values, len(table)
    )
    return rates, as_matrix(table["targets"], num_categories), table["fold"].to_numpy()


def _log_ratios(
    pos_counts: np.ndarray, texts: np.ndarray, pos_rate: float
) -> np.ndarray:
    """Return each term's smoothed positive-to-negative log-count ratio, or 0 if it is too low or not significant.

    `pos_counts` and `texts` are the document frequencies among positive examples and all examples, respectively.
    `pos_rate` is the fraction of examples that are positive.
    """
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
        for observed, expected in (
            (pos_counts, texts * pos_rate),
            (texts - pos_counts, texts * (1 - pos_rate)),
        )
    )
    ratios = np.log(
        (pos_counts + pos_rate)
        / (texts - pos_counts + 1 - pos_rate)
        * (1 - pos_rate)
        / pos_rate
    )
    return np.where(
        (log_likelihood_ratio >= _LEAST_EVIDENCE) & (ratios >= _LEAST_LOG_RATIO),
        ratios,
        0,
    )


def _fit_link(
    rates: _TermRateMatrix,
    width: int,
    earlier: np.ndarray,
    target: np.ndarray,
    used: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression on the `used` examples, shrinking weights towards a shared multiple of the log ratios.

    This lets rare terms share statistical strength (Wang and Manning, 2012).
    """
    target, num_earlier = np.where(used, target, 0), earlier.shape[1]
    if target.sum() in (0, used.sum()):
        return CategoryClassifier(
            np.zeros(width), np.zeros(num_earlier), np.inf if target.any() else -np.inf
        )
    pos_counts, doc_freqs = (
        np.bincount(rates.columns, weights[rates.rows], width)
        for weights in (target, used)
    )
    ratios = _log_ratios(pos_counts, doc_freqs, target.sum() / used.sum())
    # Terms with a zero log ratio always have weight 0, so exclude them from the optimisation.
    selected = ratios > 0
    rates, ratios = rates.of_terms(selected), ratios[selected]
    penalties = np.r_[
        0,
        np.full(1 + num_earlier, _SHARED_PENALTY),
        np.full(len(ratios), _TERM_PENALTY),
    ]

    def build_classifier(params: np.ndarray) -> CategoryClassifier:
        (bias, shared_scale), earlier_weights, deviations = np.split(
            params, [2, 2 + num_earlier]
        )
        return CategoryClassifier(
            ratios * (shared_scale + deviations), earlier_weights, bias
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = build_classifier(params).margins(rates, earlier)
        errors = used * (_logistic(margins) - target)
        term_gradients = ratios * np.bincount(
            rates.columns, rates.values * errors[rates.rows], len(ratios)
        )
        loss = (
            used @ (np.logaddexp(0, margins) - target * margins)
            + penalties @ params**2 / 2
        )
        return (
            loss,
            np.r_[errors.sum(), term_gradients.sum(), errors @ earlier, term_gradients]
            + penalties * params,
        )

    classifier = build_classifier(
        minimise(loss_and_gradient, len(penalties), steps=100)
    )
    term_weights = np.zeros(width)
    term_weights[selected] = classifier.term_weights
    return CategoryClassifier(term_weights, classifier.earlier_weights, classifier.bias)
