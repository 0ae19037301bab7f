"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, replace

from airlattice.llm.components import components
from airlattice.llm.minhash import MinHasher
from airlattice.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, generate_text
from tests.samples import make_frame


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def exact_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {
        (doc_id, text): shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {row: {row} for row in rows}
    for a, b in combinations(filter(shingle_sets.get, shingle_sets), 2):
        if b not in groups[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    min_ids = [min(doc_id for doc_id, _ in groups[row]) for row in rows]
    return [
        (doc_id, len(shingles(text)), min_id, min_id == doc_id)
        for (doc_id, text), min_id in zip(rows, min_ids)
    ]


def make_word_sequence(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}-{i}" for i in range(start, stop))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(
            ["", "and", f"new{seed}", f"{words[position]} too"]
        )
    return " ".join(words)


def assign_random_ids(texts: list[str]) -> list[tuple]:
    return list(zip(random.Random(0).sample(range(100, 100_000), len(texts)), texts))


def test_groups_match_brute_force_for_edge_cases_chains_and_threshold_pairs(spark):
    at_threshold = [
        make_word_sequence(prefix, 0, stop) for prefix in range(30) for stop in (34, 44)
    ]
    below_threshold = [
        make_word_sequence(prefix, 0, stop)
        for prefix in range(30, 60)
        for stop in (304, 405)
    ]
    chain = [
        make_word_sequence("chain", start, start + 84) for start in range(0, 200, 10)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "one two",
        "a b c d e " * 9,
        "a b c d e " * 2,
        " ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *assign_random_ids(
            [
                *at_threshold,
                *below_threshold,
                *chain,
                *short_texts,
                f"new {VERY_LONG_TEXT}",
            ]
        ),
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, rows)), exact_duplicate_groups(rows)
    )


def test_large_buckets_are_grouped_exactly_without_comparing_all_pairs(
    spark, monkeypatch
):
    def spy_confirmed(hasher, pairs):
        pair_counts.append(pairs.count())
        return original_confirmed(hasher, pairs)

    pair_counts = []
    original_confirmed = MinHasher.confirmed
    passage = make_word_sequence("passage", 0, 100)
    monkeypatch.setattr(MinHasher, "confirmed", spy_confirmed)
    shared_passage_texts = [
        f"{passage} {make_word_sequence(i, 0, 5 + i % 40)}" for i in range(200)
    ]
    shifted_texts = [
        f"{make_word_sequence('text', start, start + 100)} {i}"
        for i in range(100)
        for start in (0, 17)
    ]
    edited_texts = [
        apply_random_edits(generate_text(2, 150), i % 10, seed=i) for i in range(300)
    ]
    rows = assign_random_ids(
        [
            *shared_passage_texts,
            *shifted_texts,
            *edited_texts,
            *[generate_text(1, 50)] * 200,
        ]
    )
    assert_rows(
        near_duplicate_groups(documents(spark, rows), tile=8),
        exact_duplicate_groups(rows),
    )
    assert sum(pair_counts) < 2 * len(rows)


@pytest.mark.parametrize("few_outsiders", [0, 1000])
def test_both_bucket_strategies_group_edited_copies_without_the_original(
    spark, few_outsiders
):
    rows = assign_random_ids(
        [
            apply_random_edits(generate_text(2, 70), 2 + i % 2, seed=i)
            for i in range(250)
        ]
    )
    expected = exact_duplicate_groups(rows)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 200
    assert_rows(
        near_duplicate_groups(
            documents(spark, rows), few_outsiders=few_outsiders, tile=16
        ),
        expected,
    )


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    text = generate_text(1, 200)
    expected = [
        (1, text),
        (4, generate_text(2, 200)),
        (5, None),
        (5, None),
        (6, None),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (1, text),
        (2, text.upper().replace("Å", "å")),
        (3, f"{text} more"),
        (3, f"{text} more"),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, [*duplicates, *expected])),
        to_tuples(documents(spark, expected)),
    )


def test_texts_with_the_same_id_are_deduplicated_independently(spark):
    first, second, unique, repeated = (generate_text(seed, 200) for seed in range(4))
    expected = [(1, first), (2, second), (7, unique), (8, repeated)]
    rows = [
        (7, f"{first} more"),
        (7, f"{second} more"),
        (9, f"{unique} more"),
        *expected,
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, rows)), exact_duplicate_groups(rows)
    )

    deduplicated = drop_near_duplicates(
        documents(spark, [*rows, (8, f"{repeated} more")])
    )
    assert_rows(deduplicated.select("doc_id", replace("text", lit(" more"))), expected)


def test_empty_input_returns_no_groups(spark):
    assert not to_tuples(near_duplicate_groups(documents(spark, [])))


def test_odd_sketches_estimate_high_jaccard_similarity_accurately(spark):
    hasher, shifts = MinHasher(), range(0, 140, 10)
    pairs = make_frame(
        spark,
        "one string, other string",
        [
            (make_word_sequence(s, 0, 1004), make_word_sequence(s, s, 1004 + s))
            for s in shifts
        ],
    )
    sketches = pairs.select(
        *(hasher.signature(col(name))["sketch"].alias(name) for name in pairs.columns)
    )
    estimates = [
        value
        for (value,) in to_tuples(
            sketches.select(hasher.similarity(sketches.one, sketches.other))
        )
    ]
    assert estimates == pytest.approx(
        [(1000 - shift) / (1000 + shift) for shift in shifts], abs=0.07
    )
    assert estimates[:3] == pytest.approx([1, 0.98, 0.96], abs=0.025)


def test_connected_components_handle_long_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(1, 300), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (400, 400),
        (999, 500),
    ]
    expected = [(node, min(chain)) for node in sorted(chain)[1:]] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_rows(components(make_frame(spark, "one long, other long", edges)), expected)
