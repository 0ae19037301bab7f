"""Tests that packing places each piece once, leaves no gaps, and outperforms best-fit decreasing."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from airlattice.llm import packing, queries
from airlattice.llm.island import Island
from airlattice.llm.packing import EvolutionConfig, pack, build_sequences, token_pieces
from airlattice.llm.vocabulary import vocabulary_file
from airlattice.session import unless_set
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    packed,
    with_conflicting_columns,
)
from tests.llm.test_tokens import WORD_ENDS, reference_token_ids
from tests.samples import make_frame


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences, asserting that the (sequence, offset, length) placements are contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def best_fit_decreasing(sizes: list[int], capacity: int) -> int:
    free_space = []
    for size in sorted(sizes, reverse=True):
        if candidates := [space for space in free_space if space >= size]:
            free_space[free_space.index(min(candidates))] -= size
        else:
            free_space.append(capacity - size)
    return len(free_space)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_crossover_produces_valid_packings(sizes, seed):
    island = Island(np.array(sizes), 20, [], np.random.default_rng(seed))
    island.populate(3)
    assert island.cost(island.packings[0])[0] <= best_fit_decreasing(sizes, 20)
    for parents in (
        (island.packings[0], np.arange(len(sizes))),
        (np.arange(len(sizes)), island.packings[-1]),
    ):
        bin_loads = np.bincount(island.cross(*parents), sizes)
        assert 0 < bin_loads.min() and bin_loads.max() <= 20


def test_elite_migrates_from_last_island_to_first():
    island_state = pa.table(
        {"pool": [7], "island": [2], "sizes": [[9, 8, 7, 6, 5, 4, 3]]}
    )
    population, migrants = packing._run_epoch(
        island_state, 14, EvolutionConfig(islands=3), epoch=0
    ).to_pylist()
    assert (population["island"], migrants["island"], migrants["pool"]) == (2, 0, 7)
    assert migrants["packings"] == population["packings"][:1]


def test_genetic_algorithm_outperforms_best_fit_on_hard_instance(spark):
    sizes = np.random.default_rng(1).integers(220, 520, 150).tolist()
    result = pack(
        make_frame(spark, "length long", zip(sizes)),
        1000,
        EvolutionConfig(children=200),
    )
    num_sequences = count_sequences(
        to_tuples(result.select("sequence_id", "offset", "length")), 1000
    )
    assert sum(sizes) / 1000 <= num_sequences < best_fit_decreasing(sizes, 1000)


def test_identical_rows_are_packed_across_pools_and_invalid_lengths_are_unassigned(
    spark,
):
    df = with_conflicting_columns(
        make_frame(
            spark, "length int, offset string", [(5,)] * 400 + [(None,), (0,), (11,)]
        )
    )
    result = pack(df, 10, EvolutionConfig(pool_size=50, children=2)).toArrow()
    assert result.column_names == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    placements = to_tuples(result.select(["sequence_id", "offset", "length"]))
    assert {row for row in placements if row[0] is None} == {
        (None, None, None),
        (None, None, 0),
        (None, None, 11),
    }
    assert (
        len(placements) == 403
        and count_sequences([row for row in placements if row[2] == 5], 10) == 200
    )


def test_edge_case_documents_are_split_packed_and_concatenated_into_sequences(spark):
    result = pack(
        token_pieces(
            documents(spark, EDGE_CASE_ROWS), vocabulary_file(WORD_ENDS), 1, 512
        ),
        512,
    )
    expected = [
        (
            doc_id,
            start // 512,
            start,
            len(ids[start : start + 512]),
            packed(ids[start : start + 512]),
        )
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [[*reference_token_ids(WORD_ENDS, text), 1]]
        for start in range(0, len(ids), 512)
    ]
    pieces = result.toArrow()
    assert_rows(pieces.drop_columns(["sequence_id", "offset"]), expected)
    num_sequences = count_sequences(
        to_tuples(pieces.select(["sequence_id", "offset", "length"])), 512
    )
    sequences = dict(to_tuples(build_sequences(result).select("sequence_id", "ids")))
    assert len(sequences) == num_sequences
    for sequence_id, offset, ids in to_tuples(
        pieces.select(["sequence_id", "offset", "ids"])
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packing_plan_checksums_match_packed_token_ids(spark, monkeypatch):
    def spy_pack(pieces, capacity):
        outputs.append(pack(pieces, capacity))
        return outputs[-1]

    outputs = []
    monkeypatch.setattr(queries, "pack", spy_pack)
    plan = queries.packing_plan(documents(spark, EDGE_CASE_ROWS))
    assert plan.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    sequences = dict(to_tuples(build_sequences(*outputs).select("sequence_id", "ids")))
    pieces = plan.collect()
    assert len(pieces) > len(EDGE_CASE_ROWS)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        )


def test_packing_plan_does_not_shuffle_token_ids(spark, capsys):
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        queries.packing_plan(documents(spark, [(1, "a b"), (2, "c")])).explain(
            "formatted"
        )
    query_plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in query_plan
        and "ids_crc32:bigint" in query_plan
        and "binary" not in query_plan
    )


def test_packing_plan_matches_direct_packing_for_edge_case_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    capacity = queries.SEQUENCE_TOKENS
    pieces = token_pieces(
        docs,
        vocabulary_file(queries.TRAINING_TOKENIZER),
        queries.END_OF_DOCUMENT,
        capacity,
    )
    assert_rows(
        queries.packing_plan(docs),
        to_tuples(pack(pieces, capacity).withColumn("ids", crc32("ids"))),
    )


def test_empty_input_returns_no_pieces(spark):
    assert not to_tuples(
        pack(token_pieces(documents(spark, []), vocabulary_file(WORD_ENDS), 1, 8), 8)
    )
