"""Test scaled sketches against exact shingle sets."""

import pyarrow as pa
import pytest

from airlattice.llm.fingerprints import (
    SHINGLE_BYTES,
    Sketcher,
    sketch_to_hex,
    containment,
    merge,
    shingle_hashes,
)
from airlattice.llm.ragged import Ragged
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, generate_text
from tests.samples import make_frame


def shingles(text: str) -> set[bytes]:
    data = text.encode()
    return {
        data[start : start + SHINGLE_BYTES]
        for start in range(max(1, len(data) - SHINGLE_BYTES + 1))
    }


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    def compute_expected_sketch(text):
        hashes = set(
            shingle_hashes(Ragged.from_arrow(pa.array([text]))).values.tolist()
        )
        assert len(hashes) == len(shingles(text))
        retained = sorted(value for value in hashes if value < 2**63 / 32) or [
            min(hashes)
        ]
        return retained, "".join(f"{value:016x}" for value in retained)

    sketches = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", Sketcher().sketch().alias("sketch")
    )
    expected_rows = [
        (doc_id, *compute_expected_sketch(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(sketches.withColumn("text", sketch_to_hex("sketch")), expected_rows)


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-9), (32, 0.12)])
def test_containment_between_texts_of_very_different_lengths(spark, scale, error):
    excerpt = VERY_LONG_TEXT[-4000:]
    unrelated = generate_text(1, 600, "south")
    full_text = VERY_LONG_TEXT
    pairs = [
        (excerpt, full_text),
        (full_text, excerpt),
        (excerpt + unrelated, full_text),
        (unrelated, excerpt),
    ]
    sketcher = Sketcher(scale)
    pairs_df = make_frame(spark, "part string, whole string", pairs)
    estimates = [
        score
        for (score,) in to_tuples(
            pairs_df.select(
                containment(sketcher.sketch("part"), sketcher.sketch("whole"))
            )
        )
    ]
    exact = [
        len(shingles(part) & shingles(whole)) / len(shingles(part))
        for part, whole in pairs
    ]
    assert estimates == pytest.approx(exact, abs=error) and (
        estimates[0],
        estimates[-1],
    ) == (1, 0)


def test_merged_sketches_detect_text_split_across_documents(spark):
    first = generate_text(1, 500)
    second = generate_text(2, 500, "east")
    sketcher = Sketcher()
    corpus = documents(spark, [(1, first), (2, second), (2, second)])
    pair_df = make_frame(spark, "one string, other string", [(first, second)])
    ((union,),) = to_tuples(
        pair_df.select(merge(sketcher.sketch("one"), sketcher.sketch("other")))
    )
    assert_rows(sketcher.merged(corpus), zip(union))
    docs = documents(
        spark,
        [(7, first), (7, second), (8, generate_text(3, 500, "south")), (None, None)],
    )
    assert_rows(sketcher.contained_in(docs, corpus), [(7, 1.0), (8, 0.0), (None, 0.0)])
    assert not to_tuples(sketcher.contained_in(documents(spark, []), corpus))
    assert_rows(
        sketcher.contained_in(corpus, documents(spark, [])), [(1, 0.0), (2, 0.0)]
    )
