"""Very large texts are processed in chunks. Reducing the chunk size must not affect the results."""

import numpy as np
import pyarrow as pa
import pytest

from airlattice.llm import quality, texts, toxicity, vocabulary
from airlattice.llm.fingerprints import Sketcher
from airlattice.llm.hashing import shingle_sets
from airlattice.llm.language import bundle
from airlattice.llm.learning import unit_rows
from airlattice.llm.ragged import Ragged
from tests.comparing import to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, VERY_LONG_TEXT, documents
from tests.llm.test_tokens import WORD_ENDS, block_encoder

TEXT = "".join(EDGE_CASE_TEXTS[1:]) + VERY_LONG_TEXT
BLOCK = Ragged.from_arrow(pa.array([TEXT]))


@pytest.fixture
def whole_and_in_stretches(monkeypatch):
    def run_unchunked_and_chunked(compute, chunk_size):
        unchunked = compute()
        monkeypatch.setattr(texts, "STRETCH_BYTES", chunk_size)
        monkeypatch.setattr(vocabulary, "_WORDS_AT_ONCE", chunk_size)
        assert len(list(texts.split_oversized_block(BLOCK))) > 3
        return unchunked, compute()

    return run_unchunked_and_chunked


@pytest.mark.parametrize(
    "compute",
    [
        lambda: shingle_sets(BLOCK, 5).values,
        lambda: toxicity._TermRateMatrix.of(
            BLOCK, np.unique(toxicity._extract_terms(BLOCK)[1])
        ).values,
        lambda: block_encoder(WORD_ENDS).encode(BLOCK).ids.values,
    ],
)
def test_chunking_preserves_shingles_term_rates_and_token_ids(
    whole_and_in_stretches, compute
):
    assert np.array_equal(*whole_and_in_stretches(compute, 101))


@pytest.mark.parametrize(
    ("text", "size"),
    [
        (TEXT, 101),
        (TEXT, 50_000),
        ("".join(EDGE_CASE_TEXTS[3:9]) + "z", 1),
        ("12 345, 6!" * 5, 7),
        (
            "".join(
                map(chr, np.random.default_rng(0).integers(0x4E00, 0x5000, 70_000))
            ),
            50_000,
        ),
    ],
    ids=[
        "short stretches",
        "long stretches",
        "single characters",
        "no letters",
        "many trigrams",
    ],
)
def test_chunking_preserves_language_vector(whole_and_in_stretches, text, size):
    block = Ragged.from_arrow(pa.array([text]))
    assert np.array_equal(
        *whole_and_in_stretches(lambda: bundle(block, np.arange(1), 1024), size)
    )


def test_chunking_preserves_sketch(spark, whole_and_in_stretches):
    docs = documents(
        spark, [(1, TEXT), (2, "x" * 110), (3, "0123456789" * 11 + "abcdefg")]
    )
    unchunked, chunked = whole_and_in_stretches(
        lambda: to_tuples(docs.select(Sketcher(2).sketch())), 101
    )
    assert unchunked == chunked


@pytest.mark.parametrize(
    "compute",
    [
        lambda: bundle(BLOCK, np.arange(1), 1024),
        lambda: quality._term_frequencies(BLOCK, quality._shape_tables()),
    ],
)
def test_chunked_and_unchunked_profiles_have_high_cosine_similarity(
    whole_and_in_stretches, compute
):
    unchunked, chunked = map(unit_rows, whole_and_in_stretches(compute, 50_000))
    assert np.vdot(unchunked, chunked) > 0.99
