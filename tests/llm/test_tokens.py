"""Tests for token encoding, counting and storage against reference tokenizers run on unsplit texts."""

import base64
import json
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from airlattice.llm import byte_bpe, token_counts, vocabulary
from airlattice.llm.byte_bpe import BytePairCodec
from airlattice.llm.firm_cuts import BYTE_LEVEL_PATTERN
from airlattice.llm.ragged import Ragged
from airlattice.llm.texts import spread_chunks
from airlattice.llm.token_files import (
    memory_map_file,
    read_token_files,
    write_token_files,
)
from airlattice.llm.vocabulary import BlockEncoder, vocabulary_file
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, packed, generate_text

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL, WORD_ENDS = TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")

TEXT_FRAGMENTS = [
    *"aes'lrt  \n\t1.,!|<=é字😀Σİ 　 ̸́\x1c\x85\x00",
    "'ll",
    " the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)
thorough_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=500
)


@cache
def whole_text_ranks() -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_file(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def tree_of_single_characters():
    return byte_bpe._TreeCodec(vocabulary_file(RANKS_FILE).read_bytes(), leaf=1)


@cache
def block_encoder(name: str) -> BlockEncoder:
    return BlockEncoder(vocabulary_file(name).read_text(encoding="utf-8"))


@thorough_settings
@given(edge_case_texts, edge_case_texts, edge_case_texts)
def test_joining_encodings_is_associative_and_matches_encoding_concatenated_text(
    first, second, third
):
    codec = tree_of_single_characters()
    expected = whole_text_ranks().encode_ordinary(first + second + third)
    a, b, c = map(codec.encode, (first, second, third))
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )
    assert codec.decode(np.array(expected, int)) == (first + second + third).encode()


def test_window_exceeding_matcher_limit_is_presplit(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MATCHER_CHARS", 10)
    text = " " * 99 + "it's" + "\n" * 50 + "ab" * 40
    assert tree_of_single_characters().encode(
        text
    ) == whole_text_ranks().encode_ordinary(text)


@pytest.mark.parametrize(("leaf_size", "subtree_size"), [(2048, 1 << 16), (50, 333)])
def test_edge_case_documents_round_trip(spark, leaf_size, subtree_size):
    codec = BytePairCodec(spark, vocabulary_file(RANKS_FILE), leaf_size)
    encoded = codec.encode(documents(spark, EDGE_CASE_ROWS), subtree_size)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, packed(whole_text_ranks().encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    ]
    assert_rows(encoded.withColumn("decoded", codec.decode(col("ids"))), expected)


def test_invalid_utf8_is_replaced_and_null_ids_decode_to_null(spark):
    codec = BytePairCodec(spark, vocabulary_file(RANKS_FILE))
    malformed_docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    decoded = codec.encode(malformed_docs).select(
        codec.decode(col("ids")), codec.decode(lit(None).cast("binary"))
    )
    assert to_tuples(decoded) == [("a�b".encode(), None)]


@thorough_settings
@given(st.sampled_from(TOKENIZERS), st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    encoded = block_encoder(name).encode(Ragged.from_arrow(pa.array(texts)))
    assert [ids.tolist() for ids in encoded.ids] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_unicode_tokenization_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 50_000)
    monkeypatch.setattr(vocabulary, "_WORDS_AT_ONCE", 1000)
    text = "".join(
        f" {chr(code)}x \n{chr(code)} the"
        for code in [*range(0x2200), *range(0x4E00, 0xA000, 7)]
    )
    encoded = block_encoder(name).encode(Ragged.from_arrow(pa.array([text])))
    assert encoded.ids.values.tolist() == reference_token_ids(name, text)


def test_unrecognized_tokenizer_config_falls_back_to_whole_text_encoding():
    config = json.loads(vocabulary_file(BYTE_LEVEL).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    text = "one,\ntwo. three"
    encoded = BlockEncoder(config).encode(Ragged.from_arrow(pa.array([text])))
    assert encoded.ids.values.tolist() == Tokenizer.from_str(config).encode(text).ids


@pytest.mark.parametrize(
    ("name", "sizes", "overlaps"),
    [
        (BYTE_LEVEL, (), [128]),
        (BYTE_LEVEL, (300, 20), [20, 320, 5120]),
        (WORD_ENDS, (500, 200), [200, 3200]),
    ],
)
def test_token_counts_are_exact_and_overlap_grows_only_when_alignment_fails(
    spark, monkeypatch, name, sizes, overlaps
):
    def spy_spread_chunks(docs, chars, overlap):
        attempted_overlaps.append(overlap)
        return spread_chunks(docs, chars, overlap)

    attempted_overlaps = []
    monkeypatch.setattr(token_counts, "spread_chunks", spy_spread_chunks)
    rows = [*EDGE_CASE_ROWS, (99, "é<|endoftext|> " * 400)]
    counts = token_counts.count_tokens(
        documents(spark, rows), vocabulary_file(name), *sizes
    )
    assert_rows(
        counts,
        [
            (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
            for doc_id, text in rows
        ],
    )
    assert attempted_overlaps == overlaps


def test_token_files_store_corpus_in_doc_id_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((1000 - i, generate_text(i, 20)) for i in range(50))]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        vocabulary_file(WORD_ENDS),
        end_id=1,
        shard_bytes=30_000,
    )
    stored = sorted(
        to_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, starts, ids = zip(*stored)

    expected = [
        (doc_id, packed([*reference_token_ids(WORD_ENDS, text), 1]))
        for doc_id, text in rows
    ]
    assert sorted(zip(doc_ids, ids), key=str) == sorted(expected, key=str)
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert list(starts) == list(
        accumulate((len(id_bytes) // 4 for id_bytes in ids[:-1]), initial=0)
    )

    shards = sorted(tmp_path.glob("part-*.tokens"))
    assert len(shards) > 4 and packed(
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    ) == b"".join(ids)
    offsets = memory_map_file(str(shards[0].with_suffix(".offsets")), "<u8")
    assert isinstance(offsets.base, np.memmap) and offsets.tolist() == list(
        starts[: len(offsets)]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(tmp_path), vocabulary_file(WORD_ENDS), end_id=1
        )


def test_ids_above_uint16_round_trip_and_truncated_shard_raises(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a b")]),
        str(tmp_path),
        vocabulary_file(WORD_ENDS),
        end_id=70_000,
    )
    assert to_tuples(read_token_files(spark, str(tmp_path))) == [
        (1, 0, packed([*reference_token_ids(WORD_ENDS, "a b"), 70_000]))
    ]
    (shard,) = tmp_path.glob("*.tokens")
    shard.write_bytes(shard.read_bytes()[:-4])
    with pytest.raises(Exception, match="does not match its manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_docs = documents(spark, [])
    write_token_files(empty_docs, str(tmp_path), vocabulary_file(WORD_ENDS), end_id=1)
    assert not to_tuples(read_token_files(spark, str(tmp_path)))
    assert not to_tuples(
        BytePairCodec(spark, vocabulary_file(RANKS_FILE)).encode(empty_docs)
    )
    assert not to_tuples(
        token_counts.count_tokens(empty_docs, vocabulary_file(BYTE_LEVEL))
    )
