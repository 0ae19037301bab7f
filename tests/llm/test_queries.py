"""Tests for the built-in jobs and the corpus pipeline on the sample tables."""

import hashlib
import math
import zlib
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import concat_ws, lit

import corpus_pipeline
from airlattice.llm import queries, texts
from tests.comparing import assert_matches_sql, assert_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, packed, generate_text
from tests.llm.test_neighbours import exact_neighbours, recall
from tests.llm.test_packing import count_sequences
from tests.llm.test_tokens import (
    BYTE_LEVEL,
    WORD_ENDS,
    reference_token_ids,
    whole_text_ranks,
)
from tests.samples import read_table


@pytest.fixture(scope="module")
def corpus(data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").sort_values("doc_id")


def assign_folds(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_toxicity_detection_has_high_recall_and_low_false_positive_rate(
    spark, data_dir, corpus
):
    result = (
        queries.document_toxicity(spark, data_dir).toArrow().to_pandas().merge(corpus)
    )
    assert len(result) == len(corpus)
    assert result.query("toxic == 1 and quality == 1").is_toxic.mean() >= 0.85
    assert result.query("toxic == 0").is_toxic.mean() <= 0.01


def test_quality_classifier_accuracy_on_held_out_documents(spark, data_dir, corpus):
    result = (
        queries.document_quality(spark, data_dir).toArrow().to_pandas().merge(corpus)
    )
    assert (
        len(result) == len(corpus)
        and (result.held_out == (assign_folds(result.doc_id, 5) == 0)).all()
    )
    held_out = result[result.held_out].dropna(subset="quality")
    assert (held_out.predicted == held_out.quality).mean() >= 0.98


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir, corpus):
    result = (
        queries.document_languages(spark, data_dir).toArrow().to_pandas().merge(corpus)
    )
    assert (
        len(result) == len(corpus)
        and (result.held_out == (assign_folds(result.doc_id, 4) == 2)).all()
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.99


def test_nearest_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(data_dir, "embeddings")
    }
    exact = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result = to_tuples(queries.nearest_embeddings(spark, data_dir))
    assert len(result) == len(exact) and recall(result, exact) >= 0.9


def test_near_duplicate_documents(spark, data_dir):
    result = queries.near_duplicate_documents(spark, data_dir).toArrow()
    assert_matches_sql(result, queries.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir)


def test_byte_bpe_round_trip(spark, data_dir, corpus):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            corpus.doc_id,
            corpus.text,
            map(whole_text_ranks().encode_ordinary, corpus.text),
        )
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def test_document_token_counts(spark, data_dir, corpus):
    counts = [len(reference_token_ids(BYTE_LEVEL, text)) for text in corpus.text]
    byte_sizes = (len(text.encode()) for text in corpus.text)
    expected = zip(
        corpus.doc_id, byte_sizes, counts, (count > 1024 for count in counts)
    )
    assert_rows(queries.document_token_counts(spark, data_dir), expected)


def test_token_file_index(spark, data_dir, corpus):
    ids = [[*reference_token_ids(WORD_ENDS, text), 1] for text in corpus.text]
    checksums = map(zlib.crc32, map(packed, ids))
    expected = zip(
        corpus.doc_id, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows(queries.token_file_index(spark, data_dir), expected)


def test_corpus_is_packed_into_minimum_number_of_sequences(spark, data_dir, corpus):
    plan = queries.packed_documents(spark, data_dir).toArrow()
    placements = to_tuples(plan.select(["sequence_id", "offset", "length"]))
    assert set(plan["doc_id"].to_pylist()) == set(corpus.doc_id)
    assert count_sequences(placements, 4096) == math.ceil(
        sum(length for *_, length in placements) / 4096
    )


def test_pipeline_drops_low_quality_toxic_and_duplicate_documents_and_keeps_the_rest(
    spark, data_dir, corpus
):
    is_retained = corpus.doc_id.isin(
        corpus_pipeline.run(spark, data_dir).toArrow()["doc_id"].to_pylist()
    )
    assert (
        is_retained[corpus.quality == 0].mean() <= 0.02
        and is_retained[corpus.toxic == 1].mean() <= 0.15
    )
    assert not corpus.text[is_retained].duplicated().any()
    assert (
        is_retained[
            (corpus.quality == 1) & (corpus.toxic == 0) & ~corpus.text.duplicated()
        ].mean()
        >= 0.95
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_subset_of_input_rows(spark, data_dir, corpus, stage):
    clean_text = corpus.query("quality == 1 and toxic == 0").text.iloc[0]
    docs = documents(spark, [*EDGE_CASE_ROWS, (99, clean_text, None)])
    filtered = stage(spark, docs, data_dir)
    rows = to_tuples(filtered)
    assert (
        filtered.columns == docs.columns
        and set(rows) <= set(to_tuples(docs))
        and 99 in {row[0] for row in rows}
    )


def test_packing_stage_includes_every_edge_case_row(spark, data_dir):
    plan = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), data_dir
    )
    assert_rows(
        plan.where("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert (
        count_sequences(to_tuples(plan.select("sequence_id", "offset", "length")), 4096)
        > 1
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert not to_tuples(stage(spark, documents(spark, []), data_dir))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_limits_size_of_arrow_batches_sent_to_python(
    spark, tmp_path, monkeypatch, stage
):
    def size_checked_blocks(batch, *limits, original_blocks=texts.blocks):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes.")
        return original_blocks(batch, *limits)

    monkeypatch.setattr(texts, "blocks", size_checked_blocks)
    session = spark.newSession()
    ids = session.range(300, numPartitions=1).toDF("doc_id")
    docs = ids.withColumn("text", concat_ws(" ", lit(generate_text(0, 3000)), "doc_id"))
    docs.limit(2).write.parquet(f"{tmp_path}/documents.parquet")
    ids.withColumns({"quality": lit(1), "toxic": lit(0)}).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    retained_ids = set(
        stage(session, docs, str(tmp_path)).toArrow()["doc_id"].to_pylist()
    )
    assert retained_ids == set(
        range(1 if stage is corpus_pipeline.keep_one_per_group else 300)
    )


def test_pipeline_leaves_spark_conf_unchanged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "7")
    documents(session, [(1, "a", None)]).write.parquet(f"{tmp_path}/documents.parquet")
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert session.conf.getAll == original_conf
