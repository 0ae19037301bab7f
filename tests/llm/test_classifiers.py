"""Test the toxicity, quality and language classifiers for accuracy on unseen texts and edge-case handling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_max, lit

from airlattice.llm import toxicity
from airlattice.llm.language import LanguageProfiles, bound_bits, bundle
from airlattice.llm.learning import bounded_sample, labelled_examples
from airlattice.llm.quality import QualityModel, ExampleIndex
from airlattice.llm.ragged import Ragged
from airlattice.llm.toxicity import ToxicityChain
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    VERY_LONG_TEXT,
    documents,
    generate_text,
)
from tests.samples import make_frame

# Synthetic toxic vocabulary for these tests.
TOXIC_WORDS = {
    "insult": ["grobnak", "grobnik", "fool"],
    "threat": ["zappify", "zappable"],
}


def generate_toxic_text(seed: int, categories: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 40 + seed % 100).split()
    for category in categories * 3:
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS[category]))
    return " ".join(words)


def get_toxicity_labels(doc_id: int) -> list[str]:
    return [["insult"], ["threat"], ["insult", "threat"], [], [], []][doc_id % 6]


def generate_junk_text(seed: int) -> str:
    words = generate_text(seed, 20 + seed % 90).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:3] * 30),
        "### ".join(words),
    ]
    return variants[seed % len(variants)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_tuples(bounded_sample(spark.range(5000, numPartitions=n), "id", 50))
        for n in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_labelled_examples_handles_duplicate_null_and_unmatched_labels(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")])
    labels = make_frame(
        spark,
        "doc_id long, text int",
        [(1, 0), (1, 1), (2, 1), (3, None), (4, 1), (None, 1)],
    )
    assert_rows(
        labelled_examples(docs, labels, ["text"], 10), [(1, [0.5], "b"), (2, [1.0], "")]
    )


@pytest.fixture(scope="module")
def abuse_corpus(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_toxic_text(doc_id, get_toxicity_labels(doc_id)))
            for doc_id in range(360)
        ],
    )
    flags = [
        (
            doc_id,
            *(int(category in get_toxicity_labels(doc_id)) for category in TOXIC_WORDS),
        )
        for doc_id in range(240)
    ]
    rows = [
        (doc_id, insult, threat if doc_id % 7 else None, insult | threat)
        for doc_id, insult, threat in flags
    ]
    return docs, make_frame(
        spark, "doc_id long, insult int, threat int, toxic int", rows
    )


@pytest.fixture(scope="module")
def chain(abuse_corpus):
    return ToxicityChain.fit(*abuse_corpus, ["insult", "threat", "toxic"])


def test_chain_detects_each_category_in_unseen_texts(abuse_corpus, chain):
    for row in chain.classify(abuse_corpus[0].where("doc_id >= 240")).collect():
        categories = get_toxicity_labels(row.doc_id)
        assert [row.p_insult > 0.5, row.p_threat > 0.5] == [
            category in categories for category in TOXIC_WORDS
        ]
        assert row.is_toxic == bool(categories)
    assert [len(link.earlier_weights) for link in chain.links] == [0, 1, 2]
    assert (chain.links[-1].earlier_weights > 0).all()


def test_downstream_links_train_on_out_of_fold_predictions(abuse_corpus, monkeypatch):
    def fit_link_spy(rates, width, upstream_probs, target, train_mask):
        link = fit_link(rates, width, upstream_probs, target, train_mask)
        calls.append(
            (upstream_probs, train_mask, link.probabilities(rates, upstream_probs))
        )
        return link

    calls, fit_link = [], toxicity._fit_link
    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    ToxicityChain.fit(*abuse_corpus, ["insult", "toxic"], max_examples=100)
    _full_fit, *folds, (downstream_inputs, _train_mask, _predictions) = calls
    assert (
        len(downstream_inputs) == 100
        and (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    )
    for _, train_mask, predictions in folds:
        assert (downstream_inputs[~train_mask, 0] == predictions[~train_mask]).all()


def test_fit_from_flag_derives_categories_from_seed_words(spark, abuse_corpus):
    chain = ToxicityChain.fit_from_flag(*abuse_corpus)
    assert chain.categories == ("insult", "threat", "other_abuse", "toxic")
    texts = [
        f"{word} {generate_text(1, 40)} {word}" for word in ("FOOL!", "zappify", "kill")
    ]
    insult, other_abuse, non_toxic = (
        chain.classify(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert (
        insult.is_toxic
        and insult.p_insult > 0.5 > insult.p_other_abuse
        and insult.p_threat == 0
    )
    assert (
        other_abuse.is_toxic and other_abuse.p_other_abuse > 0.5 > other_abuse.p_insult
    )
    assert not non_toxic.is_toxic


def fit_chain_with_extra_toxic_texts(
    spark, abuse_corpus, texts: list[str], **options
) -> ToxicityChain:
    extra_docs = documents(spark, enumerate(texts, 1000))
    labels = (
        abuse_corpus[1]
        .select("doc_id", "toxic")
        .union(extra_docs.select("doc_id", lit(1)))
    )
    return ToxicityChain.fit_from_flag(
        abuse_corpus[0].union(extra_docs), labels, **options
    )


def assert_detects_unseen_toxicity(chain: ToxicityChain, abuse_corpus) -> None:
    predictions = chain.classify(abuse_corpus[0].where("doc_id >= 240")).select(
        "doc_id", "is_toxic"
    )
    assert_rows(
        predictions,
        [(doc_id, bool(get_toxicity_labels(doc_id))) for doc_id in range(240, 360)],
    )


def test_long_toxic_texts_are_deduplicated_before_sampling(spark, abuse_corpus):
    baseline_chain, duplicates_chain = (
        fit_chain_with_extra_toxic_texts(
            spark,
            abuse_corpus,
            [generate_text(7, 8000, "south")] * copies,
            max_examples=241,
        )
        for copies in (1, 300)
    )
    assert_detects_unseen_toxicity(duplicates_chain, abuse_corpus)
    assert np.array_equal(baseline_chain.terms, duplicates_chain.terms)
    assert np.array_equal(
        baseline_chain.links[-1].term_weights, duplicates_chain.links[-1].term_weights
    )


def test_feature_selection_keeps_all_informative_terms(spark, abuse_corpus):
    text = generate_text(7, 8000, "south")
    chain = fit_chain_with_extra_toxic_texts(
        spark, abuse_corpus, [f"{text} {i}" for i in range(100)]
    )
    expected_terms = set(
        toxicity._extract_terms(
            Ragged.from_arrow(pa.array([f"{text} grobnak fool zappify"]))
        )[1]
    )
    assert len(expected_terms) > 5000 and not expected_terms - set(chain.terms)
    assert_detects_unseen_toxicity(chain, abuse_corpus)


def test_term_prefiltering_does_not_change_predictions(
    abuse_corpus, chain, monkeypatch
):
    docs = abuse_corpus[0].orderBy("doc_id")
    all_terms = np.unique(
        toxicity._extract_terms(
            Ragged.from_arrow(docs.toArrow()["text"].combine_chunks())
        )[1]
    )
    monkeypatch.setattr(toxicity, "_candidate_terms", lambda *_: all_terms)
    unfiltered = ToxicityChain.fit(*abuse_corpus, chain.categories)
    probs = np.array(
        docs.select(chain.probabilities(), unfiltered.probabilities()).collect()
    )
    assert len(chain.terms) < len(all_terms) and probs[:, 0] == pytest.approx(
        probs[:, 1], abs=1e-6
    )


def test_toxicity_chain_handles_edge_case_rows(spark, chain):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (99, f"{VERY_LONG_TEXT} {'grobnak zappify ' * 1500}")]
    )
    scores = chain.classify(docs).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and [
        row.doc_id for row in scores if row.is_toxic
    ] == [99]
    assert [row.score for row in scores if row.doc_id in (0, 1)] == [0, 0]
    assert_rows(chain.drop_toxic(docs), to_tuples(documents(spark, EDGE_CASE_ROWS)))


def test_scores_quality_of_unseen_and_edge_case_texts(spark):
    rows = [
        (
            seed,
            (
                generate_text(seed, 5 + seed % 200)
                if seed % 5
                else generate_junk_text(seed // 5)
            ),
        )
        for seed in range(100, 500)
    ]
    labels = make_frame(
        spark,
        "doc_id long, quality int",
        [(i, int(i % 5 > 0)) for i in range(100, 400)],
    )
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    scored = to_tuples(
        docs.select(
            "doc_id", "text", QualityModel.fit(docs, labels, max_examples=250).score()
        )
    )
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in scored
    )
    assert len({(text, score) for _, text, score in scored}) == len(
        {text for _, text, _ in scored}
    )
    scores = {doc_id: score for doc_id, _, score in scored}
    assert all((scores[i] > 0.5) == (i % 5 > 0) for i in range(400, 500))
    assert [scores[0], scores[1], scores[2]] == [0, 0, 0] and scores[-5] > 0.5


def test_knn_vote_is_similarity_weighted_and_includes_ties():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96]])
    index = ExampleIndex(
        np.eye(2), vectors, np.array([0.0, 1, 1, 1]), neighbours=2, sharpness=2
    )
    assert index.vote(np.array([[5.0, 0], [-1, 0], [0, 0]])) == pytest.approx(
        [0.72 / 1.72, 0.75, 0]
    )


def test_bundle_sums_bound_rotated_letter_vectors():
    def encode_ngram(*letters):
        return 1 - 2 * np.unpackbits(
            bound_bits(np.array([list(map(ord, letters))]), 128)
        ).astype(int)

    assert (
        encode_ngram(*"abc")
        == encode_ngram("a")
        * np.roll(encode_ngram("b"), 8)
        * np.roll(encode_ngram("c"), 16)
    ).all()
    actual = bundle(
        Ragged.from_arrow(pa.array(["Añ, b b b b!", "", "b"])), np.arange(3), 128
    )
    assert (
        actual
        == [
            encode_ngram(*" añ") + encode_ngram(*"añ ") + 3 * encode_ngram(*" b "),
            np.zeros(128),
            encode_ngram(*" b "),
        ]
    ).all()


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    languages = list(SYLLABLES) * 40
    rows = [
        (i, generate_text(i, 8 + i % 50, lang), lang)
        for i, lang in enumerate(languages, 100)
    ]
    docs = documents(
        spark, [*rows, *EDGE_CASE_ROWS, (98, "123", "letterless"), (99, None, "north")]
    )
    profiles = LanguageProfiles.fit(docs.where("doc_id < 160"))
    predictions = to_tuples(
        docs.withColumn("guess", profiles.identify()).select("doc_id", "guess.*")
    )
    assert (
        profiles.languages == tuple(sorted(SYLLABLES))
        and len(predictions) == docs.count()
    )
    assert all(
        0 <= score <= 1 and (lang != "und" or score == 0)
        for _, lang, score in predictions
    )
    lang_by_id = {doc_id: lang for doc_id, lang, _ in predictions}
    assert (
        all(lang_by_id[i] == lang for i, _, lang in rows) and lang_by_id[-5] == "north"
    )
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        0,
        1,
        2,
        4,
        98,
        99,
        None,
    }


def test_empty_training_set_yields_default_predictions(spark):
    empty_docs = documents(spark, [])
    labels = make_frame(spark, "doc_id long, quality int, toxic int", [])
    prediction_columns = (
        array_max(ToxicityChain.fit_from_flag(empty_docs, labels).probabilities()),
        QualityModel.fit(empty_docs, labels).score(),
        LanguageProfiles.fit(empty_docs).identify()["language"],
    )
    assert to_tuples(
        documents(spark, [(1, "some words")]).select(*prediction_columns)
    ) == [(0, 0.5, "und")]
    assert not to_tuples(empty_docs.select(*prediction_columns))
