import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.rows import make_df
from wakeline.llm import queries, svm
from wakeline.llm.corpus import read_labels
from wakeline.llm.ngrams import extract_ngram_features
from wakeline.llm.quality import train_quality_model


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def get_feature_buckets(texts):
    text_indices, buckets = extract_ngram_features(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )
    return [buckets[text_indices == index].tolist() for index in range(len(texts))]


def generate_repetitive_text(seed, syllables="abcdefgh"):
    return " ".join(
        word for word in generate_text(seed, 8, syllables).split() for _ in range(12)
    )


@settings(deadline=None)
@given(st.lists(st.text("aB1 !é\n", max_size=25), max_size=6))
def test_features_are_distinct_and_independent_of_batch(texts):
    assert get_feature_buckets(texts) == [
        sorted(set(get_feature_buckets([text])[0])) for text in texts
    ]


def test_log_count_ratios_favour_class_with_higher_bucket_count():
    examples = [np.array(buckets) for buckets in ([0, 2], [0, 2], [1, 2], [1, 2])]
    ratios = svm.log_count_ratios(examples, np.array([True, True, False, False]), 4)
    assert ratios == pytest.approx(np.log([3, 1 / 3, 1, 1]))


def test_svm_fit_minimises_regularised_hinge_loss(monkeypatch):
    monkeypatch.setattr(svm, "TOLERANCE", 1e-6)
    monkeypatch.setattr(svm, "MAX_EPOCHS", 2000)
    rng = np.random.default_rng(1)
    features = rng.random((80, 10)) < 0.5
    is_positive = features[:, :3].sum(axis=1) + rng.normal(0, 0.7, 80) > 1.5
    model = svm.NaiveBayesSvm.fit(
        [np.flatnonzero(row) for row in features], is_positive, 10, cost=2.0
    )
    vectors = features * model.ratios
    vectors = np.column_stack(
        [vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(80)]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 2
            * np.maximum(
                0, 1 - np.where(is_positive, 1, -1) * (vectors @ weights)
            ).sum()
        )

    fitted_weights = np.append(model.weights, model.bias)
    assert model.margins(*np.nonzero(features), 80) == pytest.approx(
        vectors @ fitted_weights
    )
    assert all(
        objective(fitted_weights) < objective(fitted_weights + step)
        for step in rng.normal(0, 0.01, (2000, 11))
    )


def test_sigmoid_calibration_recovers_true_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 1, 20_000)
    outcomes = rng.random(20_000) < svm.sigmoid(3 * margins - 1)
    assert svm.fit_sigmoid(margins, outcomes) == pytest.approx((3, -1), abs=0.15)


def test_predicts_held_out_labels(spark, sample_dir):
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    confusion = to_multiset(held_out_df.select("quality", "predicted"))
    assert (
        confusion[0, 0] >= 5
        and confusion[0, 1] + confusion[1, 0] <= 0.05 * confusion.total()
    )


def test_model_trained_on_capped_sample_detects_repetition_in_unseen_words_and_at_end_of_text(
    spark,
):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 100)
                if doc_id % 4
                else generate_repetitive_text(doc_id)
            ),
        )
        for doc_id in range(600)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)]
    )
    model = train_quality_model(documents(spark, rows), labels_df, max_examples=200)
    texts = [
        generate_text(-1, 100),
        generate_repetitive_text(-2, "uvwxyz"),
        generate_text(-1, 5000),
        f"{generate_text(-1, 5000)} {generate_repetitive_text(-3)}",
    ]
    unseen_df = documents(spark, enumerate(texts))
    scores = sorted(model.classify(unseen_df).collect())
    assert [row.predicted for row in scores[:3]] == [1, 0, 1] and scores[
        3
    ].score < scores[2].score
    assert {row.doc_id for row in model.keep_good(unseen_df).collect()} == {
        row.doc_id for row in scores if row.predicted
    }


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = make_labels_df(
        spark,
        [
            (1, 0),
            (4, 0),
            (8, 1),
            (8, 1),
            (5, 0),
            (5, 1),
            (6, None),
            (None, 1),
            (7, 3),
            (99, 0),
        ],
    )
    model = train_quality_model(odd_docs, labels_df)
    scores = model.classify(odd_docs).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    filtered_df = model.keep_good(odd_docs)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == sum(
        row.predicted for row in scores
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(5, 1), (6, 1)], 0.75), ([(5, 0), (6, 0)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    scores_df = train_quality_model(odd_docs, make_labels_df(spark, labels)).classify(
        odd_docs
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_empty_input(spark, no_docs):
    assert (
        train_quality_model(no_docs, make_labels_df(spark, [(1, 1)]))
        .classify(no_docs)
        .collect()
        == []
    )
