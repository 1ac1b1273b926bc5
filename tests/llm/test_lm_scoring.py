import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.events import shuffled_rows, task_metrics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_tokenizer_path,
    split_into_words,
)
from tests.rows import nulls_first, collect_sorted
from tests.settings import configured
from wakeline.llm import lattice, queries
from wakeline.llm.corpus import is_held_out, read_documents
from wakeline.llm.lattice import PieceModel
from wakeline.llm.lm_scoring import load_pieces, score_documents

PIECE_PROBABILITIES = {
    "": 0.05,
    " ": 0.2,
    "a": 0.2,
    "b": 0.15,
    " a": 0.1,
    "ab": 0.1,
    "bb": 0.05,
    "abab": 0.1,
    " bab": 0.05,
}
TOY_MODEL = PieceModel.of(
    {piece.encode(): math.log(prob) for piece, prob in PIECE_PROBABILITIES.items()}
)
WORDS = st.lists(st.text("ab", min_size=1, max_size=9), max_size=5)


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(get_tokenizer_path(queries.PIECES_FILE))


def enumerate_segmentations(text):
    """Return every segmentation of ``text`` into pieces, paired with its probability."""
    if not text:
        return [((), 1.0)]
    prefixes = [
        piece for piece in PIECE_PROBABILITIES if piece and text.startswith(piece)
    ]
    return [
        ((p, *rest), PIECE_PROBABILITIES[p] * prob)
        for p in prefixes
        for rest, prob in enumerate_segmentations(text[len(p) :])
    ]


def marginal_probability(text):
    return sum(prob for _, prob in enumerate_segmentations(text))


def to_binary_array(words):
    return pa.array([word.encode() for word in words], pa.large_binary())


@settings(deadline=None)
@given(WORDS)
def test_forward_algorithm_sums_over_all_segmentations(words):
    assert np.exp(TOY_MODEL.log_marginals(to_binary_array(words))) == pytest.approx(
        [marginal_probability(" " + word) for word in words]
    )


@settings(deadline=None)
@given(WORDS)
def test_expected_counts_are_weighted_over_all_segmentations(words):
    expected = Counter()
    for count, word in enumerate(words, 1):
        for path, prob in enumerate_segmentations(" " + word):
            for piece in path:
                expected[piece] += count * prob / marginal_probability(" " + word)
    actual = TOY_MODEL.expected_uses(
        to_binary_array(words), np.arange(1, len(words) + 1)
    )[np.isfinite(TOY_MODEL.log_probs)]
    assert actual == pytest.approx(
        [expected[piece] for piece in sorted(sorted(PIECE_PROBABILITIES), key=len)]
    )


@pytest.mark.parametrize("lockstep_bytes", [0, 3, lattice.MAX_LOCKSTEP_BYTES])
@pytest.mark.parametrize(
    "word",
    ["b" * 150, "ab" * 80, "aab" * 50, "abababb" * 20],
    ids=lambda word: word[:7],
)
def test_long_words_match_reference_forward_backward(monkeypatch, word, lockstep_bytes):
    def compute_forward_probs(text, probs):
        alpha = [1.0]
        for end in range(1, len(text) + 1):
            alpha.append(
                sum(
                    alpha[-len(p)] * prob
                    for p, prob in probs.items()
                    if p and text[:end].endswith(p)
                )
            )
        return alpha

    text = " " + word
    forward = compute_forward_probs(text, PIECE_PROBABILITIES)
    backward = compute_forward_probs(
        text[::-1], {piece[::-1]: prob for piece, prob in PIECE_PROBABILITIES.items()}
    )[::-1]
    unnormalized_counts = [
        sum(
            forward[pos] * PIECE_PROBABILITIES[p] * backward[pos + len(p)]
            for pos in range(len(text))
            if p and text.startswith(p, pos)
        )
        for p in sorted(sorted(PIECE_PROBABILITIES), key=len)
    ]
    monkeypatch.setattr(lattice, "MAX_LOCKSTEP_BYTES", lockstep_bytes)
    assert TOY_MODEL.log_marginals(to_binary_array([word, word])) == pytest.approx(
        [math.log(forward[-1])] * 2
    )
    actual = TOY_MODEL.expected_uses(to_binary_array([word]), np.ones(1))[
        np.isfinite(TOY_MODEL.log_probs)
    ]
    assert actual == pytest.approx(np.array(unnormalized_counts) / forward[-1])


def test_unsegmentable_word_does_not_affect_adjacent_words():
    assert np.exp(
        TOY_MODEL.log_marginals(to_binary_array(["a", "acb", "b"]))
    ) == pytest.approx([marginal_probability(" a"), 0, marginal_probability(" b")])


def test_document_score_marginalizes_over_full_lattice(spark):
    docs = documents(spark, [(1, "ABab\n bab  a"), (2, None)])
    scores = [
        row[-1]
        for row in collect_sorted(score_documents(docs, TOY_MODEL, lit(True), passes=0))
    ]
    assert scores == pytest.approx(
        np.log10(
            [
                marginal_probability(" abab bab a") * PIECE_PROBABILITIES[""],
                PIECE_PROBABILITIES[""],
            ]
        )
    )


def test_vocabulary_probabilities_sum_to_one(pieces):
    assert np.exp(pieces.log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("frequent_words", "trained_ids"),
    [(0, (5, 8, 1)), (300, (8, -(2**63))), (10**6, (99,))],
)
def test_edge_case_scores_match_reference_implementation(
    odd_docs, pieces, frequent_words, trained_ids
):
    counts = Counter(
        token
        for i, text, *_ in EDGE_CASE_ROWS
        if i in trained_ids
        for token in [*split_into_words(text), None]
    )
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_counts = np.array(
            [counts[token] for token in [*split_into_words(text), None]]
        )
        baseline_score = np.log10(
            (token_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        score = (
            pieces.log_marginals(to_binary_array(split_into_words(text))).sum()
            + pieces.end_log_prob
        ) / math.log(10)
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                baseline_score,
                score,
            )
        )
    actual = collect_sorted(
        score_documents(
            odd_docs, pieces, col("doc_id").isin(*trained_ids), 0, frequent_words
        )
    )
    expected.sort(key=nulls_first)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_adaptation_improves_held_out_scores_without_data_leakage(
    spark, sample_dir, pieces
):
    docs = read_documents(spark, sample_dir)
    held_out = is_held_out(queries.LANGUAGE_MODEL_FOLDS)
    adapted_df = queries.document_likelihoods(spark, sample_dir)
    unadapted_df = score_documents(docs, pieces, ~held_out, passes=0)
    adapted_score, unadapted_score = (
        df.filter(held_out).agg(F.sum("score")).first()[0]
        for df in (adapted_df, unadapted_df)
    )
    assert 0.8 * unadapted_score < adapted_score < 0
    train_only_rows = collect_sorted(
        score_documents(docs.filter(~held_out), pieces, lit(True))
    )
    assert collect_sorted(adapted_df.filter(~held_out).drop("held_out")) == [
        pytest.approx(row, rel=1e-9) for row in train_only_rows
    ]


def test_adaptation_handles_edge_cases_and_empty_input(odd_docs, no_docs, pieces):
    scores = [
        row.score
        for row in score_documents(odd_docs, pieces, col("doc_id") > 7).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 for score in scores
    )
    assert score_documents(no_docs, pieces, lit(True)).collect() == []


def test_frequent_word_over_length_limit_does_not_cause_shuffle_skew(spark, tmp_path):
    text = when(col("id") % 3 == 0, "ab" * 40).otherwise("a b")
    docs = spark.range(45_000, numPartitions=16).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    high_parallelism_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "16",
    }
    with configured(spark, high_parallelism_conf), task_metrics(
        spark, tmp_path
    ) as tasks:
        scores = collect_sorted(
            score_documents(docs, TOY_MODEL, lit(True), passes=0)
            .groupBy("score")
            .count()
        )
    long_word_score = (
        TOY_MODEL.log_marginals(to_binary_array(["ab" * 40]))[0]
        + TOY_MODEL.end_log_prob
    ) / math.log(10)
    assert (
        scores[0] == (pytest.approx(long_word_score), 15_000) and scores[1][1] == 30_000
    )
    assert max(shuffled_rows(tasks)) < 5_000
