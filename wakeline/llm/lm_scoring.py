"""Document scoring by marginal likelihood under a unigram subword language model.

A text is modelled as its words (ASCII lower-cased) followed by an end-of-text token. Its probability is the sum over
all segmentations into pieces of an existing vocabulary. No piece spans two words, so the document lattice is a chain of
word lattices. Spark therefore runs the forward algorithm once per distinct word and sums the log-probabilities.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, log10
from sentencepiece import SentencePieceProcessor

from wakeline.functions.numbers import null_as_false, total
from wakeline.llm.batches import map_texts, iter_text_slices
from wakeline.llm.lattice import END, WORD_START, PieceModel
from wakeline.llm.word_counts import count_words, sum_over_words
from wakeline.operators.skew import spread
from wakeline.sources.scratch import materialize, workspace

# Additive smoothing constant for the word-unigram baseline.
SMOOTHING = 0.1
# Prior strength during adaptation: the vocabulary's original scores carry the weight of this many observed pieces.
PRIOR_PIECES = 1000.0

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SLICE_BYTES = 1 << 18


def load_pieces(path: str) -> PieceModel:
    """Load a SentencePiece vocabulary and normalise its scores into probabilities.

    Unigram scores are log-probabilities. BPE scores are negated ranks, which are converted using Zipf's law. The
    end-of-text token and any missing single bytes get the minimum probability, so every text can be segmented.
    """
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    regular_ids = (
        i
        for i in range(len(processor))
        if not any(is_special(i) for is_special in special_checks)
    )
    scores = {
        processor.id_to_piece(i)
        .replace(_SPACE_MARK, " ")
        .encode(): processor.get_score(i)
        for i in regular_ids
    }
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    weights = defaultdict(float)
    for rank, piece in enumerate(
        sorted(filter(_is_within_word, scores), key=scores.get, reverse=True), 1
    ):
        weights[piece.lower()] += (
            1 / rank if scores_are_ranks else math.exp(scores[piece])
        )
    fallback_pieces = filter(
        _is_within_word, [END, *(bytes([byte]) for byte in range(256))]
    )
    weights = dict.fromkeys(fallback_pieces, min(weights.values())) | weights
    total_weight = sum(weights.values())
    return PieceModel.of(
        {piece: math.log(weight / total_weight) for piece, weight in weights.items()}
    )


def fit_piece_probabilities(
    prior: PieceModel, word_counts: DataFrame, num_docs: int, passes: int
) -> PieceModel:
    """Fit piece probabilities to ``(word, count)`` rows from ``num_docs`` documents by expectation-maximisation."""
    model = prior
    for _ in range(passes):
        counts = PRIOR_PIECES * np.exp(prior.log_probs) + _compute_expected_counts(
            model, word_counts
        )
        counts[0] += num_docs
        model = replace(
            prior,
            log_probs=np.log(
                counts / counts.sum(),
                out=np.full(len(counts), -np.inf),
                where=counts > 0,
            ),
        )
    return model


def score_documents(
    docs: DataFrame,
    pieces: PieceModel,
    is_training: Column,
    passes: int = 2,
    max_broadcast_words: int = 250_000,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``score`` is the base-10 log-probability of the text. ``pieces`` is first adapted to the documents matching
    ``is_training`` for ``passes`` EM iterations; with zero passes it is used unchanged.

    The other columns describe a smoothed word-unigram baseline, whose tokens are the words plus an end-of-text token.
    ``n_known`` counts the tokens seen among the ``train_tokens`` training tokens, and ``base_score`` is the baseline
    log-probability of the text. ``max_broadcast_words`` limits the broadcast size and never affects the result.

    A null or blank text has only the end-of-text token. Duplicate rows are counted separately. Without training
    documents, no token is known and the original scores apply. Log-space sums avoid underflow on long texts and words.
    """
    is_training = null_as_false(is_training)
    num_train_docs = docs.filter(is_training).count()
    with workspace(docs.sparkSession) as materialize_temp:
        word_counts = materialize_temp(
            count_words(docs, fold_case=True, count=is_training)
        )
        num_train_words, vocab_size = word_counts.agg(
            total("count"), count_if(col("count") > 0)
        ).first()
        smoothed_total = (
            num_train_words
            + num_train_docs
            + SMOOTHING * (vocab_size + bool(num_train_docs) + 1)
        )
        word_counts = spread(word_counts, "word")
        model = fit_piece_probabilities(
            pieces, word_counts.filter(col("count") > 0), num_train_docs, passes
        )
        score_columns = {
            "known": (col("count") > 0).cast("double"),
            "base": log10((col("count") + SMOOTHING) / smoothed_total),
            "marginal": map_texts(
                "word",
                lambda words: pa.array(model.log_marginals(words)),
                "double",
                _SLICE_BYTES,
            ),
        }
        word_scores = materialize(word_counts.withColumns(score_columns), "word_scores")
    return sum_over_words(
        docs, word_scores, list(score_columns), max_broadcast_words
    ).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("known").cast("long") + int(num_train_docs > 0)).alias("n_known"),
        lit(num_train_words + num_train_docs).cast("long").alias("train_tokens"),
        (col("base") + math.log10((num_train_docs + SMOOTHING) / smoothed_total)).alias(
            "base_score"
        ),
        ((col("marginal") + model.end_log_prob) / math.log(10)).alias("score"),
    )


def _compute_expected_counts(model: PieceModel, word_counts: DataFrame) -> np.ndarray:
    """Compute expected piece counts (E-step). Each task emits, and the driver collects, at most one sum per piece."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.log_probs))
        for batch in batches:
            for rows, words in iter_text_slices(batch["word"], _SLICE_BYTES):
                counts += model.expected_uses(words, batch["count"][rows].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    sums = (
        word_counts.select("word", "count")
        .mapInArrow(aggregate_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, counts = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(piece_ids, counts, len(model.log_probs))


def _is_within_word(piece: bytes) -> bool:
    return not any(bytes([byte]).isspace() for byte in piece.removeprefix(WORD_START))
