"""Document quality classifier: an SVM over binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

Spark draws a bounded sample of the labelled documents and extracts features. The full model and its cross-validation
folds are fitted in parallel tasks. The model has a fixed size and scores each full text without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wakeline.llm.batches import to_list_array, map_texts
from wakeline.llm.ngrams import BUCKETS, extract_ngram_features
from wakeline.llm.svm import NaiveBayesSvm, fit_sigmoid, sigmoid
from wakeline.sources.scratch import Materializer, workspace

# Favour recall: dropping a good document is assumed to cost more than keeping a bad one.
MIN_SCORE = 0.3
CALIBRATION_FOLDS = 3

_NO_FOLD = -1
_FIT_SCHEMA = "left_out int, margins array<double>, good array<boolean>, svm binary"


@dataclass(frozen=True)
class QualityModel:
    """A fitted SVM with a sigmoid calibration that maps its margins to probabilities."""

    svm: NaiveBayesSvm
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. All texts without tokens, including null, get the same score."""

        def score_batch(texts: pa.LargeBinaryArray) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.slope
                    * self.svm.margins(*extract_ngram_features(texts), len(texts))
                    + self.intercept
                )
            )

        return map_texts(text, score_batch, "double")

    def classify(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` for every row; ``predicted`` is 1 if ``score >= min_score``, else 0."""
        scored = docs.select("doc_id", self.score("text").alias("score"))
        return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to the rows that :meth:`classify` predicts to be good, leaving their columns unchanged."""
        return docs.filter(self.score("text") >= min_score)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, cost: float = 1.0
) -> QualityModel:
    """Train on a hash-based sample of at most ``max_examples`` documents labelled in ``labels(doc_id, quality)``.

    Labels are 1 for good and 0 for bad. Other values, conflicting labels, null ids and labels without a document are
    ignored, and ids are deduplicated. The sigmoid is calibrated on out-of-fold margins. If either class is missing,
    every text scores the smoothed fraction of good examples, which is 0.5 when there are no examples at all.
    """
    with workspace(docs.sparkSession) as materialize_temp:
        folds = explode(sequence(lit(_NO_FOLD), lit(CALIBRATION_FOLDS - 1)))
        replicated = _sample_examples(
            docs, labels, max_examples, materialize_temp
        ).withColumn("left_out", folds)
        replicated = replicated.repartitionById(CALIBRATION_FOLDS + 1, "left_out")
        fits = sorted(
            replicated.groupBy("left_out")
            .applyInArrow(lambda table: _fit_fold(table, cost), _FIT_SCHEMA)
            .collect()
        )
    num_good, num_bad = (
        fits[0].good.count(label) if fits else 0 for label in (True, False)
    )
    if not num_good or not num_bad:
        return QualityModel(
            NaiveBayesSvm(*np.zeros((2, BUCKETS)), 0.0),
            0.0,
            np.log((num_good + 1) / (num_bad + 1)),
        )
    # Fall back to in-sample margins when a class has fewer examples than there are folds.
    calibration_fits = (
        fits[1:] if min(num_good, num_bad) >= CALIBRATION_FOLDS else fits[:1]
    )
    sigmoid_params = fit_sigmoid(
        *(
            np.concatenate([fit[column] for fit in calibration_fits])
            for column in ("margins", "good")
        )
    )
    return QualityModel(NaiveBayesSvm.from_bytes(fits[0].svm), *sigmoid_params)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int, materialize_temp: Materializer
) -> DataFrame:
    """Sample at most ``sample_size`` rows of ``(doc_id, good, fold, buckets)``, with folds stratified by label."""

    def extract_features(texts: pa.LargeBinaryArray) -> pa.Array:
        text_ids, buckets = extract_ngram_features(texts)
        return to_list_array(
            buckets, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
    )
    valid_labels = materialize_temp(
        valid_labels.filter(col("good").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    # Downsample first so that each task does not send `sample_size` rows to the single task that applies the limit.
    candidates = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(max(1, valid_labels.count()))) < 2 * sample_size
    )
    fold = (
        row_number().over(Window.partitionBy("good").orderBy("doc_id"))
        % CALIBRATION_FOLDS
    )
    sample = (
        candidates.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
        .withColumn("fold", fold)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("buckets", map_texts("text", extract_features, "array<int>"))
        .groupBy(*sample.columns)
        .agg(F.max("buckets").alias("buckets"))
    )


def _fit_fold(table: pa.Table, cost: float) -> pa.Table:
    """Fit with fold ``left_out`` held out and return its margins. For ``_NO_FOLD``, return all margins and the SVM."""
    order = table["doc_id"].to_numpy().argsort()
    held_out_fold = table["left_out"][0].as_py()
    examples, labels, folds = (
        table[name].to_numpy()[order] for name in ("buckets", "good", "fold")
    )
    labels = labels == 1
    train_mask = folds != held_out_fold
    svm = NaiveBayesSvm.fit(examples[train_mask], labels[train_mask], BUCKETS, cost)
    eval_mask, svm_bytes = (
        (train_mask, svm.to_bytes())
        if held_out_fold == _NO_FOLD
        else (~train_mask, b"")
    )
    margins = np.array(
        [
            svm.margins(np.zeros_like(buckets), buckets, 1)[0]
            for buckets in examples[eval_mask]
        ]
    )
    return pa.table(
        {
            "left_out": table["left_out"][:1],
            "margins": [margins],
            "good": [labels[eval_mask]],
            "svm": [svm_bytes],
        }
    )
