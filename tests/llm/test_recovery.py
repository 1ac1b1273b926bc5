"""Test that every corpus job returns the same rows when Spark recomputes lost shuffle output."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import to_multiset
from tests.losses import losing_shuffles
from wakeline.llm import queries

# The fingerprinting job is excluded because it has no shuffle.
JOBS = [
    job
    for job in (*queries.JOBS, corpus_pipeline.run)
    if job is not queries.document_fingerprints
]


def to_rounded_multiset(df):
    return to_multiset(
        df.withColumns(
            {name: F.round(name, 4) for name, dtype in df.dtypes if dtype == "double"}
        )
    )


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    baseline = to_rounded_multiset(job(spark, data_dir))
    with losing_shuffles(spark):
        assert to_rounded_multiset(job(spark, data_dir)) == baseline
