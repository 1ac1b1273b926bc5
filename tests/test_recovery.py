"""Test that salts, chunks and row numbers are deterministic when Spark recomputes lost shuffle output."""

import pytest

from tests.compare import assert_same_rows
from tests.losses import losing_shuffles
from wakeline.canvas import queries as canvas
from wakeline.canvas import steps as canvas_steps
from wakeline.flights import queries as flights
from wakeline.flights import steps as flight_steps

JOBS = (
    canvas.event_gaps,
    canvas_steps.placements_with_session,
    flights.delay_chains,
    flight_steps.departure_log,
)


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, unfriendly_session, job
):
    expected = job(spark, awkward_dir).toArrow()
    with losing_shuffles(spark):
        assert_same_rows(job(spark, awkward_dir), expected)
