"""Context managers that temporarily override Spark session config and library thresholds."""

from contextlib import contextmanager

import pytest


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def unfriendly(spark):
    """Use a time zone with a DST change during the canvas event, disable auto-broadcast joins and lower skew thresholds."""
    settings = {
        "spark.sql.session.timeZone": "America/Mexico_City",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("wakeline.operators.skew.HARMLESS_ROWS", 60)
        patch.setattr("wakeline.operators.skew.HOT_PARTITION_SHARE", 0)
        patch.setattr("wakeline.operators.sequences.COPIES_PER_BLOCK", 7)
        patch.setattr("wakeline.flights.buffers.LEGS_PER_CHUNK", 3)
        patch.setattr("wakeline.operators.similar_sets.OWNERS_PER_BLOCK", 2)
        patch.setattr("wakeline.operators.similar_sets.MAX_UNCROWDED", 2)
        yield
