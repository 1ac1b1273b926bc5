"""Fault injection that simulates executor loss by dropping shuffle output while jobs run."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.settings import configured

# Use more tasks than cores so that some read a shuffle before part of it is lost and others read it afterwards.
MULTI_WAVE_CONF = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark):
    """Unregister a third of each completed shuffle's map outputs while later stages run.

    Fault injection races with the job. If the job finishes before any output is dropped, the test is skipped as inconclusive.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()
    running_stages = sc.dagScheduler().runningStages()
    baseline_id = sc.newShuffleId()
    dropped_ids = set()
    stop_event = Event()

    def drop_map_outputs():
        while not stop_event.wait(0.01):
            if running_stages.isEmpty():
                continue
            for shuffle_id in (
                set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))
                - dropped_ids
            ):
                missing = (
                    tracker.findMissingPartitions(shuffle_id)
                    if shuffle_id > baseline_id
                    else None
                )
                if (
                    missing is not None
                    and missing.isDefined()
                    and missing.get().isEmpty()
                ):
                    dropped_ids.add(shuffle_id)
                    for map_index in range(
                        0, tracker.getNumAvailableOutputs(shuffle_id), 3
                    ):
                        tracker.unregisterMapOutput(
                            shuffle_id, map_index, shuffle_server_id
                        )

    with configured(spark, MULTI_WAVE_CONF), ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    if not dropped_ids:
        pytest.skip("the job ended before any shuffle output was lost")
