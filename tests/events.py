"""Helpers for reading task metrics from the Spark event log."""

import json
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the metrics of all tasks run in the block.

    The event log is written to ``folder``.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_text().splitlines())
    tasks += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def scanned_rows(tasks):
    """Return the number of rows each task read from files."""
    return [task["Input Metrics"]["Records Read"] for task in tasks]


def shuffled_rows(tasks):
    """Return the number of shuffle records each task read."""
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]


def broadcast_rows(folder):
    """Return the row count of each broadcast table, from the logs that :func:`task_metrics` wrote to ``folder``."""
    events = [
        json.loads(line)
        for log_path in folder.glob("[!.]*")
        for line in log_path.read_text().splitlines()
    ]
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes.extend(node["children"])
    metrics = [
        metric
        for node in nodes
        if node["nodeName"] == "BroadcastExchange"
        for metric in node["metrics"]
    ]
    accum_ids = {
        metric["accumulatorId"]
        for metric in metrics
        if metric["name"] == "number of output rows"
    }
    return [
        count
        for event in events
        for accum_id, count in event.get("accumUpdates", ())
        if accum_id in accum_ids
    ]
