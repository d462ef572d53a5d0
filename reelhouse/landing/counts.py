"""How many rows a write has written, without reading them back."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

WRITTEN_ROWS = "number of output rows"


def rows_written(spark: SparkSession, write: Callable[[], None]) -> int | None:
    """Run ``write``, one write of files, and return the rows in them.

    Each task reports its rows when it commits its files, so those of failed
    and repeated attempts don't count.  Spark adds them up as a metric of the
    write, found by the job description it ran under.  None if Spark no longer
    has that metric, as after thousands of other queries at the same time."""
    sc = spark.sparkContext
    name, before = f"write {uuid.uuid4().hex}", sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(name)
    try:
        write()
    finally:
        sc.setJobDescription(before)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    runs = store.executionsList()
    for run in (runs.apply(i) for i in reversed(range(runs.size()))):
        if run.description() == name:
            values, nodes = store.executionMetrics(run.executionId()), store.planGraph(run.executionId()).allNodes()
            for node in (nodes.apply(i) for i in range(nodes.size())):
                metrics = [node.metrics().apply(i) for i in range(node.metrics().size())]
                for metric in metrics if node.name().startswith("Execute Insert") else []:
                    if metric.name() == WRITTEN_ROWS and values.contains(metric.accumulatorId()):
                        return int(values.apply(metric.accumulatorId()).replace(",", ""))
    return None
