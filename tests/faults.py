"""Fault injection helpers that simulate executor loss and job failures between writes."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from bomlens.sources.journal import Journal


@contextmanager
def stopped_before(journal: str, part: str = "") -> Iterator[None]:
    """Inject and expect a failure when a part prefixed with `part` is appended to the directory named `journal`."""
    original_append = Journal.append

    def append_or_fail(self, name, df):
        if self.path.endswith("/" + journal) and name.startswith(part):
            raise OSError("made-up outage")
        return original_append(self, name, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Journal, "append", append_or_fail)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per job that reads a shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                if len(status_tracker.getJobInfo(job_id).stageIds) > 1:
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_job_ids.add(job_id)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert affected_job_ids
