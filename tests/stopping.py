"""Fault injection helpers that simulate job crashes and executor loss."""

import threading
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1):
    """Patch `owner.name` to raise on call number `call` (1-based) and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


@contextmanager
def losing_shuffle_files(spark, times: int = 3):
    """Unregister all shuffle output up to `times` times while the block has active Spark stages.

    Yields a list that records the active stage IDs at each simulated loss.
    """
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event, loss_events = threading.Event(), []

    def drop_shuffle_outputs() -> None:
        while len(loss_events) < times and not stop_event.wait(0.05):
            if active_stage_ids := status_tracker.getActiveStageIds():
                for storage_status in (
                    spark._jsc.sc().env().blockManager().master().getStorageStatus()
                ):
                    map_output_tracker.removeOutputsOnExecutor(
                        storage_status.blockManagerId().executorId()
                    )
                loss_events.append(active_stage_ids)
                stop_event.wait(0.4)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield loss_events
    finally:
        stop_event.set()
        thread.join()
