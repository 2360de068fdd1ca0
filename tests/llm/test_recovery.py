"""Test that queries return the same rows after losing shuffle output, as happens when an executor fails."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from courtbook.llm import queries
from tests.comparing import assert_same_rows


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Unregister all shuffle output whenever new jobs start, and yield the affected job IDs.

    Each job is affected only once because Spark aborts a stage after a few consecutive failures.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.001):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    spark._jsc.sc().env().executorId()
                )
                affected_job_ids.update(active_job_ids)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def get_job_stages(spark, job_ids: set[int]) -> list:
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    )
    return list(filter(None, map(status_tracker.getStageInfo, stage_ids)))


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.length_bucket_packing,
        queries.line_dedup,
        queries.jaccard_join,
        queries.source_mix,
        queries.url_filter,
        queries.suffix_dedup,
        queries.quality_classifier,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, tiny, query):
    expected = query(spark, tiny).toArrow()
    with losing_shuffles(spark) as affected_job_ids:
        actual = query(spark, tiny).toArrow()
    assert any(
        stage.currentAttemptId > 0 for stage in get_job_stages(spark, affected_job_ids)
    )
    assert_same_rows(actual, expected)
