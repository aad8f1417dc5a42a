"""Test that operators return the same results when shuffle output is lost mid-job."""

import threading
from contextlib import contextmanager

from riskloom.llm import queries
from tests.llm.corpora import row_multiset, generate_text

SHUFFLING_REPORTS = [
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.source_mix,
    queries.packed_pieces,
]


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output during every third job.

    Yields the IDs of the affected jobs.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            if (
                target_job_ids := {
                    job_id for job_id in tracker.getActiveJobsIds() if job_id % 3 == 0
                }
                - affected_job_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(target_job_ids)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def retried_stages(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    }
    return [
        stage
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.currentAttemptId
    ]


def test_results_are_unchanged_after_stage_retries(spark, folder_of):
    rows = [
        (i, generate_text(i % 20, 100 + i // 40), "en", f"src{i % 3}")
        for i in range(120)
    ]
    input_dir = folder_of(rows)
    baselines = [row_multiset(report(spark, input_dir)) for report in SHUFFLING_REPORTS]
    with losing_shuffle_output(spark) as affected_job_ids:
        for report, expected in zip(SHUFFLING_REPORTS, baselines):
            assert row_multiset(report(spark, input_dir)) == expected, report.__name__
    assert retried_stages(spark, affected_job_ids)
