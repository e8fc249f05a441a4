"""Test that operators that shuffle return the same rows when all shuffle output is repeatedly lost mid-query."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from touchline.llm.queries import near_duplicate_groups, shuffled_shards, source_mix
from tests.support.compare import collect_sorted_rows

JOBS_BETWEEN_EXECUTOR_LOSSES = 4


def lose_the_machine_repeatedly(spark, done: Event) -> int:
    """Repeatedly report a lost worker to the DAG scheduler, as a cluster manager would. Return the loss count."""
    sc = spark.sparkContext
    loss_count = 0
    last_job_id = -JOBS_BETWEEN_EXECUTOR_LOSSES
    host = (
        sc._jvm.org.apache.spark.SparkEnv.get().blockManager().blockManagerId().host()
    )
    while not done.wait(0.05):
        job_id = max(sc.statusTracker().getActiveJobsIds(), default=last_job_id)
        if job_id >= last_job_id + JOBS_BETWEEN_EXECUTOR_LOSSES:
            sc._jsc.sc().dagScheduler().workerRemoved("worker", host, "lost on purpose")
            loss_count, last_job_id = loss_count + 1, job_id
    return loss_count


@pytest.mark.parametrize("query", [shuffled_shards, source_mix, near_duplicate_groups])
def test_results_are_unchanged_after_shuffle_output_loss(spark, tables, query):
    expected = collect_sorted_rows(query(spark, tables))
    done = Event()
    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(lose_the_machine_repeatedly, spark, done)
        try:
            actual = collect_sorted_rows(query(spark, tables))
        finally:
            done.set()
    assert loss_count_future.result() > 1 and actual == expected
