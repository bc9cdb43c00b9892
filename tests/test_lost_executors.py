"""Test that jobs that salt, sample or iterate return the same result when lost shuffle output is recomputed."""

import threading
from contextlib import contextmanager

import pytest

from ledgerhouse.plans import queries as warehouse
from ledgerhouse.reports import queries as reports
from tests.comparing import assert_same_rows, defined
from tests.conftest import low_slicing_threshold_spark


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output from each completed shuffle."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    first_shuffle_id = context.newShuffleId()
    stop_event = threading.Event()
    lost_ids = set()
    recomputed_ids = set()

    def remove_map_outputs():
        while not stop_event.wait(0.002):
            for shuffle_id in (
                set(
                    range(first_shuffle_id, max(lost_ids, default=first_shuffle_id) + 8)
                )
                - recomputed_ids
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isEmpty() or status.get().findMissingPartitions().nonEmpty():
                    continue
                if shuffle_id in lost_ids:
                    recomputed_ids.add(shuffle_id)
                else:
                    status.get().removeMapOutput(
                        0, status.get().mapStatuses()[0].location()
                    )
                    lost_ids.add(shuffle_id)

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield recomputed_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [
        warehouse.fact_transactions,
        warehouse.mart_loan_portfolio,
        reports.account_velocity,
        reports.linked_customers,
    ],
)
def test_shuffle_recomputation_preserves_results(spark, banks, job):
    session = low_slicing_threshold_spark(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_output(spark) as recomputed_ids:
        actual = job(session, banks["awkward"]).toArrow()
    assert recomputed_ids
    assert_same_rows(actual, defined(job.__name__, banks["awkward"]))
