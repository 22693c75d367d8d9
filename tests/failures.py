"""Simulate worker loss in a local Spark session, which has no real workers."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

# Inject at most one failure per job, so no stage exhausts its retries.
_JOBS_BETWEEN_FAILURES = 3


@contextmanager
def losing_workers(spark):
    """Repeatedly notify the scheduler that all shuffle files are lost while the block runs."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_failures():
        num_failures = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.02):
            if (
                job_count := scheduler.numTotalJobs()
            ) >= last_job_count + _JOBS_BETWEEN_FAILURES:
                scheduler.workerRemoved("worker", host, "made up for the test")
                num_failures = num_failures + 1
                last_job_count = job_count
        return num_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        assert future.result(), "the block ended before any worker was lost"
