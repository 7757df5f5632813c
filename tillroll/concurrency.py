"""Submit independent Spark jobs concurrently, so small jobs can use cores that large jobs leave idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    jobs: Mapping[str, Callable[[], Result]], max_workers: int | None = None
) -> dict[str, Result]:
    """Run `jobs` in the caller's job group, at most `max_workers` at a time (all by default).

    If a job fails, its exception is raised only after all jobs have finished.
    """
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max_workers or max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inherit_context(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
