"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group and tags, so they can be cancelled together."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_JOBS)
        self._spark = spark

    def start(self, job: Callable[..., Result], *args) -> Future[Result]:
        return self.submit(
            copy_context().run, inheritable_thread_target(self._spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run jobs concurrently. Failures are raised only after all jobs finish, so no writes are still in progress."""
    with JobPool(spark) as pool:
        futures = {name: pool.start(job) for name, job in jobs.items()}
    return {name: future.result() for name, future in futures.items()}
