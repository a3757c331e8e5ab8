"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

import contextvars
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]], workers: int = 8
) -> list[Result]:
    """Run tasks in a thread pool and return their results in submission order.

    If a task fails, queued tasks are skipped and running tasks finish before the error is raised.
    """
    failed = threading.Event()

    def run_task(task: Callable[[], Result]) -> Result | None:
        if failed.is_set():
            return None
        try:
            return task()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(run_task),
                task,
            )
            for task in tasks
        ]
    return [future.result() for future in futures]
