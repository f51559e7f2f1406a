"""Submitting independent Spark jobs together.

Writes of unrelated tables are separate Spark jobs.  Submitted from a small
thread pool they run side by side, so small tables do not leave the cluster
idle while each waits for the previous one; each job is still planned and
executed by Spark as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_PARALLEL_JOBS = 4


def run_together(tasks: Mapping[str, Callable[[], T]], parallel: int = DEFAULT_PARALLEL_JOBS) -> dict[str, T]:
    """Run independent job-submitting callables concurrently; results by name.

    The first failure is raised after all started jobs finish.
    """
    if parallel <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(parallel, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
