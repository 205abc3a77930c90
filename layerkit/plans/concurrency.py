"""Running independent Spark jobs side by side.

Spark accepts jobs from several threads of one application and schedules
their tasks together, so small table writes can fill the cores a large
one leaves idle.  Results come back in submission order; the first
failure is raised once every job has finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

#: Jobs submitted at once by one call.
MAX_CONCURRENT_JOBS = 4


def run_concurrently(jobs: Sequence[Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run each zero-argument job in a thread pool and return their results in order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
