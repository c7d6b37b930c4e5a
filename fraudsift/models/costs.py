"""Measure the cost of a fit independently of fits that share its statistics or run concurrently."""

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

_active_cost_tracker: ContextVar["Bill | None"] = ContextVar("open bill", default=None)

# Compute time in seconds of each shared result used in the current context, keyed by name.
_used_result_timings: ContextVar[dict[str, float] | None] = ContextVar(
    "used results", default=None
)


class Bill:
    """Tracks the ``seconds`` a ``with`` block would take in isolation, excluding Spark overhead.

    The total is this thread's CPU time, plus the CPU time of its passes' tasks divided by their
    parallelism, plus the full compute time of every shared result it uses, even on a cache hit.
    """

    def __init__(self, spark: SparkSession):
        self.cores = spark.sparkContext.defaultParallelism
        self.task_seconds = spark.sparkContext.accumulator(0.0)
        self.seconds = 0.0

    def __enter__(self) -> "Bill":
        self._tokens = _active_cost_tracker.set(self), _used_result_timings.set({})
        self._started = time.thread_time()
        return self

    def __exit__(self, *exc_info: object) -> None:
        thread_seconds = time.thread_time() - self._started
        self.seconds = (
            thread_seconds
            + self.task_seconds.value
            + sum(_used_result_timings.get().values())
        )
        for token in self._tokens:
            token.var.reset(token)


def track_task_cpu_time(
    task_fn: Callable[[Iterable], Iterator], n_tasks: int
) -> Callable[[Iterable], Iterator]:
    """Wrap a task function so that it reports its CPU time to the active cost tracker, if any."""
    if (tracker := _active_cost_tracker.get()) is None:
        return task_fn
    accumulator = tracker.task_seconds
    parallelism = min(n_tasks, tracker.cores)

    def run_timed(inputs: Iterable) -> Iterator:
        start_time = time.thread_time()
        yield from task_fn(inputs)
        accumulator.add((time.thread_time() - start_time) / parallelism)

    return run_timed


class SharedResultCache:
    """A thread-safe cache that computes each named result once and records its compute time."""

    def __init__(self):
        self._results: dict[str, tuple[object, dict[str, float]]] = {}
        self._locks: dict[str, threading.Lock] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._results

    def once(self, name: str, compute_fn: Callable[[], T]) -> T:
        """Return the named result, computing it on first use.

        Its compute time and that of its dependencies are reported to the active cost tracker.
        """
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = self._with_costs(name, compute_fn)
        result, timings = self._results[name]
        if (used_timings := _used_result_timings.get()) is not None:
            used_timings.update(timings)
        return result

    def pop(self, name: str) -> object:
        """Remove a result from the cache and return it."""
        return self._results.pop(name)[0]

    def _with_costs(
        self, name: str, compute_fn: Callable[[], T]
    ) -> tuple[T, dict[str, float]]:
        timings, already_cached = {}, set(self._results)
        token = _used_result_timings.set(timings)
        start_time = time.perf_counter()
        try:
            result = compute_fn()
        finally:
            _used_result_timings.reset(token)
        nested_seconds = sum(
            seconds
            for dependency, seconds in timings.items()
            if dependency not in already_cached
        )
        return result, timings | {
            name: max(0.0, time.perf_counter() - start_time - nested_seconds)
        }
