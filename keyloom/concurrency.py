"""Run independent Spark actions concurrently to avoid idle executors."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_background_tasks: ContextVar[tuple[Future, ...]] = ContextVar("side_steps", default=())


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``step`` concurrently to a small number of items, such as tables, and return results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, step: Callable[[], object]) -> Iterator[None]:
    """Run ``step`` in a background thread. Table writes in the ``with`` block commit only after it succeeds."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        token = _background_tasks.set((*_background_tasks.get(), future))
        try:
            yield
        finally:
            _background_tasks.reset(token)
    future.result()


def wait_for_background_tasks() -> None:
    """Wait for tasks from enclosing ``alongside`` blocks and propagate their errors. Called by every commit."""
    for future in _background_tasks.get():
        future.result()
