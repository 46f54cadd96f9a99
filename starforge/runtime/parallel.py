"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run `funcs` concurrently in the caller's job group and return their results in order.

    If one fails, its exception is raised only after the others have finished.
    """
    if len(funcs) < 2:
        return [func() for func in funcs]
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
    return [future.result() for future in futures]


def map_parallel(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `func` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_parallel(spark, *(partial(func, item) for item in items)))
    )


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Cache `func` by its arguments. Concurrent callers wait for one call and share its result."""
    locks, cached_func = {}, cache(func)

    def wrapper(*args) -> Result:
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper
