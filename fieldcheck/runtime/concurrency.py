"""Submit independent Spark jobs concurrently so that large jobs do not block small ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

K = TypeVar("K")
V = TypeVar("V")

logger = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order.

    Each inherits the caller's job group and scheduler pool. If one raises, the others still
    finish before the exception is propagated.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_per_key(
    spark: SparkSession, keys: Iterable[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run the action concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


def run_per_key_isolated(
    spark: SparkSession,
    keys: Iterable[K],
    action: Callable[[K], V],
    on_error: Callable[[K, str], V],
) -> dict[K, V]:
    """Like ``run_per_key``, but log each failure and use ``on_error(key, message)`` as its result."""

    def run_with_fallback(key: K) -> V:
        try:
            return action(key)
        except Exception as error:
            logger.exception("processing %s failed", key)
            return on_error(key, f"{type(error).__name__}: {error}".splitlines()[0])

    return run_per_key(spark, keys, run_with_fallback)
