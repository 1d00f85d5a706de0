"""Run Spark actions concurrently so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


class ActionPool(ThreadPoolExecutor):
    """Thread pool whose Spark actions inherit the caller's job group so cancellation propagates."""

    def __init__(self, spark: SparkSession, actions: int = MAX_CONCURRENT_ACTIONS):
        super().__init__(max_workers=actions, thread_name_prefix="creaseline")
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args, **kwargs
    ) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )

    def __exit__(self, error_type, error, traceback) -> None:
        self.shutdown(cancel_futures=error is not None)


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each item concurrently and return the results keyed by item."""
    with ActionPool(spark) as pool:
        futures = {item: pool.submit(action, item) for item in items}
        return {item: future.result() for item, future in futures.items()}


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run distinct actions concurrently and return their results in input order."""
    return list(parallel_map(spark, lambda action: action(), actions).values())
