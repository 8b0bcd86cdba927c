"""Parallelism helpers for stages where Spark's size estimates understate the compute cost."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return a compute-bound stage's task count, rounded up to a multiple of the default parallelism.

    Adaptive query execution would coalesce such a stage into a few tasks because its input is small.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_work / work_per_task / cores))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. If one fails, the others finish before its exception is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_modules_by_value(*modules: ModuleType) -> None:
    """Serialize these modules' functions with the tasks that use them, so executors need not install them."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
