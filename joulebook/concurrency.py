"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_STEPS_SETTING = "spark.joulebook.parallelSteps"
DEFAULT_PARALLEL_STEPS = 12


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run the steps in a thread pool and return their results in input order.

    A single model fit or report runs its Spark jobs sequentially, leaving most of the cluster idle at the end of
    each job. If a step fails, pending steps are cancelled.
    """
    executor = ThreadPoolExecutor(
        int(spark.conf.get(PARALLEL_STEPS_SETTING, str(DEFAULT_PARALLEL_STEPS)))
    )
    try:
        # Each step gets its own copy of the job group and tags, because Spark mutates them during execution.
        futures = [
            executor.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        executor.shutdown(cancel_futures=True)
