"""Spark session setup and concurrent execution of independent steps in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These can only be set at startup. The jobs need none of the first three features, and two of them
# slow down planning for every query. The last lets Spark clean up unreferenced checkpoints.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `overrides` and the cluster's runtime config take precedence."""
    options = {**_STARTUP_CONFIG, **(overrides or {})}
    spark = SparkSession.builder.appName("shelfcast").config(map=options).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if key not in options and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    *,
    at_once: int | None = None
) -> list[Result]:
    """Run up to `at_once` independent steps at a time, so small ones do not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
