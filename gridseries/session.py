"""Create a Spark session and run independent jobs on it concurrently."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

LOG = logging.getLogger("gridseries")
MAX_CONCURRENT_JOBS = 16

# These settings are optional and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# The JVM does not JIT-compile methods larger than this many bytes, which codegen for wide tables exceeds.
_HUGE_METHOD_LIMIT_CONFIG = ("spark.sql.codegen.hugeMethodLimit", "8000")


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("gridseries")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_for_wide_tables(spark: SparkSession) -> None:
    """Cap the codegen method size at the JVM's JIT compilation limit, unless already configured."""
    config_key, limit = _HUGE_METHOD_LIMIT_CONFIG
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, limit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling that group cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run background actions, such as writing rejected rows, during the block. Their errors propagate on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
        for future in futures:
            future.result()
