"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(*actions: Callable) -> list:
    """Run the actions in the caller's job group and scheduler pool, returning results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
