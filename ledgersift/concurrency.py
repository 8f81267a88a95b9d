"""Run independent Spark actions concurrently so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run ``actions`` concurrently in the caller's job group and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, action: Callable[[K], T], keys: Iterable[K]
) -> dict[K, T]:
    """Run ``action(key)`` concurrently for every key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_in_parallel(spark, [partial(action, key) for key in keys]))
    )


def run_in_dependency_order(
    spark: SparkSession,
    dependencies: Mapping[str, Collection[str]],
    build: Callable[[str, Mapping[str, T]], T],
) -> dict[str, T]:
    """Call ``build(name, upstream_results)`` for each DAG node as soon as its dependencies are built."""
    futures: dict[str, Future[T]] = {}

    def build_when_ready(name: str) -> T:
        return build(
            name,
            {upstream: futures[upstream].result() for upstream in dependencies[name]},
        )

    with ThreadPoolExecutor(max(len(dependencies), 1)) as pool:
        for name in TopologicalSorter(dependencies).static_order():
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(build_when_ready), name
            )
        return {name: future.result() for name, future in futures.items()}


def resolve_dependencies(
    names: Iterable[str], get_dependencies: Callable[[str], Collection[str]]
) -> dict[str, Collection[str]]:
    """Build a graph of ``names`` and their transitive dependencies, mapping each node to its direct ones."""
    graph: dict[str, Collection[str]] = {}
    pending = list(names)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = get_dependencies(name)
            pending.extend(graph[name])
    return graph
