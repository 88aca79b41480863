"""Spark session configuration and helpers for running jobs on the cluster."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event, Lock

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Keep the last value for duplicate JSON keys, as other parsers do. By default, Spark rejects such input.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every call ID, so use RocksDB to let it grow beyond available memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterations and repeated runs reuse generated code, but the codegen cache defaults to only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "ownerline") -> SparkSession.Builder:
    """A builder with the recommended settings. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness to an existing session. Jobs that read responses call this first."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for small but compute-heavy rows, which Spark would otherwise pack into few partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_in_worker_pool(
    spark: SparkSession,
    run_job: Callable[[int, int], object],
    num_jobs: int,
    num_workers: int,
) -> None:
    """Call ``run_job(job_index, worker_id)`` for each Spark job. Each worker thread takes the next job when idle.

    After a failure or an interrupt, pending jobs are not started.
    """
    pending_jobs = iter(range(num_jobs))
    lock = Lock()
    stop_event = Event()

    def get_next_job() -> int | None:
        with lock:
            return None if stop_event.is_set() else next(pending_jobs, None)

    def run_worker(worker_id: int) -> None:
        try:
            while (job_index := get_next_job()) is not None:
                run_job(job_index, worker_id)
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(num_workers) as pool:
        try:
            for future in [
                pool.submit(inheritable_thread_target(spark)(run_worker), worker_id)
                for worker_id in range(num_workers)
            ]:
                future.result()
        finally:
            stop_event.set()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization, and return their results."""
    results = [None] * len(actions)

    def run_action(index: int, worker_id: int) -> None:
        results[index] = actions[index]()

    run_in_worker_pool(spark, run_action, len(actions), len(actions))
    return results


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
