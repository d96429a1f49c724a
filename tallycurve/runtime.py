"""Spark session setup, shared storage, and helpers for running jobs."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallycurve.sources import files

Result = TypeVar("Result")

_log = logging.getLogger(__name__)

# Applied only where the cluster has not set a value. These settings do not affect results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Packed series are small in a shuffle and large once unpacked.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Lets feeds with the same date columns share cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Whole-stage codegen fuses operators on up to 100 columns into one method. With a column per date,
# the JIT compiler spends tens of seconds on each such method and optimizes nothing else meanwhile,
# making every task on the executor several times slower. Above this limit, operators are not fused.
WIDE_ROW_DEFAULTS = {"spark.sql.codegen.maxFields": "32"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for this project's jobs."""
    builder = (
        SparkSession.builder.appName("tallycurve")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS | WIDE_ROW_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a new folder until it exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallycurve-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temp folder inside the shared folder that lasts until the application ends."""
    folder = files.join(
        get_shared_folder(spark), f"tallycurve-{purpose}-{uuid.uuid4().hex}"
    )
    files.create_temp_folder(spark, folder)
    return folder


def get_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under ``output_dir``, or under a new scratch folder if unset."""
    return files.join(output_dir or scratch_folder(spark, name), name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def repartition_across_cores(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Repartition a scan or checkpoint evenly across cores for expensive per-row processing.

    An input with at least ``per_core`` partitions per core, as any large one has, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= per_core * num_cores
        else df.repartition(num_cores)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def step(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the Spark job description for the block, and log its duration and any failure."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    except Exception:
        _log.error("%s failed after %.1f s", description, time.monotonic() - start_time)
        raise
    finally:
        sc.setJobDescription(previous_description)
    _log.info("%s took %.1f s", description, time.monotonic() - start_time)
