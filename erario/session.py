"""SparkSession setup and helpers for checkpointing, caching and broadcasting intermediate results."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pipeline steps and streaming micro-batches repeat the same stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing up to ten years of monthly partitions on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "120",
    # Recording the Python call site of every column expression dominates planning time for wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_ROW_LIMIT = 1_000_000

# Passed explicitly on each write, so that externally created sessions use the same compression.
PARQUET_CODEC = "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("erario").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Where it is unset, a cluster is refused, and a local session gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="erario-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/erario/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_size(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative joins these estimates multiply,
    until the big-integer arithmetic on them takes longer than the job itself.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context; lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within ``BROADCAST_ROW_LIMIT``. Assumes narrow, fixed-width rows."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROW_LIMIT else rows


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few status records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' PYTHONPATH in local mode. On a cluster, use --py-files."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).parents[1]),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, paths))
        )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
