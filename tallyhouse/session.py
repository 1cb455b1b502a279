"""Spark session utilities: configuration, shared scratch space, checkpoints and parallel jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARQUET_CODEC = "zstd"
"""Unlike Spark's default codec, zstd also compresses random IDs, which dominate table size."""

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_STARTUP_SETTINGS = {
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A single run or batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_DEFAULT_SETTINGS = {
    # Joins rely on AQE to split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Streaming queries keep state for every order, which would not fit in the executor heap.
    **_ROCKSDB_SETTINGS,
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override its SQL defaults."""
    builder = SparkSession.builder.appName("tallyhouse")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def enable_skew_join(spark: SparkSession) -> None:
    """Force skew join optimisation on an externally created session, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use off-heap RocksDB state in an externally created session, keeping existing settings."""
    for key, value in _ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(
    df: DataFrame, partition_by: str | None = None, codec: str | None = PARQUET_CODEC
) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory and read it back.

    Slower than ``checkpoint`` but better for repeated joins, since reads get column pruning and
    accurate size statistics. The ``partition_by`` column moves to the end of the schema and enables
    partition pruning. If ``codec`` is None, the session's codec is used.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` on all items concurrently so that independent Spark jobs share the cluster.

    Waits for all jobs, then returns the results or raises the first error, both in input order.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def from_records(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame with one partition, so it is written as a single file."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in records] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)
