"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import new_scratch_path, written

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_VALUES = 1_000_000


class Scratch:
    """Context manager that stores an operator call's tables in a new folder, deleted on exit.

    Set ``dictionaries=False`` to write tables of hashes faster, since their cardinality overflows
    Parquet's dictionary encoding.
    """

    def __init__(self, spark: SparkSession, dictionaries: bool = True):
        self._spark = spark
        self._options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        self._folder = new_scratch_path(spark, "work")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet. The result is readable until the context exits."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.options(**self._options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def counted(
        self, df: DataFrame, condition: Column | bool = True
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` with ``table``, counting rows matching ``condition`` during the write."""
        observation = Observation()
        table = self.table(
            df.observe(observation, F.count_if(F.lit(condition)).alias("rows"))
        )
        return table, observation.get["rows"]


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that an operator can return to its caller."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return written(df, codec=None)


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` so its partition count depends on data size, not on upstream task count.

    Small files are expensive: on a mounted filesystem, Hadoop without its native library spawns
    several processes from the executor for each file it writes.
    """
    return df.hint("rebalance")


def broadcast_if_small(df: DataFrame, n_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it has at most a million values."""
    n_values = df.count() * len(df.columns) if n_values is None else n_values
    return F.broadcast(df) if n_values <= _MAX_BROADCAST_VALUES else df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete a query's shuffle files as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
