"""Per-document token counts from flat, unindexed token files."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import materialize_result
from tallyhouse.llm.tasks import (
    Rows,
    resolve_filesystem,
    map_rows,
    repartition_for_parallelism,
)


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in the files at ``path``, which are raw arrays of ``id_type`` ids.

    Returns one row per document with ``file``, ``position`` (zero-based index in the file),
    ``start`` (token offset in the file), ``n_tokens`` (including ``end_id``) and ``terminated``.

    Files of any size are split into blocks, and each block is scanned for ``end_id`` in one
    vectorised comparison. A prefix scan over two summary values per block then gives the number of
    documents that end before each block and the end offset of the last one. Ids are never shuffled.

    Consecutive separators produce a one-token document. Ids after a file's last separator form a
    document that is not ``terminated``. A document may span any number of blocks. An empty file or
    directory yields no documents, and a file that ends with a truncated id raises an error.
    """
    block_bytes = block_tokens * np.dtype(id_type).itemsize
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    blocks = files.select("path", "length", F.explode(offsets))
    scan = partial(
        _scan_blocks, end_id=end_id, id_type=np.dtype(id_type), block_bytes=block_bytes
    )
    schema = "file string, block long, ends array<long>, open_end long"
    scanned = materialize_result(
        map_rows(repartition_for_parallelism(blocks), scan, schema)
    )

    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned.select(
        "file",
        "block",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    cumulative = summaries.select(
        "file",
        "block",
        F.zeroifnull(F.sum("n_ends").over(preceding)).alias("ended"),
        F.zeroifnull(F.max("last_end").over(preceding)).alias("resumed"),
    )
    starts = F.slice(F.concat(F.array("resumed"), "ends"), 1, F.size("ends"))
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    return (
        scanned.join(cumulative, ["file", "block"])
        .select("file", "ended", "open_end", F.posexplode(spans).alias("place", "span"))
        .select(
            "file",
            (F.col("ended") + F.col("place")).alias("position"),
            "span.start",
            (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
            (~F.col("span.end").eqNullSafe(F.col("open_end"))).alias("terminated"),
        )
    )


def _scan_blocks(
    blocks: Rows, end_id: int, id_type: np.dtype, block_bytes: int
) -> Rows:
    """Yield each block's document end offsets, in tokens from the start of the file."""
    for file, length, offset in blocks:
        if length % id_type.itemsize:
            raise ValueError(
                f"{file} does not hold whole ids of {id_type.itemsize} bytes"
            )
        filesystem, path = resolve_filesystem(file)
        with filesystem.open_input_file(path) as source:
            ids = np.frombuffer(
                source.read_at(min(block_bytes, length - offset), offset), id_type
            )
        ends = np.flatnonzero(ids == end_id) + offset // id_type.itemsize + 1
        if offset + block_bytes >= length and ids[-1] != end_id:
            unterminated_end = length // id_type.itemsize
            yield file, offset, np.append(ends, unterminated_end), unterminated_end
        else:
            yield file, offset, ends, None
