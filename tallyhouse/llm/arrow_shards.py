"""Read and write token ids as Arrow IPC stream files of fixed-length sequences.

A folder contains ``shards`` and a Parquet table, ``manifest``, that lists them. Shard columns are:

- ``input_ids``, a fixed-size list of unsigned integers: the documents' concatenated token ids;
- ``attention_mask``, a fixed-size list of booleans, false for padding in a shard's last row;
- ``doc_ids`` and ``doc_ends``, the documents that end in the row and their exclusive end offsets.

Each task attempt writes uniquely named files, and the manifest lists only those from successful
attempts. Executor loss can therefore leave orphaned files, but never missing or duplicate data.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.scratch import Scratch
from tallyhouse.llm.tasks import (
    Rows,
    resolve_filesystem,
    map_rows,
    repartition_for_parallelism,
)
from tallyhouse.llm.tokenizer import ID_TYPE, load_encoder
from tallyhouse.operators.ranking import range_partition, with_running_sums
from tallyhouse.sources.files import FileSystem

_BATCH_SEQUENCES = 256


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 25,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    Returns the manifest: each shard's ``file``, ``first_doc_id``, ``n_documents``, ``n_tokens``
    and ``n_sequences``, plus its global offsets ``first_token`` and ``first_sequence``. A shard is
    closed after the document that reaches ``shard_tokens``. Token ids are uint16 if they all fit.

    Null or empty text encodes to just ``end_id``, rows are deduplicated by ``doc_id``, and empty
    input produces an empty manifest. Raises ``FileExistsError`` if the manifest already exists.
    """
    spark = docs.sparkSession
    manifest_path = f"{folder}/manifest"
    if FileSystem(spark, folder).exists(manifest_path):
        raise FileExistsError(manifest_path)

    def write_partition(texts: Rows) -> Rows:
        encoder = load_encoder(vocabulary)
        id_type = (
            np.uint16
            if max(encoder.vocabulary_size - 1, end_id) < 1 << 16
            else np.uint32
        )
        encoded = encoder.encode_all(texts, end_id)
        for first_doc in encoded:
            file_name = f"{first_doc[0]:020d}-{uuid.uuid4().hex}.arrows"
            with _ShardWriter(
                f"{folder}/shards/{file_name}", id_type, sequence_length
            ) as writer:
                for doc_id, token_ids in chain([first_doc], encoded):
                    writer.add(doc_id, token_ids.astype(id_type))
                    if writer.n_tokens >= shard_tokens:
                        break
            yield file_name, first_doc[
                0
            ], writer.n_documents, writer.n_tokens, writer.n_sequences

    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    schema = "file string, first_doc_id long, n_documents long, n_tokens long, n_sequences long"
    with Scratch(spark) as scratch:
        shards = range_partition(
            scratch.table(map_rows(sorted_docs, write_partition, schema)),
            ["first_doc_id"],
        )
        size_cols = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
        start_offsets = {
            offset_col: F.col(offset_col) - F.col(size_col)
            for offset_col, size_col in size_cols.items()
        }
        manifest_df = with_running_sums(
            shards, ["first_doc_id"], **size_cols
        ).withColumns(start_offsets)
        manifest_df.drop("slice").write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, including the end-of-document token.
    """
    shards = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_rows(
        repartition_for_parallelism(shards),
        partial(_read_shards, folder=folder),
        schema,
    )


class Shard:
    """Random-access reader for one shard's sequences, for a training process or a Spark task.

    Files on a mounted disk are memory-mapped, so opening one reads only the batch headers and
    ``input_ids`` is a zero-copy view. Files in remote storage are fetched in full.
    """

    def __init__(self, path: str):
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_file(fs_path) as source:
            self._batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's ``input_ids`` and ``attention_mask``."""
        if number < 0:
            raise IndexError(number)
        batch = self._batches[number // _BATCH_SEQUENCES]
        row = number % _BATCH_SEQUENCES
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's id and token ids, in stored order."""
        pending_chunks = []
        for batch in self._batches:
            input_ids = batch["input_ids"]
            doc_ends = batch["doc_ends"]
            row_indices = doc_ends.value_parent_indices().to_numpy()
            end_offsets = (
                row_indices * input_ids.type.list_size + doc_ends.flatten().to_numpy()
            )
            *final_chunks, remainder = np.split(
                input_ids.flatten().to_numpy(), end_offsets
            )
            for doc_id, final_chunk in zip(
                batch["doc_ids"].flatten().to_pylist(), final_chunks
            ):
                yield doc_id, np.concatenate([*pending_chunks, final_chunk])
                pending_chunks = []
            pending_chunks.append(remainder)


class _ShardWriter:
    """Streaming shard writer that buffers at most one batch plus one document."""

    def __init__(self, path: str, id_type: type, length: int):
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self._length = length
        self._held = []
        self._endings = []
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        fs, fs_path = resolve_filesystem(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        self._file = fs.open_output_stream(fs_path)
        self._stream = pa.ipc.new_stream(self._file, self._schema)

    def __enter__(self) -> "_ShardWriter":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        with self._file, self._stream:
            if exc_type is None and self._unwritten() > 0:
                self._write_batch(np.concatenate(self._held))

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        self.n_documents += 1
        self.n_tokens += len(token_ids)
        self._held.append(token_ids)
        self._endings.append((doc_id, self.n_tokens))
        capacity = _BATCH_SEQUENCES * self._length
        if self._unwritten() >= capacity:
            buffered = np.concatenate(self._held)
            *full_batches, remainder = np.split(
                buffered, range(capacity, len(buffered) + 1, capacity)
            )
            for batch in full_batches:
                self._write_batch(batch)
            self._held = [remainder]

    def _unwritten(self) -> int:
        return self.n_tokens - self.n_sequences * self._length

    def _write_batch(self, token_ids: np.ndarray) -> None:
        n_rows = -(-len(token_ids) // self._length)
        padded = np.pad(token_ids, (0, n_rows * self._length - len(token_ids)))
        doc_ids, end_offsets = np.array(self._endings, np.int64).reshape(-1, 2).T
        end_offsets = end_offsets - self.n_sequences * self._length
        n_completed = np.searchsorted(end_offsets, len(token_ids), side="right")
        row_indices, last_positions = np.divmod(
            end_offsets[:n_completed] - 1, self._length
        )
        list_offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(
            np.int32
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(token_ids), self._length
            ),
            pa.ListArray.from_arrays(list_offsets, doc_ids[:n_completed]),
            pa.ListArray.from_arrays(
                list_offsets, (last_positions + 1).astype(np.int32)
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self.n_sequences += n_rows
        del self._endings[:n_completed]


def _read_shards(shards: Rows, folder: str) -> Rows:
    for file_name, token_offset in shards:
        for doc_id, token_ids in Shard(f"{folder}/shards/{file_name}").documents():
            yield doc_id, token_offset, len(token_ids), token_ids.astype(
                ID_TYPE
            ).tobytes()
            token_offset += len(token_ids)
