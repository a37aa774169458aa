"""Store token ids as Arrow files of fixed-length sequences for memory-mapped random access during training.

A dataset is a directory of shards and a Parquet `manifest`. A shard is an Arrow IPC file (the stream
format plus a footer that indexes its record batches) with one row per sequence:

- `input_ids` and `attention_mask`: fixed-size lists. Documents are packed contiguously, and only
  the last sequence of a shard is padded.
- `doc_ids` and `doc_starts`: the ids and offsets of the documents that start in the sequence.

The directory can be on any file system that both Spark and `pyarrow.fs` can access.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillworks.llm import arrays, tokenizer
from rillworks.llm.documents import DOC_KEY, add_doc_key, select_texts
from rillworks.llm.tasks import map_slices, prepare_workers, slice_batches
from rillworks.sources import filesystem

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
_MANIFEST_SCHEMA = (
    "shard int, file_name string, n_documents long, n_sequences long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    n_shards: int | None = None,
) -> DataFrame:
    """Tokenize each row, append `end_id`, write the tokens in ascending `doc_id` order, and return the manifest.

    A null or empty text is written as just `end_id`. Duplicate rows are preserved, and rows with a
    null id are written last. Empty input produces an empty manifest. `folder` must not already
    exist. If `n_shards` is not set, one shard is written per shuffle partition.

    Each shard is renamed to its final path only when complete, and the manifest is written last, so
    task failures and duplicate task attempts are safe.
    """
    spark = docs.sparkSession
    filesystem.raise_if_exists(spark, folder)
    filesystem.make_folder(spark, folder)
    prepare_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in slice_batches(batches):
            encoder = tokenizer.load(tokenizer_broadcast)
            id_dtype = (
                np.uint16 if max(encoder.n_ids - 1, end_id) < 2**16 else np.uint32
            )
            writer = writer or _ShardWriter(
                folder, TaskContext.get().partitionId(), sequence_length, id_dtype
            )
            ids, offsets = encoder.encode(batch["text"])
            writer.add(
                batch["doc_id"],
                np.insert(ids.astype(id_dtype), offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
        if writer:
            yield writer.close()

    sorted_docs = (
        add_doc_key(select_texts(docs))
        .repartitionByRange(*([n_shards] if n_shards else []), *DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    manifest = sorted_docs.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest.withColumn("start", shard_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its counts and `start`, the number of tokens in all preceding shards."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards and return `doc_id, start, n_tokens, packed_ids` for each document.

    `start` is the document's global token offset, and `packed_ids` holds little-endian 32-bit token ids.
    """

    def read_shards(file_names: pa.Array, shard_offsets: pa.Array) -> Iterator[list]:
        for file_name, shard_offset in zip(
            file_names.to_pylist(), shard_offsets.to_pylist()
        ):
            for doc_ids, offsets, ids in TokenShard(
                f"{folder}/{file_name}"
            ).documents():
                packed_ids = [
                    tokens.tobytes()
                    for tokens in np.split(
                        ids.astype("<u4"), offsets[1:-1] - offsets[0]
                    )
                ]
                yield [
                    doc_ids,
                    shard_offset + offsets[:-1],
                    np.diff(offsets),
                    packed_ids,
                ]

    manifest = read_manifest(spark, folder)
    shard_files = manifest.repartitionByRange(max(1, manifest.count()), "shard").select(
        "file_name", "start"
    )
    return map_slices(
        shard_files,
        read_shards,
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


class TokenShard:
    """Random-access reader for the sequences in a shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        arrow_fs, fs_path = fs.FileSystem.from_uri(path)
        source = (
            pa.memory_map(fs_path)
            if arrow_fs.type_name == "local"
            else arrow_fs.open_input_file(fs_path)
        )
        self._file = pa.ipc.open_file(source)
        self._batch_rows = int(self._file.schema.metadata[b"sequences_per_batch"])
        self.sequence_length = self._file.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return (
            last_batch_index * self._batch_rows
            + self._file.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false for padding."""
        if not 0 <= number < self._file.num_record_batches * self._batch_rows:
            raise IndexError(number)
        batch_index, row_index = divmod(number, self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (document ids, boundary offsets within the shard, token ids)."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, np.int64)
        ids = np.empty(0, np.uint16)
        n_tokens_read = 0
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            doc_starts = batch["doc_starts"]
            n_tokens = batch["attention_mask"].flatten().true_count
            offsets = (
                doc_starts.value_parent_indices().to_numpy() * self.sequence_length
                + doc_starts.flatten().to_numpy()
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.append(starts, n_tokens_read + offsets)
            ids = np.append(ids, batch["input_ids"].flatten().to_numpy()[:n_tokens])
            n_tokens_read += n_tokens
            if len(starts) > 1:
                # Keep the last document buffered because it may continue in the next batch.
                completed_ids, ids = np.split(ids, [starts[-1] - starts[0]])
                yield doc_ids[:-1], starts, completed_ids
                doc_ids, starts = doc_ids[-1:], starts[-1:]
        yield doc_ids, np.append(starts, n_tokens_read), ids


class _ShardWriter:
    """Packs a stream of documents into batches of sequences, buffering only the current partial batch."""

    def __init__(self, folder: str, shard: int, sequence_length: int, id_dtype: type):
        self._system, fs_path = fs.FileSystem.from_uri(folder)
        self._shard, self._length = shard, sequence_length
        self._path = posixpath.join(fs_path, f"shard-{shard:07d}.arrow")
        self._draft = posixpath.join(fs_path, f"_draft-{uuid.uuid4().hex}")
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            },
            metadata={"sequences_per_batch": str(SEQUENCES_PER_BATCH)},
        )
        self._sink = self._system.open_output_stream(self._draft)
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._n_documents = self._n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray) -> None:
        self._starts = np.append(
            self._starts, len(self._ids) + arrays.lengths_to_offsets(doc_lengths)[:-1]
        )
        self._ids, self._doc_ids = np.append(self._ids, ids), pa.concat_arrays(
            [self._doc_ids, doc_ids]
        )
        self._n_documents += len(doc_ids)
        self._n_tokens += len(ids)
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write_batch(SEQUENCES_PER_BATCH)

    def close(self) -> pa.RecordBatch:
        """Flush the buffer, commit the shard file, and return its manifest row."""
        if len(self._ids):
            self._write_batch(-(-len(self._ids) // self._length))
        self._writer.close()
        self._sink.close()
        self._system.move(self._draft, self._path)
        return pa.record_batch(
            {
                "shard": pa.array([self._shard], pa.int32()),
                "file_name": [posixpath.basename(self._path)],
                "n_documents": [self._n_documents],
                "n_sequences": [-(-self._n_tokens // self._length)],
                "n_tokens": [self._n_tokens],
            }
        )

    def _write_batch(self, n_sequences: int) -> None:
        padded_size = n_sequences * self._length
        ids = self._ids[:padded_size]
        list_offsets = np.searchsorted(
            self._starts, np.arange(n_sequences + 1) * self._length
        )
        n_docs_started = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(ids, (0, padded_size - len(ids))), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                np.arange(padded_size) < len(ids), self._length
            ),
            arrays.to_lists(self._doc_ids[:n_docs_started], list_offsets),
            arrays.to_lists(
                (self._starts[:n_docs_started] % self._length).astype(np.int32),
                list_offsets,
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = (
            self._ids[padded_size:],
            self._starts[n_docs_started:] - padded_size,
        )
        self._doc_ids = self._doc_ids[n_docs_started:]
