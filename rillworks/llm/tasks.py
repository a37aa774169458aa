"""Helpers for running NumPy and Arrow code in Spark tasks, slicing batches to bound worker memory."""

import itertools
import tempfile
import uuid
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Literal

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 3 << 20
SLICE_BYTES = 2 << 20
HELD_BYTES = 64 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "rillworks-tasks.zip"


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `SLICE_BYTES`, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            middle = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, middle), batch.slice(middle)])
        elif batch.num_rows:
            yield batch


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, spilling those beyond `HELD_BYTES` to a temporary file.

    A task's input and output share one socket. If unread input overflows its buffer, Linux can also drop ACKs for the
    output, deadlocking a worker that is writing. Spooling either side keeps reads and writes from overlapping.
    """
    batches = iter(batches)
    buffered = deque()
    n_bytes = 0
    for batch in batches:
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.get_total_buffer_size()) > HELD_BYTES:
            break
    from_memory = (buffered.popleft() for _ in range(len(buffered)))
    if (next_batch := next(batches, None)) is None:
        yield from from_memory
        return
    with tempfile.TemporaryFile() as spill_file:
        with pa.ipc.new_stream(spill_file, next_batch.schema) as writer:
            for batch in itertools.chain([next_batch], batches):
                writer.write_batch(batch)
        spill_file.seek(0)
        yield from from_memory
        yield from pa.ipc.open_stream(spill_file)


def make_arrow_udf(
    spark: SparkSession, compute: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `compute`, which takes Arrow arrays and returns one value per row."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        chunks = [
            pa.array(compute(*batch_slice.columns), arrow_type)
            for batch_slice in slice_batches([batch])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_slices, result_type)


def map_slices(
    df: DataFrame,
    compute: Callable[..., Iterable[Sequence]],
    schema: str,
    spool: Literal["input", "output"] | None = None,
) -> DataFrame:
    """Apply `compute` to each slice of `df`. It takes the slice's columns and yields any number of column lists.

    `spool` selects which side of each task is buffered with `spool_batches`; prefer the smaller side.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(
            spool_batches(batches) if spool == "input" else batches
        ):
            for columns in compute(*batch_slice.columns):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    if spool == "output":
        return df.mapInArrow(
            lambda batches: spool_batches(process_slices(batches)), schema
        )
    return df.mapInArrow(process_slices, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers, and cap the Arrow batch size unless the session already sets it.

    Several copies of each batch are held off-heap, which adds up to hundreds of megabytes at Spark's default size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so that it does not need to be installed on them."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    staging_dir = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
    staging_dir.mkdir()
    archive_path = staging_dir / f"{staging_dir.name}-{_ARCHIVE}"
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))
