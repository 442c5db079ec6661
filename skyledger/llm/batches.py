"""Helpers for applying Python functions to Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Intermediate copies of a text use tens of times its size in memory, so tasks process a few megabytes at a time.
MAX_SLICE_BYTES = 2 << 20
MAX_SLICE_ROWS = 1 << 14


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices within ``MAX_SLICE_BYTES`` and ``MAX_SLICE_ROWS``. An oversized row gets its own slice."""
    for batch in batches:
        if (
            len(batch) > MAX_SLICE_ROWS
            or len(batch) > 1
            and batch.nbytes > MAX_SLICE_BYTES
        ):
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of slices. It must yield batches of columns matching ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches)):
            if len(columns) and len(columns[0]):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_slices(df: DataFrame, schema: str, func: Callable[..., Sequence]) -> DataFrame:
    """Call ``func`` with the columns of each slice. It must return columns matching ``schema``."""
    return map_partitions(
        df, schema, lambda batches: (func(*batch.columns) for batch in batches)
    )


def map_rows(
    df: DataFrame, schema: str, func: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """Call ``func`` with the values of each row. It must return zero or more rows matching ``schema``."""

    def process_slice(*columns: pa.Array) -> list[tuple]:
        input_rows = zip(*[column.to_pylist() for column in columns])
        return list(
            zip(*[output_row for row in input_rows for output_row in func(*row)])
        )

    return map_slices(df, schema, process_slice)


def map_values(
    column: Column, return_type: str, func: Callable[[object], object]
) -> Column:
    """Apply ``func`` to each value of ``column`` with an Arrow UDF. The row's other columns stay in the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(values: pa.Array) -> pa.Array:
        return pa.array((func(value.as_py()) for value in values), arrow_type)

    return F.arrow_udf(run, return_type)(column)


def to_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_binary_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pc.cast(
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
