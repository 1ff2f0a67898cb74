"""Helpers for running NumPy code over text columns in size-bounded batches.

Spark's Arrow batch size assumes rows are cheap to process. Processing a text takes many times its
size in memory, so batches are split further here, based on the size of their first column. A text
that exceeds the limit gets its own slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakelens.llm.tables import make_unique_column_name

SLICE_SIZE = 1 << 20


def slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``max_size`` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_offsets(
        offsets(length_fn(values).fill_null(0).to_numpy()), max_size
    )


def slice_by_offsets(bounds: np.ndarray, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Like :func:`slices`, but take precomputed row :func:`offsets`."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def add_columns_by_batch(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    func: Callable[..., Iterable],
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to batches of rows.

    ``func`` takes one list of values per input column and returns one result tuple per row. Only
    the input columns are sent to the Python worker.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices(columns[0]):
                results = zip(
                    *func(*(_to_python(column[row_slice]) for column in columns))
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its output.
    udf = F.arrow_udf(process_batches, result_schema).asNondeterministic()
    temp_col = make_unique_column_name(df, "results")
    return (
        df.withColumn(temp_col, udf(F.struct(*inputs)))
        .withColumns({name: F.col(temp_col)[name] for name in result_schema.names})
        .drop(temp_col)
    )


def add_columns_by_row(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    func: Callable[..., tuple],
) -> DataFrame:
    """Like :func:`add_columns_by_batch`, but call ``func`` once per row."""
    return add_columns_by_batch(df, inputs, schema, partial(map, func))


def flat_map_rows(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    schema: str,
    func: Callable[..., tuple],
) -> DataFrame:
    """Map each row to zero or more rows containing its ``keys`` and the columns in ``schema``.

    ``func`` takes one row's input values and returns one array or list per output column, all of
    the same length.
    """
    result_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(result_schema).types
    names = [*keys, *result_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch[inputs[0]]):
                results = list(
                    zip(*map(func, *(_to_python(batch[n][row_slice]) for n in inputs)))
                )
                row_idx = np.repeat(
                    np.arange(row_slice.start, row_slice.stop),
                    list(map(len, results[0])),
                )
                arrays = [
                    pa.array(_concat_chunks(chunks), dtype)
                    for chunks, dtype in zip(results, types)
                ]
                yield pa.record_batch(
                    [*(batch[key].take(row_idx) for key in keys), *arrays], names
                )

    output_schema = StructType([*(df.schema[key] for key in keys), *result_schema])
    return df.select(*keys, *inputs).mapInArrow(process_batches, output_schema)


def _concat_chunks(chunks: Sequence) -> np.ndarray | list:
    return (
        np.concatenate(chunks)
        if isinstance(chunks[0], np.ndarray)
        else list(chain(*chunks))
    )


def _to_python(values: pa.Array) -> list:
    """Convert an Arrow array to a list. Numeric lists become NumPy arrays (empty if null)."""
    if not (
        pa.types.is_list(values.type) and pa.types.is_primitive(values.type.value_type)
    ):
        return values.to_pylist()
    flat_values = values.flatten().to_numpy(zero_copy_only=False)
    bounds = offsets(pc.list_value_length(values).fill_null(0).to_numpy())
    return [flat_values[start:stop] for start, stop in pairwise(bounds.tolist())]
