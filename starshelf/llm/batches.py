"""Helpers for applying Python functions to texts and groups in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

BYTES_PER_SLICE = 1 << 20

# A batch of output rows in columnar form, in output schema order.
Columns = Sequence[Sequence]


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a binary or list array into slices of about ``BYTES_PER_SLICE`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // BYTES_PER_SLICE
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def apply_batch_udf(
    func_factory: Callable[[], Callable[..., list]], return_type: str, *inputs: Column
) -> Column:
    """Compute a column with an Arrow UDF, one slice of rows at a time.

    ``func_factory`` runs once per task. The function it returns takes one list of values per input
    and returns one result per row. The first input (binary or array) determines the slice size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                results = func(*(_as_list(column[row_slice]) for column in columns))
                yield pa.array(results, arrow_type)

    return F.arrow_udf(process_batches, spark_type)(*inputs)


def apply_row_udf(
    func_factory: Callable[[], Callable], return_type: str, *inputs: Column
) -> Column:
    """Like :func:`apply_batch_udf`, but call the function once per row."""

    def make_batch_func() -> Callable[..., list]:
        func = func_factory()
        return lambda *columns: list(map(func, *columns))

    return apply_batch_udf(make_batch_func, return_type, *inputs)


def _as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list. Numeric lists go through numpy, which is much faster."""
    is_numeric = pa.types.is_list(values.type) and pa.types.is_primitive(
        values.type.value_type
    )
    if not is_numeric or values.flatten().null_count:
        return values.to_pylist()
    return [
        None if row is None else row.tolist()
        for row in values.to_numpy(zero_copy_only=False)
    ]


def flat_map_rows(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``, sized by the binary column ``size_col``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[size_col]):
                for columns in func(batch[row_slice]):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to many groups per batch. Keys must be non-null and groups must be small.

    ``func`` receives a batch of complete groups, each sorted by ``order_by``, and their offsets:
    group ``i`` is ``batch[offsets[i]:offsets[i + 1]]``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_groups(batches, keys):
            for columns in func(batch, offsets):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return grouped.mapInArrow(process_groups, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield complete groups and their offsets, buffering the last as it may span batches."""
    pending = []
    for incoming in filter(len, batches):
        batch = pa.concat_batches([*pending, incoming])
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        starts = np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        pending = [batch[starts[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])
