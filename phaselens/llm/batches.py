"""Running Python functions inside tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Sequence]


def map_batches(
    rows: DataFrame,
    function: BatchFunction,
    schema: str,
    carried: Sequence[str] = (),
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to batches of at most `max_bytes`, or of one row.

    It returns the `carried` columns, which keep their types, and then those of `schema`.
    """
    return _map_in_arrow(
        rows,
        lambda batches: _split_oversized_batches(batches, max_bytes),
        function,
        schema,
        carried,
    )


def map_groups(
    rows: DataFrame,
    group: str,
    function: BatchFunction,
    schema: str,
    carried: Sequence[str] = (),
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_batches`, but shuffled so that a batch holds whole groups, sorted by the integer column `group`.

    A batch ends with the first group that takes it past `max_bytes`. The caller must bound the size of a group.
    """
    arranged = rows.repartition(group).sortWithinPartitions(group)
    return _map_in_arrow(
        arranged,
        lambda batches: _rebatch_by_group(batches, group, max_bytes),
        function,
        schema,
        carried,
    )


def map_rows(
    rows: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    carried: Sequence[str],
) -> DataFrame:
    """Replace the columns of each row that are not `carried` by the values that a function makes of them."""

    def apply(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(carried).columns,
            *zip(*_apply_to_rows(batch, function, carried)),
        ]

    return map_batches(rows, apply, schema, carried)


def explode_rows(
    rows: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    carried: Sequence[str],
) -> DataFrame:
    """Like `map_rows`, for a function that returns any number of rows as equally long arrays or lists."""

    def apply(batch: pa.RecordBatch) -> list:
        columns = list(zip(*_apply_to_rows(batch, function, carried)))
        sources = np.repeat(np.arange(len(batch)), [len(part) for part in columns[0]])
        return [
            *batch.select(carried).take(sources).columns,
            *map(_concat_parts, columns),
        ]

    return map_batches(rows, apply, schema, carried)


def values(column: pa.Array) -> np.ndarray:
    """The column as a NumPy array: of numbers, or of bytes, strings or arrays."""
    return column.to_numpy(zero_copy_only=False)


def _map_in_arrow(
    rows: DataFrame,
    cut: Callable[[Batches], Batches],
    function: BatchFunction,
    schema: str,
    carried: Sequence[str],
) -> DataFrame:
    fields = StructType(
        [*(rows.schema[name] for name in carried), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for batch in cut(batches):
            yield pa.record_batch(list(function(batch)), schema=arrow_schema)

    return rows.mapInArrow(run, fields)


def _split_oversized_batches(batches: Batches, max_bytes: int) -> Batches:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from _split_oversized_batches(
                (batch[: len(batch) // 2], batch[len(batch) // 2 :]), max_bytes
            )
        elif len(batch):
            yield batch


def _rebatch_by_group(batches: Batches, group: str, max_bytes: int) -> Batches:
    held, held_bytes = [], 0
    for batch in _split_oversized_batches(batches, max_bytes // 2):
        if held_bytes >= max_bytes:
            end = int(
                np.searchsorted(
                    values(batch[group]), held[-1][group][-1].as_py(), side="right"
                )
            )
            if end < len(batch):
                yield pa.concat_batches([*held, batch[:end]])
                held, held_bytes, batch = [], 0, batch[end:]
        held.append(batch)
        held_bytes += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def _apply_to_rows(
    batch: pa.RecordBatch, function: Callable[..., Sequence], carried: Sequence[str]
) -> Iterator[Sequence]:
    return map(function, *map(values, batch.drop_columns(list(carried)).columns))


def _concat_parts(parts: Sequence) -> Sequence:
    return (
        np.concatenate(parts)
        if isinstance(parts[0], np.ndarray)
        else list(chain.from_iterable(parts))
    )
