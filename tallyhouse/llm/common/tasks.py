"""Run numpy code inside Spark tasks on chunks of bounded size.

Callbacks return their result as a mapping from column name to array or list.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.common.arrays import binary_array, flatten_binary, slices_by_weight
from tallyhouse.llm.common.shipping import ship_package

Columns = Mapping[str, object]

CHUNK_BYTES = 1 << 20
_SUM_SLICE_SIZE = 1 << 16


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_size`` bytes or list elements; an oversized row gets its own."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(row_sizes, chunk_size):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to zero or more output rows."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, chunk_size)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each group to zero or more output rows. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(_to_record_batch(group)), arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames and process only the keys present in both."""
    ship_package(left.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (left_group.num_rows and right_group.num_rows):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(
            func(_to_record_batch(left_group), _to_record_batch(right_group)),
            arrow_schema,
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed row-wise from ``source``. No other column leaves the JVM."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch({"source": values}) for values in arrays), chunk_size
        ):
            yield pa.RecordBatch.from_pydict(
                func(chunk["source"]), arrow_schema
            ).to_struct_array()

    result = compute(source)
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def sum_arrays(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Return the element-wise sum of the ``size``-element arrays that ``func`` computes for each chunk.

    Each task computes a partial sum, and a shuffle merges these slice by slice, so the driver collects only one array.
    """
    offsets = np.append(np.arange(0, size, _SUM_SLICE_SIZE), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(size, dtype)
        for chunk in chunks(batches):
            total += func(chunk).ravel()
        if total.any():
            yield {"start": offsets[:-1], "values": binary_array(total, offsets)}

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            flatten_binary(batch["values"])[0]
            .view(dtype)
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"start": [key[0]], "values": [total.tobytes()]})

    schema = "start long, values binary"
    result = np.zeros(size, dtype)
    for row in (
        map_partitions(df, sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        result[row.start : row.start + _SUM_SLICE_SIZE] = np.frombuffer(
            row.values, dtype
        )
    return result


def numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named non-null primitive columns as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
