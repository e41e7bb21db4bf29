"""Reshaping operators: unions, unpivoting and range expansion."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.session import get_parallelism

_RANGE_BLOCK = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each row into ``records`` of literals or expressions."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def constant_rows(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of literals in the JVM, without starting Python workers."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new, expensive columns without letting downstream filters recompute them.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions.
    A generator blocks this, even one that yields a single row.
    """
    return df.select("*", explode_records([columns]))


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row for every integer ``name`` in ``[first, last]``, dropping rows with an empty range.

    Ranges are expanded in blocks, so no range has to fit in memory. Pass columns that identify a row as
    ``spread_by`` to repartition the blocks first, which distributes even a single long range across tasks.
    """
    starts = F.when(
        first <= last,
        F.sequence(first.cast("long"), last.cast("long"), F.lit(_RANGE_BLOCK)),
    )
    blocks = df.select("*", last.alias("_last"), F.explode(starts).alias("_start"))
    if spread_by:
        blocks = blocks.repartition(
            get_parallelism(df.sparkSession), *map(column, spread_by), "_start"
        )
    block = F.sequence("_start", F.least(F.col("_start") + (_RANGE_BLOCK - 1), "_last"))
    return blocks.withColumn(name, F.explode(block)).drop("_start", "_last")


def fill_index_gaps(
    df: DataFrame,
    by: Sequence[str],
    index: str,
    defaults: Mapping[str, object],
    bounds: tuple[Column, Column] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Add a row for each integer ``index`` missing from a group of an aggregated table.

    Each group spans ``bounds`` if given, otherwise its own min to max index. Added rows use ``defaults`` for
    the columns it lists and copy the rest from an adjacent row. ``df`` must have one row per group and
    index, such as a bin or a calendar period, which bounds the group size. Set ``spread`` if gaps can be
    arbitrarily long; their rows are then generated in parallel, at the cost of a shuffle.
    """
    window = Window.partitionBy(*map(column, by)).orderBy(index)
    idx = F.col(index)
    first, last = bounds or (idx, idx)
    spans = df.withColumns(
        {
            "_own": idx,
            "_from": F.when(F.lag(idx).over(window).isNull(), first).otherwise(idx),
            "_to": F.coalesce(F.lead(idx).over(window) - 1, last),
        }
    )
    dense = explode_range(
        spans, index, F.col("_from"), F.col("_to"), [*by, "_own"] if spread else ()
    )
    filled = {
        name: F.when(idx == F.col("_own"), column(name)).otherwise(value)
        for name, value in defaults.items()
    }
    return dense.withColumns(filled).drop("_own", "_from", "_to")
