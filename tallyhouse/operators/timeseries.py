"""Time series operators for long-format tables keyed by series and time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    column,
    scalar_columns,
    normalize_missing,
)
from tallyhouse.operators.cleaning import drop_missing
from tallyhouse.operators.ordering import add_row_number, sort_keys
from tallyhouse.operators.reshape import fill_index_gaps, union_all
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.session import get_skew_threshold_rows, get_parallelism

PERIODS = ("day", "week", "month")

# The Unix epoch is a Thursday, three days after a Monday and three before a Sunday.
_THURSDAY = 3


def moving_average(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    cols: Mapping[str, str],
    window: int = 7,
) -> DataFrame:
    """Add a trailing average over each row and up to ``window - 1`` preceding rows in its series.

    ``cols`` maps each output column to its source column. The window counts rows, not days, and partial
    windows at the start are included. Long series are split into blocks that are processed in parallel,
    each with a copy of the preceding rows that its windows need.
    """
    if window < 1:
        raise ValueError(f"the window must hold at least one row, not {window}")

    def with_averages(
        input_df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        frame = Window.partitionBy(*map(column, by)).orderBy(*sort_keys(order_by))
        frame = frame.rowsBetween(1 - window, 0)
        return input_df.withColumns(
            {
                name: F.avg(normalize_missing(df, col)).over(frame)
                for name, col in cols.items()
            }
        )

    hot = HotKeys.find(df, [key])
    if not hot:
        return with_averages(df, [key], order)
    small_groups, large_groups = hot.split(df)
    block_size = max(get_skew_threshold_rows(df.sparkSession) // 4, window)
    row_block = F.floor(F.col("_row") / block_size)
    last_block = F.floor((F.col("_row") + (window - 1)) / block_size)
    blocks = add_row_number(large_groups, [key, *order], "_row").withColumn(
        "_block", F.explode(F.sequence(row_block, last_block))
    )
    deduplicated = with_averages(blocks, [key, "_block"], ["_row"]).filter(
        F.col("_block") == row_block
    )
    return with_averages(small_groups, [key], order).unionByName(
        deduplicated.drop("_row", "_block")
    )


def resample(
    df: DataFrame,
    key: str,
    date_col: str,
    freq: str,
    aggs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate each series by ``"week"`` (Monday to Sunday) or ``"month"``; ``"day"`` returns ``df`` as is.

    ``aggs`` maps each output to a column and ``"mean"`` or ``"sum"``. Periods are labelled by their last day,
    ``period_end``. Empty periods within a series are filled with ``n_rows`` 0, sums of 0 and null means.
    """
    if freq not in PERIODS:
        raise ValueError(f"freq must be one of {PERIODS}, not {freq!r}")
    if freq == "day":
        return df
    agg_exprs = [F.count("*").alias("n_rows")]
    defaults = {"n_rows": 0}
    for name, (col, how) in aggs.items():
        if how not in ("mean", "sum"):
            raise ValueError(f"{name} must be a 'mean' or a 'sum', not {how!r}")
        value = normalize_missing(df, col)
        agg_exprs.append(
            (F.avg(value) if how == "mean" else F.zeroifnull(F.sum(value))).alias(name)
        )
        defaults[name] = None if how == "mean" else 0
    dated = df.filter(column(date_col).isNotNull())
    periods = dated.groupBy(
        column(key), _period_number(column(date_col), freq).alias("_period")
    ).agg(*agg_exprs)
    dense = fill_index_gaps(periods, [key], "_period", defaults)
    period_end = _period_end(F.col("_period").cast("int"), freq).alias("period_end")
    return dense.select(column(key), period_end, *map(column, defaults))


def _period_number(date: Column, freq: str) -> Column:
    if freq == "week":
        return F.floor((F.unix_date(date) + _THURSDAY) / 7)
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def _period_end(period_number: Column, freq: str) -> Column:
    if freq == "week":
        return F.date_from_unix_date(period_number * 7 + _THURSDAY)
    return F.last_day(F.add_months(F.date_from_unix_date(F.lit(0)), period_number))


def date_gaps(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return each range of missing dates within a series as ``gap_start``, ``gap_end`` and ``n_days``.

    Dates are deduplicated first, so each window partition has at most one row per calendar day.
    """
    dates = (
        df.filter(column(date_col).isNotNull())
        .select(column(key), column(date_col).alias("_date"))
        .distinct()
    )
    next_date = F.lead("_date").over(Window.partitionBy(column(key)).orderBy("_date"))
    gaps = dates.select(
        column(key),
        F.date_add("_date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
    )
    return gaps.withColumn("n_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("n_days") > 0
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    tiebreak: str,
) -> DataFrame:
    """Left join each event to its key's latest version with ``valid_from <= event_time``.

    Among versions with the same timestamp, the highest integer ``tiebreak`` wins. Both tables are unioned and
    range-partitioned, which keeps partitions balanced even with skewed keys or timestamps. Versions are
    forward-filled within and across partitions, so candidate event-version pairs are never generated.
    """
    version_cols = [column(name) for name in versions.columns if name != key]
    version_rows = drop_missing(versions, [key, valid_from]).select(
        column(key),
        column(valid_from).alias("_time"),
        F.lit(False).alias("_is_event"),
        column(tiebreak).cast("long").alias("_tie"),
        F.struct(*version_cols).alias("_version"),
    )
    # Order by hash so that events with the same timestamp can be split across partitions.
    event_hash = F.xxhash64(*scalar_columns(events))
    event_rows = events.withColumns(
        {"_time": column(event_time), "_is_event": F.lit(True), "_tie": event_hash}
    )
    order = [column(name) for name in (key, "_time", "_is_event", "_tie")]
    timeline = union_all([event_rows, version_rows]).repartitionByRange(*order)
    timeline = materialize(timeline.withColumn("_slice", F.spark_partition_id()))

    # Events only mark the partitions that need a version, so a cheap distinct is enough for them.
    event_partitions = (
        timeline.filter("_is_event").select(column(key), "_slice").distinct()
    )
    final_versions = (
        union_all([timeline.filter("NOT _is_event"), event_partitions])
        .groupBy(column(key), "_slice")
        .agg(F.max_by("_version", F.struct(*order)).alias("_version"))
    )
    latest = F.last("_version", ignorenulls=True)
    prior_window = (
        Window.partitionBy(column(key))
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can start in an earlier partition, so this has at most one row per partition.
    initial_versions = final_versions.select(
        column(key), "_slice", latest.over(prior_window).alias("_opening")
    ).dropna()

    fill_window = (
        Window.partitionBy("_slice", column(key))
        .orderBy(*order[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.repartitionById(get_parallelism(events.sparkSession), "_slice")
        .withColumn("_version", latest.over(fill_window))
        .filter("_is_event")
        .join(F.broadcast(initial_versions), [key, "_slice"], "left")
        .withColumn("_version", F.coalesce("_version", "_opening"))
        .select(*map(column, events.columns), "_version.*")
    )
