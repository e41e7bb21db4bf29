import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins, skew
from tallyhouse.operators.dedup import drop_sparse_duplicates
from tallyhouse.operators.joins import attach, fits_broadcast, lookup_join, salted_join
from tallyhouse.operators.quantiles import MEDIAN, summarise
from tallyhouse.operators.reshape import fill_index_gaps
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import SKEW_THRESHOLD_ROWS, MAX_BROADCAST_BYTES
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_per_partition,
    settings,
)


def test_only_keys_above_skew_threshold_are_hot(spark):
    df = make_df("k string", [("big",)] * 4 + [(None,)] * 5 + [("small",)] * 3)
    assert not HotKeys.find(df, ["k"])
    with settings(spark, {SKEW_THRESHOLD_ROWS: 3}):
        regular_df, hot_df = HotKeys.find(df, ["k"]).split(df)
    assert collect_sorted_rows(regular_df) == [("small",)] * 3
    assert collect_sorted_rows(hot_df.distinct()) == [("big",), (None,)]


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(how):
    df = make_df(
        "k int, v int",
        [(1, 0)] * 60
        + [(None, v) for v in range(40)]
        + [(2, 0), (3, 0)]
        + [(4, 0)] * 30,
    )
    lookup = make_df(
        "k bigint, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "never"), (2**40, "wide")],
    )
    assert collect_sorted_rows(
        salted_join(df, lookup, ["k"], how)
    ) == collect_sorted_rows(df.join(lookup, "k", how))


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("join", [attach, lookup_join])
def test_join_strategy_preserves_rows_and_column_order(join):
    df = make_df("tags map<string,int>, k int", [({"a": 1}, 7)] * 30)
    joined = join(df, make_df("name string, k bigint", [("seven", 7)]), ["k"])
    assert [tuple(row) for row in joined.collect()] == [({"a": 1}, 7, "seven")] * 30


def test_table_of_unknown_size_is_not_broadcast():
    assert not fits_broadcast(make_df("k int, values array<int>", [(1, [1])]))


@pytest.mark.usefixtures("many_slices")
def test_salting_distributes_identical_rows_across_partitions(spark):
    df = spark.range(8000, numPartitions=64).select((F.col("id") % 1).alias("k"))
    with settings(spark, {SKEW_THRESHOLD_ROWS: 100}):
        joined = salted_join(df, make_df("k bigint, name string", [(0, "hot")]), ["k"])
        partition_sizes = count_rows_per_partition(joined)
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 8000 / 3


@pytest.mark.parametrize(
    ("name", "broadcast"),
    [("short", True), ("long" * 300, False)],
    ids=["small", "large"],
)
@pytest.mark.parametrize(
    ("join", "null_group"), [(attach, [(None, None)]), (lookup_join, [])]
)
def test_broadcasts_only_tables_within_size_limit(
    spark, join, null_group, name, broadcast
):
    df = make_df("k int", [(1,), (None,)])
    summary = make_df("k int, name string", [(1, name), (None, None)])
    with settings(spark, {MAX_BROADCAST_BYTES: 1000}):
        joined = join(df, summary, ["k"])
    assert collect_sorted_rows(joined) == [(1, name), *null_group]
    assert ("Broadcast" in get_physical_plan(joined)) == broadcast


def test_quantile_search_raises_if_input_changes_between_scans(spark):
    unstable_df = spark.range(100_000).select(
        (1e9 + F.col("id") + F.unix_millis(F.now()) % 50_000).alias("v")
    )
    with settings(spark, {SKEW_THRESHOLD_ROWS: 100}), pytest.raises(
        Exception, match="materialize the input"
    ):
        summarise(unstable_df, [], "v", MEDIAN)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("listed", [4096, 1], ids=["all listed", "too many to list"])
def test_salting_and_replication_scale_with_key_frequency(spark, monkeypatch, listed):
    key_counts = {0: 4000, 1: 500, 2: 500, 3: 30, 4: 5}
    df = make_df(
        "k int, v int",
        [(key, v) for key, count in key_counts.items() for v in range(count)],
    )
    lookup = make_df("k bigint, name string", [(key, "x") for key in range(6)])
    merge_join = joins._merge_join
    salted_lookups = []
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(
        joins,
        "_merge_join",
        lambda *args: salted_lookups.append(args[1]) or merge_join(*args),
    )
    with settings(spark, {SKEW_THRESHOLD_ROWS: 20, "spark.sql.shuffle.partitions": 64}):
        joined = (
            salted_join(df, lookup, ["k"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert list(joined) == ["k", "v", "name", "task"]
    assert joined.k.value_counts().to_dict() == key_counts
    assert all(
        joined[joined.k == key].task.value_counts().max() < key_counts[key] / 4
        for key in range(3)
    )
    replicas = dict(collect_sorted_rows(salted_lookups[-1].groupBy("k").count()))
    assert replicas[0] > replicas[1] > replicas[3] > replicas[4] == replicas[5] == 1


def test_long_gap_fill_is_distributed_across_partitions():
    endpoints = make_df("g int, i bigint, n int", [(1, 0, 5), (1, 199_999, 5)])
    partition_sizes = count_rows_per_partition(
        fill_index_gaps(endpoints, ["g"], "i", {"n": 0}, spread=True)
    )
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3


def test_deduplication_shuffles_only_duplicate_keys(spark):
    key = F.when(F.col("id") % 100 > 0, F.col("id")).alias("key")
    df = spark.range(400, numPartitions=4).select(
        key, (F.col("id") / 100).cast("int").alias("origin")
    )
    deduplicated = (
        drop_sparse_duplicates(df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(deduplicated) == 397
    assert [row.key for row in deduplicated if row.task != row.origin] == [None]
