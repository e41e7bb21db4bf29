import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tallyhouse.llm.common import postings
from tallyhouse.llm.common.components import connected_components
from tallyhouse.llm.common.frames import hash_sample, stage
from tallyhouse.llm.common.hashing import PrefixHashes, mix64
from tallyhouse.llm.common.postings import Postings, find_shared_postings
from tallyhouse.llm.common.tasks import sum_arrays
from tallyhouse.llm.common.tiles import (
    find_skewed_groups,
    assign_leader_tiles,
    remaining_tiles,
)
from tallyhouse.llm.common.words import split_words
from tallyhouse.session import SKEW_THRESHOLD_ROWS
from tests.support import make_df, collect_sorted_rows, settings


def test_split_words_extracts_runs_of_letters_digits_and_marks():
    texts = ["Ab1, ab1—AB1", "", "x", "y", "नमस्ते «Ёж»\xa0ёж 😀", "__"]
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    expected = [regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower()) for text in texts]
    assert actual == sum(expected, [])
    assert list(words.counts) == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("length", [1, 50, 40_000])
def test_substring_hash_is_independent_of_offset(length):
    text = np.random.default_rng(0).integers(0, 255, 45_001, np.uint8)
    hashes = PrefixHashes(np.concatenate([text, text, text + 1]))
    first, second, third = hashes.of(np.arange(3) * len(text) + 7, np.full(3, length))
    assert first == second != third


def test_sum_arrays_aggregates_across_chunks_tasks_and_slices(spark):
    size = 70_000
    total = sum_arrays(
        spark.range(3 * size),
        lambda batch: np.bincount(batch["id"].to_numpy() % size, None, size),
        size,
    )
    assert (total == 3).all()


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            hash_sample(spark.range(5000, numPartitions=n), ["id"], 100)
        )
        for n in (1, 7)
    )
    assert first == second
    assert len(first) == 100


def test_stage_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert stage(spark.range(10).groupBy(F.col("id") % 2).count()).count() == 2
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("block_links", [20, 1000])
def test_connected_components_on_shuffled_chain_and_star_graphs(block_links):
    chain = random.Random(1).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 960)),
        (5, 5),
        (901, 1000),
    ]
    expected = [(node, 100) for node in range(101, 300)] + [
        (node, 900) for node in (*range(901, 960), 1000)
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df("a long, b long", edges), block_links)
        )
        == expected
    )


def group_members_by_tile(tiles):
    members = defaultdict(set)
    for tile, member in collect_sorted_rows(tiles, "tile", "member"):
        members[tile].add(member)
    return list(members.values())


def test_tiles_are_bounded_and_cover_all_pairs_with_an_unresolved_member():
    rows = [(member // 300, member, 10, member % 10 > 0) for member in range(305)]
    members = make_df("group long, member long, weight long, settled boolean", rows)
    first_pass = group_members_by_tile(
        assign_leader_tiles(members, find_skewed_groups(members, F.col("member"), 200))
    )
    assert set().union(*first_pass) == set(range(305))
    assert all(0 in tile or tile == set(range(300, 305)) for tile in first_pass)

    second_pass = group_members_by_tile(
        remaining_tiles(members.where("group = 0"), 200)
    )
    covered_pairs = {
        pair for tile in second_pass for pair in itertools.product(tile, tile)
    }
    assert covered_pairs >= set(itertools.product(range(0, 300, 10), range(300)))
    assert max(map(len, first_pass + second_pass)) < 60


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("direct_shards", [1000, 1], ids=["one hop", "two hops"])
def test_hot_key_postings_are_complete_and_spread_across_partitions(
    spark, monkeypatch, direct_shards
):
    monkeypatch.setattr(postings, "MAX_DIRECT_SHARDS", direct_shards)

    def build_postings(batch):
        holder_ids = batch["id"].to_numpy()
        keys = np.where(
            holder_ids % 3 == 0, 1, np.where(holder_ids < 20, 2, holder_ids)
        )
        return Postings(
            mix64(keys.astype(np.uint64)), holder_ids, (holder_ids % 7).astype(np.int32)
        )

    with settings(spark, {SKEW_THRESHOLD_ROWS: 200}):
        shared = (
            find_shared_postings(spark.range(9000), build_postings, 9000)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(shared.holder) == [
        holder for holder in range(9000) if holder % 3 == 0 or holder < 20
    ]
    assert (shared.tag == shared.holder % 7).all()
    assert len(shared.drop_duplicates(["key", "first_holder", "first_tag"])) == 2
    assert shared.task.value_counts().max() < len(shared) * 0.6


def test_heavily_duplicated_posting_is_emitted_once_per_task(spark):
    def build_postings(batch):
        holder_ids = np.where(batch["id"].to_numpy() == 0, 7, 8)
        return Postings(
            mix64(np.ones(len(holder_ids), np.uint64)),
            holder_ids,
            np.zeros(len(holder_ids), np.int32),
        )

    with settings(spark, {SKEW_THRESHOLD_ROWS: 2000}):
        shared = find_shared_postings(
            spark.range(9000, numPartitions=4), build_postings, 9000
        )
    assert collect_sorted_rows(shared, "holder") == [(7,), *[(8,)] * 4]
