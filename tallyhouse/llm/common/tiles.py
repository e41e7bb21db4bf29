"""Tiling for pairwise comparisons within arbitrarily large groups, keeping each tile bounded in size.

The input has a ``group`` key, a 64-bit ``member`` id and a ``weight`` in bytes. In the first pass, a group too large
for one tile is split into blocks and its leader is replicated to each, which resolves large sets of near-duplicates
in linear time. Only unresolved members are then compared with all others, block by block. Pairs are never materialised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.frames import stage
from tallyhouse.operators.joins import lookup_join


def find_skewed_groups(members: DataFrame, rank: Column, block_bytes: int) -> DataFrame:
    """Return the groups that need multiple ``blocks``, each with its ``leader``: the member with the lowest ``rank``."""
    leader = F.min_by("member", rank).alias("leader")
    groups = members.groupBy("group").agg(
        _count_blocks(F.lit(True), block_bytes).alias("blocks"), leader
    )
    return stage(groups.filter(F.col("blocks") > 1))


def assign_leader_tiles(members: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Add the first-pass ``tile`` key: an entire small group, or one block of a skewed group plus its leader."""
    joined = lookup_join(members, skewed_groups, ["group"], "left").fillna(
        {"blocks": 1}
    )
    own_block = F.array(_assign_block("blocks"))
    all_blocks = _range_array(F.lit(0), F.col("blocks"))
    exploded = joined.withColumn(
        "tile",
        F.explode(
            F.when(F.col("member") == F.col("leader"), all_blocks).otherwise(own_block)
        ),
    )
    return exploded.withColumn("tile", F.xxhash64("group", "tile")).drop(
        "blocks", "leader"
    )


def remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``tile`` keys so that each member not yet ``settled`` shares a tile with every other member of its group."""
    is_settled = F.col("settled")
    block_counts = members.groupBy("group").agg(
        _count_blocks(~is_settled, block_bytes).alias("open_blocks"),
        _count_blocks(is_settled, block_bytes).alias("settled_blocks"),
    )
    joined = lookup_join(
        members, stage(block_counts.filter(F.col("open_blocks") > 0)), ["group"]
    )
    open_blocks = F.col("open_blocks")
    own_block = F.when(
        is_settled, open_blocks + _assign_block("settled_blocks")
    ).otherwise(_assign_block("open_blocks"))
    num_tiles = F.when(is_settled, open_blocks).otherwise(
        open_blocks + F.col("settled_blocks")
    )
    exploded = joined.withColumn("tile", F.explode(_range_array(F.lit(0), num_tiles)))
    tile_key = F.xxhash64(
        "group", F.least(own_block, "tile"), F.greatest(own_block, "tile")
    )
    return exploded.withColumn("tile", tile_key).drop("open_blocks", "settled_blocks")


def _count_blocks(condition: Column, block_bytes: int) -> Column:
    return F.least(
        F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_bytes),
        F.count_if(condition),
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("member"), F.col(block_count_col))


def _range_array(start: Column, stop: Column) -> Column:
    return F.sequence(start.cast("long"), stop - 1)
