"""Data skew detection: find hot keys whose groups are too large for one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.session import get_skew_threshold_rows

MAX_LISTED_KEYS = 4096
# Groups larger than this multiple of the skew threshold are never processed by a single task.
_UNLISTED_ALLOWANCE = 20


@dataclass(frozen=True)
class HotKeys:
    """The keys with more rows than ``spark.tallyhouse.hotGroupRows``. Falsy if there are none.

    Only 64-bit fingerprints of the ``MAX_LISTED_KEYS`` largest are stored. Operators give the same result
    for hot and regular keys, so a hash collision affects performance but not correctness. Any further hot
    keys are numerous enough to balance across tasks; if even those are too large for one task,
    ``split_all`` is set and every group is treated as hot.
    """

    keys: tuple[StructField, ...] = ()
    fingerprints: tuple[int, ...] = ()
    sizes: tuple[int, ...] = ()
    split_all: bool = False

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by row count, reading only the key columns. With no keys, ``df`` is one group."""
        sizes = df.groupBy(*map(column, keys)).agg(F.count("*").alias("_rows"))
        return cls.from_sizes(sizes, keys, "_rows")

    @classmethod
    def from_sizes(
        cls, sizes: DataFrame, keys: Sequence[str], rows: ColumnOrName
    ) -> HotKeys:
        """Detect hot keys from one row per key, where ``rows`` is an upper bound on the group size."""
        fields = tuple(sizes.schema[key] for key in keys)
        threshold = get_skew_threshold_rows(sizes.sparkSession)
        top_keys = (
            sizes.select(
                key_fingerprint(fields).alias("fingerprint"), column(rows).alias("rows")
            )
            .filter(F.col("rows") > threshold)
            .orderBy(F.desc("rows"), "fingerprint")
            .take(MAX_LISTED_KEYS + 1)
        )
        return cls(
            keys=fields,
            fingerprints=tuple(row.fingerprint for row in top_keys[:MAX_LISTED_KEYS]),
            sizes=tuple(row.rows for row in top_keys[:MAX_LISTED_KEYS]),
            split_all=len(top_keys) > MAX_LISTED_KEYS
            and top_keys[-1].rows > threshold * _UNLISTED_ALLOWANCE,
        )

    def __bool__(self) -> bool:
        return bool(self.fingerprints) or self.split_all

    def is_listed(self) -> Column:
        """Return a predicate matching rows with one of the listed hot keys."""
        return key_fingerprint(self.keys).isin(*self.fingerprints)

    def size_bound(self) -> Column:
        """Return each row's group size rounded up to a power of two, or null if its key is not listed."""
        size_buckets = defaultdict(list)
        for fingerprint, size in zip(self.fingerprints, self.sizes):
            size_buckets[1 << (size - 1).bit_length()].append(fingerprint)
        key_hash = key_fingerprint(self.keys)
        return F.coalesce(
            *(
                F.when(key_hash.isin(*hashes), bound)
                for bound, hashes in size_buckets.items()
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows from groups known to be small and all remaining rows."""
        may_be_hot = F.lit(True) if self.split_all else self.is_listed()
        return df.filter(~may_be_hot), df.filter(may_be_hot)


# For inputs that the caller has already split by group size.
ALL_SMALL = HotKeys()
ALL_LARGE = HotKeys(split_all=True)


def key_fingerprint(keys: Sequence[StructField]) -> Column:
    """Hash the key columns, casting first so equal keys match across tables with different type widths."""
    return F.xxhash64(
        F.lit(0), *(column(key.name).try_cast(key.dataType) for key in keys)
    )
