"""A Parquet table that supports appends and monthly partition overwrites without modifying existing files.

Overwriting Parquet in place deletes before it writes, so a crash in between loses data. Here each write goes to a
new directory in a :mod:`commit log <tallyhouse.sources.commit_log>`, whose state lists each month's directories::

    any-file-name                               base files with pre-existing rows, if any
    _changes/data/3f9c.../month=2024-03-01/     March rows from a single write
    _changes/states/00000001.json

Concurrent writers are not supported. Readers always see a consistent snapshot as of a committed write.
"""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.commit_log import Commit, CommitLog
from tallyhouse.sources.files import escape_glob, exists, glob, scan_parquet

MAX_FOLDERS_PER_MONTH = 16

# Each month's directories, the months whose base rows are superseded, and whether keys are known to be unique.
_INITIAL_STATE = {"folders": {}, "replaced": [], "unique": False}


@dataclass(frozen=True)
class MonthlyTable:
    """A table at ``path`` with a non-null date column. A month is identified by its first day."""

    spark: SparkSession
    path: str
    schema: str
    date: str = "date"

    @property
    def log(self) -> CommitLog:
        """The table's commit log, stored in a directory that Spark skips when reading the base files."""
        return CommitLog(self.spark, f"{self.path}/_changes")

    def read(self, months: Collection[dt.date] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``months``. A missing table reads as empty."""
        if not exists(self.spark, self.path):
            return self.log.read([], self.schema)
        if glob(self.spark, self.path, "[!_.]*/*"):
            raise ValueError(
                f"{self.path} is partitioned in a way of its own; copy it to a flat folder first"
            )
        state = self._latest().state
        replaced = list(map(dt.date.fromisoformat, state["replaced"]))
        base_df = scan_parquet(self.spark, escape_glob(self.path), self.schema).filter(
            ~self.in_months(replaced)
        )
        if months is not None:
            base_df = base_df.filter(self.in_months(months))
        month_keys = (
            state["folders"] if months is None else map(dt.date.isoformat, months)
        )
        folders = [
            folder for month in month_keys for folder in state["folders"].get(month, [])
        ]
        return base_df.unionByName(self.log.read(folders, self.schema))

    def append(self, df: DataFrame, keeps_unique: bool = False) -> DataFrame:
        """Append rows atomically and read them back. Set ``keeps_unique`` if they add no duplicate keys."""
        return self._write(df, replace=False, keeps_unique=keeps_unique)

    def replace_months(self, df: DataFrame, keeps_unique: bool = False) -> DataFrame:
        """Overwrite each month present in ``df`` and read back the written rows."""
        return self._write(df, replace=True, keeps_unique=keeps_unique)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_MONTH) -> None:
        """Compact each month that is spread over more than ``max_folders`` directories."""
        fragmented = [
            month
            for month, folders in self._latest().state["folders"].items()
            if len(folders) > max_folders
        ]
        if fragmented:
            self.replace_months(
                self.read(list(map(dt.date.fromisoformat, fragmented))),
                keeps_unique=True,
            )

    def mark_unique(self) -> None:
        """Mark the keys as unique. Any later write without ``keeps_unique`` clears the flag."""
        previous = self._latest()
        self.log.commit(previous, previous.state | {"unique": True})

    def is_unique(self) -> bool:
        """Return whether the keys are known to be unique."""
        return self._latest().state["unique"]

    def months_of(self, df: DataFrame) -> set[dt.date]:
        """Return the distinct months in ``df``. Their cardinality is bounded, so they are safe to collect."""
        return {
            row[0]
            for row in df.select(F.trunc(self.date, "month")).distinct().collect()
        }

    def in_months(self, months: Collection[dt.date]) -> Column:
        """Build a predicate that matches rows in any of ``months``.

        Consecutive months are merged into date ranges, so both the predicate and its negation allow data skipping.
        """
        by_ordinal = {month.year * 12 + month.month: month for month in sorted(months)}
        starts = [
            month
            for ordinal, month in by_ordinal.items()
            if ordinal - 1 not in by_ordinal
        ]
        ends = [
            month
            for ordinal, month in by_ordinal.items()
            if ordinal + 1 not in by_ordinal
        ]
        ranges = [
            F.col(self.date).between(start, F.last_day(F.lit(end)))
            for start, end in zip(starts, ends)
        ]
        return reduce(or_, ranges, F.lit(False))

    def superseded_folders(self) -> list[str]:
        """List replaced or uncommitted partition directories. They are safe to delete while no job is running."""
        current = {
            folder
            for folders in self._latest().state["folders"].values()
            for folder in folders
        }
        all_folders = glob(self.spark, self.log.path, "data/*/month=*")
        return [
            folder
            for folder in all_folders
            if "/".join(folder.split("/")[-3:]) not in current
        ]

    def _latest(self) -> Commit:
        version, state = self.log.latest()
        return Commit(version, state or _INITIAL_STATE)

    def _write(self, df: DataFrame, replace: bool, keeps_unique: bool) -> DataFrame:
        previous = self._latest()
        month = F.coalesce(
            F.trunc(self.date, "month"), F.raise_error(f"{self.date} must not be null")
        )
        write_dir = self.log.write(
            df.withColumn("month", month).hint("rebalance", "month"), "month"
        )
        months = [
            folder.rpartition("=")[2]
            for folder in glob(self.spark, self.log.path, f"{write_dir}/month=*")
        ]

        folders, replaced, unique = (previous.state[key] for key in _INITIAL_STATE)
        retained = {} if replace else folders
        state = {
            "folders": folders
            | {
                month: [*retained.get(month, []), f"{write_dir}/month={month}"]
                for month in months
            },
            "replaced": sorted({*replaced, *months}) if replace else replaced,
            "unique": unique and keeps_unique,
        }
        self.log.commit(previous, state)
        return self.log.read([write_dir], df.schema)
