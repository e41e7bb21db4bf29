"""A commit log for atomic state updates on non-transactional storage.

Data is written to immutable directories. A change is committed by writing one small numbered file, which holds
the complete new state and so identifies the active data directories::

    data/3f9c.../
    states/00000001.json

Concurrent writers are not supported. Readers always see a committed snapshot.
"""

import bisect
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.files import (
    escape_glob,
    resolve_hadoop_path,
    read_small_file,
    write_small_file,
)

_COMMIT_NUMBER_RANGE = range(1, 10**8)


class Commit(NamedTuple):
    """A commit number and its state. Before the first commit, the number is 0 and the state is empty."""

    number: int
    state: dict


@dataclass(frozen=True)
class CommitLog:
    """Manages the commits and data directories under ``path``."""

    spark: SparkSession
    path: str

    def latest(self) -> Commit:
        """Find the latest commit by binary search, with no directory listing and a cost independent of log length."""
        fs, root = resolve_hadoop_path(self.spark, self.path)
        number = bisect.bisect_left(
            _COMMIT_NUMBER_RANGE,
            True,
            key=lambda n: not fs.exists(root.suffix(_commit_path(n))),
        )
        return Commit(
            number,
            (
                json.loads(
                    read_small_file(self.spark, self.path + _commit_path(number))
                )
                if number
                else {}
            ),
        )

    def commit(self, previous: Commit, state: dict) -> None:
        """Write ``state`` as the next commit after ``previous``. Fails if that commit already exists."""
        write_small_file(
            self.spark,
            self.path + _commit_path(previous.number + 1),
            json.dumps(state).encode(),
        )

    def write(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write Parquet to a new data directory and return its relative path for a commit to reference."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def read(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given data or partition directories, returning an empty DataFrame if there are none."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        paths = (escape_glob(f"{self.path}/{folder}") for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _commit_path(number: int) -> str:
    return f"/states/{number:08d}.json"
