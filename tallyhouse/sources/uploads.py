"""CSV uploads from a table or directory, split by whether a single task can analyse one of a file's columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import SEPARATOR
from tallyhouse.functions.text import count_items
from tallyhouse.operators.skew import ALL_LARGE, ALL_SMALL, HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.session import get_skew_threshold_rows
from tallyhouse.sources.csv_chunks import CsvChunks, chunk_contents, chunk_pages
from tallyhouse.sources.text_pages import read_pages

_FILE_COLUMNS = ("file_id", "file_name", "content")


@dataclass(frozen=True)
class Uploads:
    """CSV chunks of the ``small`` files and, if there are any, the ``large`` files."""

    small: CsvChunks
    large: CsvChunks | None = None

    @classmethod
    def from_table(cls, files: DataFrame, sep: str = SEPARATOR) -> Uploads:
        """Load a table with one file per row. Large files are detected by line count, without parsing."""
        candidates = files.filter(
            F.length("content") > get_skew_threshold_rows(files.sparkSession)
        )
        hot_keys = HotKeys.from_sizes(
            candidates, ["file_id"], count_items(F.col("content").cast("string"), "\n")
        )
        splits = hot_keys.split(files) if hot_keys else [files]
        return cls(*(chunk_contents(df.select(*_FILE_COLUMNS), sep) for df in splits))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, sep: str = SEPARATOR
    ) -> Uploads:
        """Load every file under ``folder`` as raw bytes, regardless of its name or size."""
        chunks = chunk_pages(read_pages(spark, folder), sep).df
        sizes = chunks.groupBy("file_id").agg(F.max("first_record").alias("records"))
        hot_keys = HotKeys.from_sizes(sizes, ["file_id"], "records")
        return cls(
            *(
                CsvChunks(df, sep)
                for df in (hot_keys.split(chunks) if hot_keys else [chunks])
            )
        )

    def chunks(self) -> CsvChunks:
        """Return the chunks of all files."""
        return (
            self.small
            if self.large is None
            else CsvChunks(self.small.df.union(self.large.df), self.small.sep)
        )

    def by_size(
        self,
        parse: Callable[[CsvChunks], DataFrame],
        analyse: Callable[[DataFrame, HotKeys], DataFrame],
    ) -> DataFrame:
        """Parse and analyse small and large files separately, passing ``ALL_SMALL`` or ``ALL_LARGE`` to ``analyse``.

        Operators scan a large group several times, so the large files are parsed once and materialized.
        """
        small_result = analyse(parse(self.small), ALL_SMALL)
        if self.large is None:
            return small_result
        return small_result.unionByName(
            analyse(materialize(parse(self.large)), ALL_LARGE)
        )
