"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to a new folder and is committed only once Spark writes its ``_SUCCESS`` marker.
Existing folders are never modified or deleted, so a retried batch is skipped and partial writes are never read.

To keep reads fast, the newest folders are compacted once enough of them share a generation (compaction level).
Each row is therefore copied once per generation rather than on every compaction.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from loadprint.storage import glob_paths

FOLDERS_PER_MERGE = 16
PAGE_ROWS = 2048


class _Folder(NamedTuple):
    last_batch: int
    generation: int
    path: str


class BatchTable:
    """An append-only table that stores each row's batch ID in the ``batch`` column.

    Each folder is sorted by the ``order`` columns so that filters on them can skip most Parquet pages.
    ``page_rows`` limits the number of rows per page.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: Sequence[str] = (),
        page_rows: int = PAGE_ROWS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._order, self._page_rows = order, page_rows
        self._schema = None

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((folder.last_batch for folder in self._live_folders()), default=-1)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` under a new, higher batch ID. Retrying the latest batch is a no-op."""
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.folder} is already at batch {last_batch_id}, not {batch_id}; was its checkpoint reset?"
            )
        if batch_id > last_batch_id:
            self._write(
                batch_id, 0, rows.withColumn("batch", lit(batch_id).cast("bigint"))
            )

    def rows(self) -> DataFrame:
        """Read all committed batches. At least one must exist."""
        return self._scan(self._live_folders())

    def compact(self) -> None:
        """Merge the newest folders repeatedly while at least ``FOLDERS_PER_MERGE`` of them share a generation."""
        while live_folders := self._live_folders():
            candidates = [
                folder
                for folder in live_folders
                if folder.generation == live_folders[-1].generation
            ]
            if len(candidates) < FOLDERS_PER_MERGE:
                return
            self._write(
                live_folders[-1].last_batch,
                live_folders[-1].generation + 1,
                self._combine(self._scan(candidates)),
            )

    def unused_folders(self) -> list[str]:
        """List folders superseded by compaction or left by interrupted writes. They can be deleted between runs."""
        live_paths = {folder.path for folder in self._live_folders()}
        return [
            path
            for path in glob_paths(self.spark, f"{self.folder}/*-*-*")
            if path not in live_paths
        ]

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting consecutive batches."""
        return rows

    def _write(self, last_batch_id: int, generation: int, rows: DataFrame) -> None:
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "parquet.page.row.count.limit": self._page_rows,
        }
        writer = (rows.orderBy(*self._order) if self._order else rows).write.options(
            **options
        )
        writer.parquet(
            f"{self.folder}/{last_batch_id:012d}-{generation:02d}-{uuid.uuid4().hex}"
        )
        self._schema = rows.schema

    def _scan(self, folders: list[_Folder]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"{self.folder} holds no complete batch")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _live_folders(self) -> list[_Folder]:
        """List committed folders, oldest first, excluding those superseded by compaction."""
        folders: list[_Folder] = []
        for marker in glob_paths(self.spark, f"{self.folder}/*-*-*/_SUCCESS"):
            path = marker.rpartition("/")[0]
            last_batch_id, generation = map(int, path.rpartition("/")[2].split("-")[:2])
            while folders and (
                folders[-1].generation < generation
                or folders[-1].last_batch == last_batch_id
            ):
                folders.pop()
            folders.append(_Folder(last_batch_id, generation, path))
        return folders


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where later batches update or delete earlier rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder, order)
        self.keys = list(keys)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. Rows where ``removed`` is true are tombstones that delete their key."""
        self.append(
            batch_id,
            (
                rows
                if "removed" in rows.columns
                else rows.withColumn("removed", lit(False))
            ),
        )
        self.compact()

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._combine(self.rows()).filter("NOT removed").drop("removed")

    def _combine(self, rows: DataFrame) -> DataFrame:
        if list(self._order) == self.keys:
            # Range partitioning keeps adjacent keys together for better compression and saves a shuffle in compaction.
            rows = rows.repartitionByRange(*self.keys)
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")
