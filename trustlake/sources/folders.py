"""Versioned folders of a table. Plain Parquet has no atomic overwrite, so every write goes to a new folder::

    <table>/<n>/           all rows, from an overwrite
    <table>/<n>-<name>/    only the rows that a named batch inserted, updated or deleted
    <table>/<n>.all/       a snapshot of all rows after the preceding batches

A folder is committed once Spark writes its ``_SUCCESS`` marker, so a failed write leaves the table unchanged.
"""

import json
import re
from itertools import batched
from math import ceil, inf
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trustlake.operators.groups import union_all
from trustlake.sources.filesystem import (
    glob,
    hadoop_path,
    literal_pattern,
    read_text,
    write_text,
)

SNAPSHOT_SUFFIX = ".all"

# Query planning gets slow beyond this many scans, so each scan reads more files instead.
_MAX_SCANS = 64


class Folder(NamedTuple):
    number: int
    suffix: str
    path: str

    @classmethod
    def at(cls, path: str) -> Self:
        number, suffix = re.search(r"/(\d+)([^/]*)$", path).groups()
        return cls(int(number), suffix, path)

    @property
    def batch(self) -> str:
        """The batch name, or an empty string for a full version (an overwrite or snapshot)."""
        return self.suffix.partition("-")[2]


class TableFolders:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._made: dict[int, str] = {}

    def create(self, suffix: str, schema: StructType) -> Folder:
        """Create the next folder and save its schema, which can't be inferred from partitioned or missing files."""
        number = max([0, *[folder.number for folder in self._all()]]) + 1
        path = self._made[number] = f"{self.path}/{number}{suffix}"
        write_text(self.spark, f"{path}/_schema", schema.json())
        return Folder.at(path)

    def scan(self, *folders: Folder, **metadata_columns: StructType | str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(read_text(self.spark, f"{folders[0].path}/_schema"))
        )
        for name, data_type in metadata_columns.items():
            schema.add(name, data_type)
        df = self.spark.read.schema(schema).parquet(
            *[literal_pattern(folder.path) for folder in folders]
        )
        return df if df.columns == schema.names else df.select(schema.names)

    def scan_by_file(self, folder: Folder) -> DataFrame:
        """Scan an unpartitioned folder with about one file per task, for small files that are expensive to process.

        Spark packs a scan's small files into one task per core, so each scan gets only one file per core.
        """
        full_df = self.scan(folder)
        files = glob(self.spark, f"{literal_pattern(folder.path)}/*.parquet")
        num_tasks = self.spark.conf.get(
            "spark.sql.files.minPartitionNum",
            str(self.spark.sparkContext.defaultParallelism),
        )
        files_per_scan = max(int(num_tasks), ceil(len(files) / _MAX_SCANS))
        if len(files) <= files_per_scan:
            return full_df
        reader = self.spark.read.schema(full_df.schema)
        return union_all(
            reader.parquet(*paths)
            for paths in batched(map(literal_pattern, files), files_per_scan)
        )

    def matching(self, pattern: str) -> list[str]:
        return glob(self.spark, f"{literal_pattern(self.path)}/{pattern}")

    def since_overwrite(self) -> list[Folder]:
        """Return the committed folders from the last overwrite onward, or all of them if there was no overwrite."""
        return _get_folders_since_overwrite(self._complete())

    def current(self, before: str | None = None) -> tuple[Folder | None, list[Folder]]:
        """Return the latest full version, if any, and the batches after it, optionally as of just ``before`` a batch."""
        folders = self.since_overwrite()
        cutoff = next(
            (folder.number for folder in folders if folder.batch == before), inf
        )
        base = max(
            (
                folder
                for folder in folders
                if not folder.batch and folder.number < cutoff
            ),
            default=None,
        )
        return base, [
            folder
            for folder in folders
            if (base.number if base else 0) < folder.number < cutoff
        ]

    def superseded(self) -> list[Folder]:
        """Return the folders that are safe to delete.

        The last two full versions, the last overwrite with its batches, and any write in progress are retained.
        """
        committed = self._complete()
        previous_version = [
            0,
            0,
            *[folder.number for folder in committed if not folder.batch],
        ][-2]
        retained = {
            folder.number for folder in committed if folder.number >= previous_version
        }
        retained |= {
            folder.number
            for folder in _get_folders_since_overwrite(committed)
            if folder.suffix != SNAPSHOT_SUFFIX
        }
        expired = set(range(max(retained, default=0))) - retained
        return [folder for folder in self._all() if folder.number in expired]

    def remove_own_superseded(self) -> None:
        """Delete the superseded folders that this instance created."""
        for folder in self.superseded() if len(self._made) > 1 else ():
            if folder.number in self._made:
                fs, folder_path = hadoop_path(self.spark, self._made.pop(folder.number))
                fs.delete(folder_path, True)

    def _all(self) -> list[Folder]:
        return sorted(map(Folder.at, self.matching("[0-9]*")))

    def _complete(self) -> list[Folder]:
        return sorted(
            Folder.at(marker.removesuffix("/_SUCCESS"))
            for marker in self.matching("[0-9]*/_SUCCESS")
        )


def _get_folders_since_overwrite(folders: list[Folder]) -> list[Folder]:
    return folders[
        max(
            (index for index, folder in enumerate(folders) if not folder.suffix),
            default=0,
        ) :
    ]
