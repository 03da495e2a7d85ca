"""Versioned storage, with one numbered subdirectory per write.

A write is committed once Spark adds its ``_SUCCESS`` marker. A job can therefore fail at any point, readers never
see a partial table, and a plan can read the table it overwrites. Concurrent writers to one table are not supported.
"""

import re
from abc import ABC, abstractmethod
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrameWriter, SparkSession

from linkloom.filesystem import FileSystem

SNAPSHOT = "whole"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8,})-(whole|changes|fold)(\d*)-?(.*)")

# Paths of the versions written by this process. Nothing outside them is ever deleted.
_process_versions: set[str] = set()


class Version(NamedTuple):
    number: int
    kind: str
    buckets: int
    label: str
    path: str


class Versioned(ABC):
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark)

    def exists(self) -> bool:
        return bool(self._current())

    def labels(self) -> list[str]:
        """Return the labels of the committed writes from the latest snapshot onward, oldest first."""
        return [version.label for version in self._current()]

    @abstractmethod
    def superseded(self) -> list[str]:
        """Return the directories that only readers of an earlier version still need."""

    def reclaim(self) -> None:
        """Delete superseded directories written by this process. Plans built before the last write may then fail.

        Output from earlier processes and files added externally are left in place.
        """
        for directory in self.superseded():
            if _process_versions & {directory, directory.rpartition("/")[0]}:
                self._files.remove_output(directory)
                _process_versions.discard(directory)

    def _begun(self) -> list[Version]:
        entries = (
            self._files.entries(self.path) if self._files.exists(self.path) else []
        )
        return sorted(
            Version(
                int(match[1]),
                match[2],
                int(match[3] or 0),
                unquote(match[4]),
                entry.path,
            )
            for entry in entries
            if (match := _VERSION_NAME_PATTERN.fullmatch(entry.name))
        )

    def _current(self) -> list[Version]:
        """Return the latest committed snapshot and all committed versions after it."""
        current_versions = []
        for version in reversed(self._begun()):
            if self._files.exists(f"{version.path}/_SUCCESS"):
                current_versions.insert(0, version)
                if version.kind == SNAPSHOT:
                    break
        return current_versions

    def _required(self) -> list[Version]:
        current_versions = self._current()
        if not current_versions:
            raise FileNotFoundError(f"no table is saved at {self.path}")
        return current_versions

    def _next_number(self) -> int:
        return max((version.number for version in self._begun()), default=0) + 1

    def _save(
        self, writer: DataFrameWriter, version_number: int, kind: str, label: str
    ) -> None:
        """Write a new version. Spark fails if the path exists, so every recorded path was created by this process."""
        path = f"{self.path}/{version_number:08d}-{kind}" + (
            f"-{quote(label, safe='')}" if label else ""
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )
        _process_versions.add(self._files.entry(path).path)
