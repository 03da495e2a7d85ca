"""File operations that Spark's readers don't provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

# Hadoop's checksum layer for local files can't open names containing a colon. These settings bypass it.
_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_SPARK_OUTPUT_PATTERN = re.compile(r"_SUCCESS|part-\d+-[0-9a-f-]{36}[.-]c\d+.*")


class FileEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool


class FileSystem:
    """Wrapper around the Hadoop FileSystem API.

    ``any_name`` disables local checksums to support arbitrary file names. Use it for external files, which have
    no checksum files anyway.
    """

    def __init__(self, spark: SparkSession, any_name: bool = False):
        self._conf = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        if any_name:
            self._conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(
                self._conf
            )
            for setting in _NO_CHECKSUM_CONF.items():
                self._conf.set(*setting)

    def locate(self, path: str):
        """Return the Hadoop FileSystem and Path objects for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        fs, hadoop_path = self._existing(path)
        return _entry_from_status(fs.getFileStatus(hadoop_path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the direct children of ``folder`` sorted by name, including hidden and empty files."""
        fs, hadoop_path = self._existing(folder)
        statuses = fs.listStatus(hadoop_path)
        return sorted(_entry_from_status(statuses[i]) for i in range(len(statuses)))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def uri_name(self, path: str) -> str:
        """Return the URI-encoded basename of ``path``, as it appears in a scan's ``_metadata.file_path``."""
        return self._path_class(path).toUri().getRawPath().rpartition("/")[2]

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def readable_paths(
        self, entries: Iterable[FileEntry]
    ) -> tuple[list[str], dict[str, str]]:
        """Return the paths and reader options Spark needs to read exactly these entries, whatever their names.

        Spark skips hidden entries, so they are mounted under a ViewFs alias. No data is copied.
        """
        paths, options = [], {"__globPaths__": "false"}
        for entry in entries:
            paths.append(entry.path)
            if ":" in entry.name or entry.is_folder:
                options |= _NO_CHECKSUM_CONF
            if is_hidden(entry.name):
                alias = f"alias{uuid.uuid4().hex}"
                options[f"fs.viewfs.mounttable.{alias}.link./{alias}"] = (
                    self._path_class(entry.path).toUri().toString()
                )
                paths[-1] = f"viewfs://{alias}/{alias}"
        return paths, options

    def remove_output(self, folder: str) -> None:
        """Delete Spark output files under ``folder``, along with any folders this leaves empty."""
        for entry in self.entries(folder):
            if entry.is_folder and "=" in entry.name:
                self.remove_output(entry.path)
            elif _SPARK_OUTPUT_PATTERN.fullmatch(entry.name):
                self._remove(entry.path)
        if not self.entries(folder):
            self._remove(folder)

    def _remove(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.delete(hadoop_path, False)

    def _existing(self, path: str):
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        return fs, hadoop_path


def _entry_from_status(status) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(path.rpartition("/")[2], path, status.isDirectory())


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name, even when it is requested explicitly."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
