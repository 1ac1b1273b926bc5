"""File listing and small-file I/O on any storage Spark can access, using the Hadoop FileSystem API."""

import re
from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True, order=True)
class FileInfo:
    """Metadata for a data file. ``uri`` is its path in the format of Spark's ``_metadata.file_path``."""

    path: str
    uri: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def literal_pattern(self) -> str:
        """The path with glob characters escaped, so that it matches only this file."""
        return _GLOB_CHARACTER.sub(r"\\\g<0>", self.path)


class Storage:
    """File operations for paths on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and without a trailing slash."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else []
        )

    def data_files(self, pattern: str) -> list[FileInfo]:
        """List the files that match a path or glob pattern, or are directly inside a matching directory.

        As in Spark, names that start with ``_`` or ``.`` are ignored.
        """
        files = [
            self._describe(status)
            for status in self._entries(pattern)
            if status.isFile()
        ]
        if not files:
            raise FileNotFoundError(f"no data files match {pattern}")
        return sorted(files)

    def data_sets(self, pattern: str) -> dict[FileInfo, list[FileInfo]]:
        """Like :meth:`data_files`, but treat each subdirectory as one dataset of all files under it, sorted by path."""
        datasets = {
            self._describe(status): sorted(self._files_below(status))
            for status in self._entries(pattern)
        }
        if not any(datasets.values()):
            raise FileNotFoundError(f"no data files match {pattern}")
        return {
            dataset: part_files
            for dataset, part_files in sorted(datasets.items())
            if part_files
        }

    def _entries(self, pattern: str) -> list:
        fs, hadoop_path = self._locate(pattern)
        listings = (
            self._inside(match) if match.isDirectory() else [match]
            for match in fs.globStatus(hadoop_path) or ()
        )
        return _filter_visible(entry for entries in listings for entry in entries)

    def _inside(self, dir_status) -> list:
        return _filter_visible(
            dir_status.getPath()
            .getFileSystem(self._conf)
            .listStatus(dir_status.getPath())
        )

    def _files_below(self, status) -> list[FileInfo]:
        if status.isFile():
            return [self._describe(status)]
        return [
            file for entry in self._inside(status) for file in self._files_below(entry)
        ]

    def _describe(self, status) -> FileInfo:
        path = status.getPath().toString()
        return FileInfo(
            path,
            self._hadoop_path(path).toUri().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

    def read_first_line(self, path: str) -> str:
        """Read the first line of a plain or compressed UTF-8 file, stripping any byte order mark."""
        fs, hadoop_path = self._locate(path)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        ).getCodec(hadoop_path)
        java_io = self._jvm.java.io
        with closing(fs.open(hadoop_path)) as stream:
            reader = java_io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            return (java_io.BufferedReader(reader).readLine() or "").removeprefix(
                "\N{BYTE ORDER MARK}"
            )

    def write_line(self, path: str, line: str) -> None:
        """Create a one-line file. Fails if it already exists."""
        self.write_bytes(path, f"{line}\n".encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(content))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if the target already exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._hadoop_path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def refuse_overlap(self, input_path: str, *output_paths: str) -> None:
        """Raise if an output is inside the input directory or contains it, to avoid reading or overwriting the wrong data."""
        wildcard = _GLOB_CHARACTER.search(str(input_path))
        base_path = (
            (str(input_path)[: wildcard.start()].rpartition("/")[0] or ".")
            if wildcard
            else input_path
        )
        input_dir = self.qualify(base_path) + "/"
        for output_path in output_paths:
            output_dir = self.qualify(output_path) + "/"
            if output_dir.startswith(input_dir) or input_dir.startswith(output_dir):
                raise ValueError(f"the output {output_path} overlaps {input_path}")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Generate a unique directory path under ``parent`` for this run to write to."""
        return OwnFolder(self, parent, prefix)


class OwnFolder:
    """A uniquely named directory owned by this run. The library never deletes any other kind of path."""

    def __init__(self, storage: Storage, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._fs, self._located = storage._locate(self.path)

    def discard(self) -> None:
        self._fs.delete(self._located, True)

    def discard_on_exit(self) -> None:
        """Create the directory now and delete it when the application exits."""
        self._fs.mkdirs(self._located)
        self._fs.deleteOnExit(self._located)


def _filter_visible(statuses: Iterable) -> list:
    return [
        status
        for status in statuses
        if not status.getPath().getName().startswith(("_", "."))
    ]
