"""Storage paths that resolve consistently in Spark, on the driver and in executor tasks."""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import lru_cache
from typing import NoReturn

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on a mounted file system, HDFS or an object store."""

    uri: str
    filesystem: FileSystem | _HadoopFileSystemAdapter = field(compare=False, repr=False)
    path: str = field(repr=False)

    def __truediv__(self, relative_path: str) -> Location:
        """Return a child location. Names often come from data, so segments that allow path traversal are rejected."""
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"{relative_path!r} is not a path inside {self.uri}")
        return Location(
            f"{self.uri}/{relative_path}",
            self.filesystem,
            f"{self.path}/{relative_path}",
        )

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so that Spark's readers treat it as a literal path."""
        return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", self.uri)

    @property
    def parent(self) -> Location:
        return Location(
            self.uri.rpartition("/")[0], self.filesystem, posixpath.dirname(self.path)
        )

    @property
    def opens_in_tasks(self) -> bool:
        """Whether Python workers can open this location. If not, tasks must use Spark's readers and writers."""
        return not isinstance(self.filesystem, _HadoopFileSystemAdapter)

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != FileType.NotFound

    def is_file(self) -> bool:
        return self.filesystem.get_file_info(self.path).is_file

    def entries(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the path is missing or a file."""
        if self.filesystem.get_file_info(self.path).type != FileType.Directory:
            return []
        return sorted(
            info.base_name
            for info in self.filesystem.get_file_info(FileSelector(self.path))
        )

    def make_folder(self) -> None:
        self.filesystem.create_dir(self.path)

    def read_bytes(self) -> bytes:
        with self.filesystem.open_input_stream(self.path, compression=None) as stream:
            return stream.read()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    @contextmanager
    def writer(self) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so a retried task leaves no partial file at this path."""
        self.parent.make_folder()
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        with self.filesystem.open_output_stream(
            temp_file.path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        self.filesystem.move(temp_file.path, self.path)

    def write_bytes(self, content: bytes) -> None:
        with self.writer() as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_json(self, value: object) -> None:
        self.write_text(json.dumps(value, indent=2, ensure_ascii=False) + "\n")


PathLike = str | os.PathLike | Location


def resolve_location(
    spark: SparkSession, where: PathLike, *, is_shared: bool = False
) -> Location:
    """Resolve a path as Spark does, using the cluster's default file system if it has no scheme.

    If the default is the local disk, a cluster requires an explicit ``file://`` to confirm that the path is a shared
    mount. ``is_shared`` has the same effect, for paths that must be accessible from every node anyway.
    """
    if isinstance(where, Location):
        return where
    uri = os.fspath(where).rstrip("/")
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", uri):
        default_fs = _default_filesystem(spark)
        if default_fs.startswith("file:"):
            if not is_shared and not spark.sparkContext.master.startswith("local"):
                raise ValueError(
                    f"{uri!r} would be each machine's own; give a URI, with file:// for a shared mount"
                )
            uri = f"file://{os.path.abspath(uri)}"
        elif uri.startswith("/"):
            uri = default_fs.rstrip("/") + uri
        else:
            raise ValueError(
                f"{uri!r} must be an absolute path or a URI on {default_fs}"
            )
    if uri.startswith("file:"):
        return Location(
            uri, LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
        )
    try:
        return Location(uri, *FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri)))
    except (pa.ArrowException, OSError):
        return Location(uri, _HadoopFileSystemAdapter(spark), uri)


def get_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI, using the session's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class _HadoopFileSystemAdapter:
    """Minimal file system adapter for tables and small files on storage that Spark supports but PyArrow does not."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __reduce__(self) -> NoReturn:
        raise OSError(
            "A job whose tasks open loose files needs storage that PyArrow can open"
        )

    def get_file_info(self, where: str | FileSelector) -> FileInfo | list[FileInfo]:
        fs, path = self._open(
            where.base_dir if isinstance(where, FileSelector) else where
        )
        if isinstance(where, FileSelector):
            return [self._described(status) for status in fs.listStatus(path)]
        if not fs.exists(path):
            return FileInfo(where, FileType.NotFound)
        return self._described(fs.getFileStatus(path))

    def open_input_stream(self, where: str, compression: None = None) -> pa.NativeFile:
        fs, path = self._open(where)
        with closing(fs.open(path)) as stream:
            return pa.BufferReader(bytes(stream.readAllBytes()))

    def create_dir(self, where: str) -> None:
        fs, path = self._open(where)
        if not fs.mkdirs(path):
            raise OSError(f"Could not make the folder {where}")

    @contextmanager
    def open_output_stream(
        self, where: str, compression: None = None, buffer_size: int = 0
    ) -> Iterator[pa.NativeFile]:
        buffer = pa.BufferOutputStream()
        yield buffer
        fs, path = self._open(where)
        with closing(fs.create(path)) as stream:
            stream.write(buffer.getvalue().to_pybytes())

    def move(self, source: str, target: str) -> None:
        (fs, source_path), (_, target_path) = self._open(source), self._open(target)
        if fs.exists(target_path):
            # FileSystem.rename fails if the target exists. FileContext.rename overwrites it, atomically on HDFS.
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(target_path.toUri(), fs.getConf()).rename(
                source_path, target_path, options
            )
        elif not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source} to {target}")

    def delete_file(self, where: str) -> None:
        fs, path = self._open(where)
        fs.delete(path, False)

    def delete_dir(self, where: str) -> None:
        fs, path = self._open(where)
        fs.delete(path, True)

    def _open(self, uri: str) -> tuple:
        return get_hadoop_path(self._spark, uri)

    @staticmethod
    def _described(status) -> FileInfo:
        file_type = FileType.File if status.isFile() else FileType.Directory
        return FileInfo(status.getPath().toString(), file_type, size=status.getLen())


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@lru_cache(maxsize=1)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value
