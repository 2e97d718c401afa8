"""Path utilities for any Hadoop-compatible file system, and versioned output with atomic commits."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"
_CHUNK_BYTES = 1 << 16


class Folder:
    """A path wrapper with the file system operations the jobs need. Used for metadata and headers, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, as it appears in file system listings."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries matching the pattern, sorted by name. The list is empty if this folder is missing."""
        return [self / name for name in sorted(self._matches(pattern))]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching the pattern, keyed by relative path."""
        return {
            name: status.getLen() for name, status in self._matches(pattern).items()
        }

    def files(self) -> list[str]:
        """List all files recursively as sorted relative paths. The list is empty if this folder is missing."""
        paths = []
        for status in self._system.listStatus(self._location) if self.exists() else []:
            name = status.getPath().getName()
            paths += (
                [name]
                if status.isFile()
                else [f"{name}/{subpath}" for subpath in (self / name).files()]
            )
        return sorted(paths)

    def data_files(self) -> Iterator[Folder]:
        """Yield this path if it is a file, otherwise the files in this folder that Spark would read."""
        return (
            entry
            for entry in ([self] if self.is_file() else self.glob("[^._]*"))
            if entry.is_file()
        )

    def lines(self, encoding: str) -> Iterator[str]:
        """Yield this file's lines, decompressing if needed. Meant for reading headers; close the iterator when done."""
        java = self.spark._jvm.java
        with closing(
            java.io.BufferedReader(java.io.InputStreamReader(self._open(), encoding))
        ) as reader:
            while (line := reader.readLine()) is not None:
                yield f"{line}\n"

    def chunks(self) -> Iterator[bytes]:
        """Like ``lines``, but yield byte chunks, for files whose lines may be arbitrarily long."""
        with closing(self._open()) as stream:
            while chunk := stream.readNBytes(_CHUNK_BYTES):
                yield chunk

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it is missing."""
        return b"".join(self.chunks()).decode() if self.exists() else ""

    def write_text(self, content: str) -> None:
        """Write a small text file at this path. Fails if it already exists."""
        with closing(self._system.create(self._location, False)) as stream:
            stream.write(content.encode())

    def read_json(self, default: dict) -> dict:
        """Parse a small JSON file, returning ``default`` if it is missing or empty."""
        content = self.read_text()
        return json.loads(content) if content else default

    def write_json(self, content: dict) -> None:
        """Write a small JSON file at this path. Fails if it already exists."""
        self.write_text(json.dumps(content, indent=1, sort_keys=True))

    def move_to(self, target: Folder) -> None:
        """Move this file or folder to ``target``. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target.parent._location)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty file at this path. Fails if it already exists."""
        self._system.create(self._location, False).close()

    def _matches(self, pattern: str) -> dict:
        statuses = self._system.globStatus((self / pattern)._location) or []
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status
            for status in statuses
        }

    def _open(self):
        codecs = self.spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
        return codecs.createInputStream(
            self.spark._jsc.hadoopConfiguration(), self._location
        )


class TemporaryFolder(Folder):
    """A folder created by this run and deleted on application exit or by calling ``remove``."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def keep(self) -> None:
        """Cancel deletion of the folder on application exit."""
        self._system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class VersionedOutput:
    """An output stored as ``version=000001``, ``version=000002`` and so on. Concurrent writers are not supported.

    A version is committed once it has a ``_COMPLETE`` marker, and the latest committed version supersedes earlier ones.
    An interrupted write therefore leaves the previous version readable, and no job ever has to delete a file.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def _attempts(self) -> dict[int, Folder]:
        return {
            int(entry.name.partition("=")[2]): entry
            for entry in self.folder.glob("version=*")
        }

    def newest_first(self) -> Iterator[Folder]:
        """Yield the committed versions from newest to oldest."""
        versions = self._attempts()
        return (
            versions[number]
            for number in sorted(versions, reverse=True)
            if (versions[number] / COMPLETE_MARKER).exists()
        )

    def exists(self) -> bool:
        return any(self.newest_first())

    def current(self) -> Folder:
        for version in self.newest_first():
            return version
        raise FileNotFoundError(
            f"Nothing complete has been written to {self.folder.path}"
        )

    @contextmanager
    def writing(self, resume: bool = False) -> Iterator[Folder]:
        """Yield the folder for the next version, and commit it if the block exits without an error.

        With ``resume``, reuse the latest version's folder if it was never committed.
        """
        versions = self._attempts()
        latest_number = max(versions, default=0)
        is_uncommitted = (
            versions and not (versions[latest_number] / COMPLETE_MARKER).exists()
        )
        version = (
            versions[latest_number]
            if resume and is_uncommitted
            else self.folder / f"version={latest_number + 1:06d}"
        )
        yield version
        (version / COMPLETE_MARKER).touch()
