"""Directory listing and small metadata file I/O on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

from tripmart.functions.quoting import literal

_GLOB_CHARACTERS = "\\{}[]*?"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return "".join(
        "\\" + character if character in _GLOB_CHARACTERS else character
        for character in path
    )


class StoredFile(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._qualified = self._fs.makeQualified(self._hadoop_path(path))
        self.path: str = self._qualified.toString().rstrip("/")

    def relative_path(self, file_url: str) -> str:
        """Return a SQL expression that converts a file URL from Spark's metadata to a path relative to this folder."""
        uri = self._qualified.toUri()
        prefix = f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"
        encoded = f"substring({file_url}, instr({file_url}, {literal(prefix)}) + {len(prefix)})"
        return f"if(contains({file_url}, '%'), url_decode(replace({encoded}, '+', '%2B')), {encoded})"

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the subdirectory ``name``, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def walk(self, name: str = "") -> Iterator[StoredFile]:
        """Recursively yield all files, including hidden ones."""
        for status in self._fs.listStatus(self._at(name)):
            yield from self._files_at(
                f"{name}/{status.getPath().getName()}".lstrip("/"), status
            )

    def hidden_files(self) -> Iterator[StoredFile]:
        """Yield the files that Spark's readers ignore: those with a path component that starts with _ or a dot.

        Globbing runs in Hadoop, so the time spent in Python does not grow with the number of visible files.
        """
        visible_glob = escape_glob(self.path)
        while len(self._fs.globStatus(self._hadoop_path(f"{visible_glob}/*")) or ()):
            for status in self._fs.globStatus(
                self._hadoop_path(f"{visible_glob}/[_.]*")
            ):
                yield from self._files_at(
                    status.getPath().toString().removeprefix(f"{self.path}/"), status
                )
            visible_glob += "/[^_.]*"

    def _files_at(self, name: str, status) -> Iterator[StoredFile]:
        if status.isDirectory():
            yield from self.walk(name)
        else:
            yield StoredFile(name, status.getLen(), status.getModificationTime())

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def read_start(self, name: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_note(self, name: str) -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(bytearray(content))

    def create_note(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._at(f".unfinished-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self._fs.mkdirs(self._at(name).getParent())
        if not self.exists(name) and self._fs.rename(temp_path, self._at(name)):
            return True
        self._fs.delete(temp_path, False)
        if not self.exists(name):
            raise OSError(f"Could not create {self.path}/{name}.")
        return False
