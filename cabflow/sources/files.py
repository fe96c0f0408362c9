"""Basic file operations for any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    @property
    def depth(self) -> int:
        """The number of components in the fully qualified path."""
        return self._files.makeQualified(self._hadoop_path).depth()

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._hadoop_path).getLen()

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            s.getPath().getName() for s in self._files.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._hadoop_path)

    @contextmanager
    def working_folder(self) -> Iterator[Location]:
        """Create a temporary subfolder and delete it if the ``with`` block succeeds.

        On failure it is kept so that the next run can recover from it.
        """
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        yield folder
        folder.remove()

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the current job created."""
        self._files.delete(self._hadoop_path, True)

    def rename(self, target: Location) -> None:
        """Move the file or folder to ``target``, which must not exist yet."""
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary payload to the file."""
        stream = self._files.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write a short string to the file."""
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Atomically create the file with ``text``, or raise ``FileExistsError`` if it exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._files.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            temp_file.remove()
            raise (FileExistsError if self.exists() else OSError)(
                f"Could not create {self.path}"
            )

    def read_bytes(self, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or up to ``max_bytes`` from the start of any file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        return self.read_bytes().decode()


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
