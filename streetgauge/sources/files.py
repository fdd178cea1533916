"""File system operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

from streetgauge.session import get_shared_dir

_NOTE = "note"


def resolve_delivery_name(delivery: str | None) -> str:
    """Validate a delivery name for use in a directory name, or generate a unique one if none is given."""
    if delivery is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", delivery):
        raise ValueError(
            f"a delivery is named with letters, digits, '.', '_' and '-', not {delivery!r}"
        )
    return delivery


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self.claimed: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified, normalised URI of the directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory or, by default, whether the directory itself exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def read_note(self, name: str) -> str:
        """Read the text that :meth:`write_note` stored under ``name``."""
        stream = self._fs.open(self._hadoop_path(self / f"{name}/{_NOTE}"))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> bool:
        """Write a short text under ``name`` if absent, and return whether the stored text matches ``text``.

        Only one concurrent writer succeeds. The text is stored inside a directory because, on some file systems,
        renaming a file would overwrite another writer's file.
        """
        with self.staging() as staging_dir, suppress(FileExistsError):
            stream = self._fs.create(self._hadoop_path(self / f"{staging_dir}/{_NOTE}"))
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.rename(staging_dir, name)
        return self.read_note(name) == text

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename a subdirectory. Raise ``FileExistsError`` if the target already exists."""
        target = self._hadoop_path(self / new_name)
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(self / name), target):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def claim(self, name: str) -> str:
        """Create a subdirectory owned by this instance and return its path. It must not already exist."""
        if self.exists(name):
            raise FileExistsError(self / name)
        self._fs.mkdirs(self._hadoop_path(self / name))
        self.claimed.add(name)
        return self / name

    def discard(self, name: str) -> None:
        """Delete a subdirectory only if this instance created it with :meth:`claim`."""
        if name in self.claimed:
            self.claimed.remove(name)
            self._fs.delete(self._hadoop_path(self / name), True)

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[str]:
        """Yield the name of a new subdirectory that is deleted on exit. Spark ignores names starting with ``_``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.claim(name)
        try:
            yield name
        finally:
            self.discard(name)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary directory under the shared directory, and delete it on exit."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    with shared_dir.staging("streetgauge") as name:
        yield shared_dir / name
