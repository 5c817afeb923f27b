"""Path helpers for any file system the session can access: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A Hadoop path wrapper with the file system operations that the jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for use by code outside the JVM."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def require(self, description: str) -> "Folder":
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return self

    def _matches(self, pattern: str) -> Sequence:
        glob = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{escape_glob(self.path)}/{pattern}"
        )
        return self._fs.globStatus(glob) or ()

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob."""
        return len(self._matches(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob. Intended for small result sets."""
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob, escaped for Spark's readers."""
        return [escape_glob(f"{self.path}/{name}") for name in self.find(pattern)]

    def read_text(self) -> str:
        """Read the file as text. Raise ``ValueError`` on a checksum mismatch."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"damaged file: {self.path}") from error
            raise
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class OwnFolder(Folder):
    """A path created by the current run. A run may delete only paths that it created."""

    def __truediv__(self, name: str) -> "OwnFolder":
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnFolder):
    """A uniquely named temporary folder under ``parent``.

    Unless published, it is deleted when its ``with`` block or the application exits.
    """

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def publish(self, target: Folder) -> None:
        """Publish all contents with a single rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        self._fs.cancelDeleteOnExit(self._path)
        # If another job created the target after the check, the rename moved this folder inside it.
        nested_folder = target / self._path.getName()
        if nested_folder.exists():
            self._fs.rename(nested_folder._path, self._path)
            self._fs.deleteOnExit(self._path)
            raise FileExistsError(target.path)
