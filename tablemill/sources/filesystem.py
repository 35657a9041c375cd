"""Directory and small metadata file operations on any file system that Spark supports."""

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark ``uri`` to a PyArrow file system and path for use by Python code in a task."""
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._root)

    def names(self) -> Iterator[str]:
        """Return the names of the directory's entries."""
        return (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of the URIs, in ``DataFrame.inputFiles`` format, is under this directory."""
        prefix = self._files.makeQualified(self._root).toUri().getPath() + "/"
        return any(unquote(urlsplit(uri).path).startswith(prefix) for uri in uris)

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._root).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Intended for scratch directories only."""
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named file exists in the directory."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def read(self, name: str) -> str:
        """Read the named file as text."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if the target already exists."""
        temp_path = self._hadoop_path(self._root, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(
                f"{self._root.toString()}/{name} was written by someone else"
            )
