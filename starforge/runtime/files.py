"""Utilities for small control files on any Hadoop-compatible file system."""

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer without starting a Spark job."""
    hadoop = spark._jvm.org.apache.hadoop
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    file = parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields()
        ]


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry (by default, the directory itself) exists."""
        return self._fs.exists(self._path(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Create or overwrite a text file."""
        stream = self._fs.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_once(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        self.write(temp_name, text)
        temp_path = self._path(temp_name)
        target_path = self._path(name)
        self._fs.mkdirs(target_path.getParent())
        try:
            if self._fs.getUri().getScheme() != "file":
                return not self._fs.exists(target_path) and self._fs.rename(
                    temp_path, target_path
                )
            # A POSIX rename overwrites an existing target, whereas a hard link fails.
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(temp_path, False)

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination's parent directory must exist."""
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.location}")

    def age_seconds(self, name: str) -> float:
        """Return the seconds since a file was last modified."""
        return (
            time.time()
            - self._fs.getFileStatus(self._path(name)).getModificationTime() / 1000
        )

    def total_bytes(self) -> int:
        """Return the total size in bytes of this location, including subdirectories."""
        return self._fs.getContentSummary(self._path("")).getLength()

    def session_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        name = self._new_child(prefix)
        self._fs.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self._new_child(prefix)
        try:
            yield f"{self.location}/{name}"
        finally:
            self._fs.delete(self._path(name), True)

    def _new_child(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(name)
        return name

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")
