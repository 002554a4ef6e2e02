"""File utilities for any file system accessible to the Spark session."""

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def files(self) -> dict[str, list[int]]:
        """Map each data file at or under this path to its size and modification time."""
        entries = (
            (status.getPath(), status) for status in self._system.listStatus(self._path)
        )
        file_stats = {}
        for path, status in entries:
            if path.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                file_stats |= Location(self._spark, path.toString()).files()
            else:
                file_stats[path.toString()] = [
                    status.getLen(),
                    status.getModificationTime(),
                ]
        return file_stats

    def modified(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def row_groups(self) -> int:
        """Return a Parquet file's row group count, which caps its read parallelism."""
        reader = self._spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return reader.readFooter(self._system.getConf(), self._path).getBlocks().size()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        if not self._system.rename(self._path, Location(self._spark, path)._path):
            raise OSError(f"could not move {self.uri} to {path}")


class TemporaryFolder(Location):
    """A new, uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/roadtide-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use inside a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
