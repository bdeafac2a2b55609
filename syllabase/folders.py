"""Directory operations on any file system Spark supports (HDFS, object stores, local disk)."""

from pyspark.sql import SparkSession


class Folder:
    """Thin wrapper around the Hadoop FileSystem calls that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._as_path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def has(self, relative_path: str) -> bool:
        """Return whether `relative_path` exists under the folder."""
        return self._system.exists(self._as_path(f"{self.path}/{relative_path}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def put(self, file_name: str, content: bytes) -> None:
        """Write a small file to the folder, overwriting it if it exists."""
        stream = self._system.create(self._as_path(f"{self.path}/{file_name}"), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_for_this_run(self) -> None:
        """Create a temporary folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def remove(self) -> None:
        """Delete the folder recursively. Intended for folders the caller has just created."""
        self._system.delete(self._handle, True)
