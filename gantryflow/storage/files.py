"""File system utilities for HDFS, object stores and local disk."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for use by other libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def changed_at(self) -> float:
        """Return the modification time in epoch seconds."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def date_files_by_name(self) -> None:
        """Reassign modification times in this directory so that a file stream reads its files in name order."""
        statuses = {
            status.getPath().getName(): status
            for status in self._system.listStatus(self._path)
        }
        last_mtime_ms = 0
        mtimes = sorted(status.getModificationTime() for status in statuses.values())
        for name, mtime_ms in zip(
            sorted(statuses, key=lambda name: (len(name), name)), mtimes
        ):
            last_mtime_ms = max(mtime_ms, last_mtime_ms + 1)
            self._system.setTimes(statuses[name].getPath(), last_mtime_ms, -1)

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string; a Py4J call per path would slow down every micro-batch.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\n") if path]

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if it exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a small file. Fails if it exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Publish a fully written directory with a single rename. Fails if ``target`` exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}; is another writer at work?"
            )

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the current run."""
        self._system.delete(self._path, True)
