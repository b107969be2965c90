"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def count(self, pattern: str = "*") -> int:
        """Count the entries matching the glob ``pattern``."""
        return len(self._matching(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the basenames of the entries matching the glob ``pattern``."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob."""
        statuses = self._files.globStatus(self._path) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._new_path(self._path, name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists."""
        source, target = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {source.toString()} to {target.toString()}")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, failing if it exists."""
        temp_dir = self._new_path(self._path, name)
        if self._files.exists(temp_dir):
            raise FileExistsError(temp_dir.toString())
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _matching(self, pattern: str):
        return self._files.globStatus(self._new_path(self._path, pattern)) or []
