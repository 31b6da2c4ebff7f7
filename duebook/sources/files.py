"""Path utilities and small-file I/O on the cluster's file system, using the Hadoop `FileSystem` API."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_URI_PREFIX_PATTERN = "^[^:/]+:(//[^/]*)?"
_FILE_STATUS_PATTERN = re.compile(
    r"path=(.*?); isDirectory=false; length=(\d+);.*? modification_time=(-?\d+)",
    re.DOTALL,
)

# SQL expression for each row's source file path in a file scan, in the format used by `get_input_file_stats`.
FILE_PATH_EXPR = f"regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '{_URI_PREFIX_PATTERN}', '')"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def strip_scheme(path: str) -> str:
    """Remove the URI scheme and authority from a path."""
    return re.sub(_URI_PREFIX_PATTERN, "", path)


def get_input_file_stats(df: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each input file of a DataFrame created by `spark.read`.

    The entries come from Spark's file index, so they match exactly the files it will scan. They are fetched as a
    single string because one JVM call per file would take about a hundred times as long as the listing itself.
    """
    statuses = df._jdf.queryExecution().analyzed().relation().location().allFiles()
    matches = _FILE_STATUS_PATTERN.findall(statuses.mkString("\n"))
    if len(matches) != statuses.size():
        raise RuntimeError(
            f"Could read only {len(matches)} of the {statuses.size()} entries of a file listing"
        )
    return {
        strip_scheme(path): (int(size), int(mtime)) for path, size, mtime in matches
    }


class FileSystemClient:
    """File system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession):
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read an entire file as text."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file by renaming a temporary file; raise `FileExistsError` if it already exists.

        A race between concurrent writers is detected only on file systems where rename never overwrites, such as HDFS.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(f"{path}.{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def remove_folder(self, path: str) -> None:
        """Recursively delete a folder of intermediate results created by this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def children(self, path: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )
