"""Read source tables from an extract: a folder with one `<table>.parquet` file or folder per table."""

from collections.abc import Set
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.functions.text import is_in
from duebook.session import apply_default_settings
from duebook.sources.files import (
    FILE_PATH_EXPR,
    FileSystemClient,
    escape_glob,
    get_input_file_stats,
    strip_scheme,
)
from duebook.sources.schemas import SCHEMAS

# By default a file stream skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of a table within an extract."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    apply_default_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the given order."""
    return [read_table(spark, input_dir, name) for name in names]


class SourceSnapshot:
    """A source table's `rows`, pinned to the files present at construction. Spark lists them once, as for any read."""

    def __init__(self, spark: SparkSession, input_dir: str, name: str):
        self.path = get_table_path(input_dir, name)
        self.rows = read_table(spark, input_dir, name)

    @cached_property
    def files(self) -> dict[str, tuple[int, int]]:
        """The size and modification time of each file, keyed by its path with the table root removed."""
        return {
            path.removeprefix(self._root): stats
            for path, stats in get_input_file_stats(self.rows).items()
        }

    @property
    def size(self) -> int:
        """The total size of all files in bytes."""
        return sum(size for size, _ in self.files.values())

    def only(self, included: Set[str]) -> DataFrame:
        """Return the rows from a subset of `files`. Spark prunes the other files at planning time and never opens them."""
        excluded = self.files.keys() - included
        if not excluded:
            return self.rows
        path_filter = is_in(
            FILE_PATH_EXPR,
            sorted(self._root + file for file in min(included, excluded, key=len)),
        )
        return self.rows.filter(
            path_filter if len(included) <= len(excluded) else f"NOT {path_filter}"
        )

    @cached_property
    def _root(self) -> str:
        return strip_scheme(
            FileSystemClient(self.rows.sparkSession).qualified(self.path)
        )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream with its declared schema, including late-arriving files."""
    # Streaming a single file requires a glob, and an unmatched glob raises no error. A batch read checks the path.
    read_table(spark, input_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{escape_glob(input_dir)}/{{{name}.parquet}}")


def validate_schema(spark: SparkSession, input_dir: str, name: str) -> None:
    """Raise `SchemaMismatch` unless the stored table has every declared column with the expected type.

    Without this check, reading with a declared schema would silently fill missing columns with nulls.
    """
    actual_types = {
        column.lower(): dtype
        for column, dtype in spark.read.parquet(get_table_path(input_dir, name)).dtypes
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
