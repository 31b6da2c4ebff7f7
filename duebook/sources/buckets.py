"""Bucketed Parquet tables, which Spark can join and aggregate on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each folder also stores its own DDL. Any later session can
use it to register the table, with or without a persistent metastore. All rows for a key are in a single file, so
this layout suits tables with few rows per key, such as one row per loan and month.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.text import literal
from duebook.operators.frames import quoted
from duebook.sources.files import FileSystemClient

_DDL_FILENAME = "_definition.sql"


def write_bucketed(
    df: DataFrame,
    folder: str,
    key: str,
    num_buckets: int,
    sort_columns: Sequence[str] = (),
) -> None:
    """Write `df` to a new folder, bucketed by `key` with one file per bucket, sorted by `key` then `sort_columns`."""
    spark = df.sparkSession
    fs = FileSystemClient(df.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(folder)
    with _temp_table_name(spark) as table_name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key, *sort_columns)
        )
        writer.saveAsTable(table_name, format="parquet", path=fs.qualified(folder))
    columns_ddl = ", ".join(f"{quoted(column)} {dtype}" for column, dtype in df.dtypes)
    bucket_spec = f"CLUSTERED BY ({quoted(key)}) SORTED BY ({', '.join(map(quoted, [key, *sort_columns]))}) INTO {num_buckets} BUCKETS"
    fs.create_text(
        f"{folder}/{_DDL_FILENAME}", f"({columns_ddl}) USING parquet {bucket_spec}"
    )


def register_bucketed_table(spark: SparkSession, folder: str, table_name: str) -> None:
    """Register a folder written by `write_bucketed` in the catalog as the external table `table_name`."""
    fs = FileSystemClient(spark)
    ddl = fs.read_text(f"{folder}/{_DDL_FILENAME}")
    spark.sql(
        f"CREATE TABLE {table_name} {ddl} LOCATION {literal(fs.qualified(folder))}"
    )


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by `write_bucketed` with its bucketing metadata, leaving the catalog unchanged."""
    with _temp_table_name(spark) as table_name:
        register_bucketed_table(spark, folder, table_name)
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    table_name = f"duebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
