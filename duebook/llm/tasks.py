"""Helpers for running Python on executors in bounded batches and limiting an operator's disk usage."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duebook.sources.scratch import materialise_and_clean_up

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MB unless already configured, as text takes many times its size in Python memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def materialise_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise `build_fn()`, deleting shuffle files after each step and intermediate results at the end."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise_and_clean_up(spark, build_fn)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes, treating null as empty. Spark does not guarantee valid UTF-8."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_text(data: bytes) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return data.decode(errors="replace")


def apply_text_udf(
    docs: DataFrame, func: Callable[..., object], return_type: str, *extra_cols: str
) -> Column:
    """Apply `func` as an Arrow UDF to each row's `text` (as bytes) and `extra_cols`. `return_type` is a DDL string."""
    limit_arrow_batch_size(docs.sparkSession)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        extra_values = (column.to_pylist() for column in columns[1:])
        return pa.array(
            list(map(func, texts_to_bytes(columns[0]), *extra_values)), arrow_type
        )

    return arrow_udf(apply, spark_type)(col("text").cast("string"), *extra_cols)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to Arrow tables of complete groups, passing each group's start offset and the final end offset.

    Keys must be integers, and the caller must bound the group size. Unlike `applyInArrow`, this
    has no per-group overhead, which matters when most groups have only two rows.
    """
    limit_arrow_batch_size(df.sparkSession)

    def find_group_bounds(table: pa.Table) -> np.ndarray:
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.flatnonzero(np.r_[True, key_changed, True])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*buffered, batch])
            complete_bounds = find_group_bounds(table)[:-1]
            if complete_bounds[-1]:
                yield from func(
                    table.slice(0, complete_bounds[-1]), complete_bounds
                ).to_batches()
            buffered = table.slice(complete_bounds[-1]).to_batches()
        if buffered:
            table = pa.Table.from_batches(buffered)
            yield from func(table, find_group_bounds(table)).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def iter_group_slices(bounds: np.ndarray) -> Iterator[slice]:
    """Yield a row slice for each group, given the bounds passed by `map_groups`."""
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))
