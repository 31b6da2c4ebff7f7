"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import FileSystemClient

_intermediate_paths: ContextVar[list[str]] = ContextVar("steps_to_remove")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="duebook-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    Storing it as Parquet means it survives executor loss, each consumer benefits from column
    pruning, and Spark has accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.mode("errorifexists").parquet(path)
    _intermediate_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialise` created inside this context.

    Use it around blocks that publish all their results, so that frequently scheduled jobs
    don't accumulate intermediate files.
    """
    created_paths: list[str] = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in created_paths:
            FileSystemClient(spark).remove_folder(path)


def materialise_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build_df` and delete the intermediate results it created."""
    outer_paths = _intermediate_paths.get([])
    with removing_steps(spark):
        result_df = materialise(build_df())
        outer_paths.append(_intermediate_paths.get().pop())
    return result_df
