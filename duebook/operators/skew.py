"""Hot key detection and salting for skewed joins.

A key is *hot* if its rows alone would fill a large share of a shuffle partition. Only a few keys per
partition can do that, so the list stays short regardless of table size. Hot keys are estimated from a
sample, which affects only the partitioning, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from duebook.functions.text import is_in
from duebook.operators.frames import project, quoted, summarise

# Fractions of the average partition size: the hot key threshold, and the maximum size of a salt bucket.
HOT_SHARE = 1 / 2
PIECE_SHARE = 1 / 8
# Keys with fewer rows than this are never hot, however small the partitions are.
LEAST_HOT_ROWS = 100
MAX_HOT_KEYS = 16_384
SAMPLE_ROWS_PER_PARTITION = 1_000

_AQE_SKEW_JOIN_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys, grouped by the number of salt buckets they need, and the key's SQL type."""

    hashes: Mapping[int, Sequence[int]]
    key_type: str

    def __len__(self) -> int:
        return sum(map(len, self.hashes.values()))

    def pieces(self, key: str) -> str:
        """Build an expression for a key's salt bucket count, 1 unless it is hot. Equal keys match across types."""
        key_hash = f"xxhash64(try_cast({key} AS {self.key_type}))"
        cases = " ".join(
            f"WHEN {is_in(key_hash, hashes)} THEN {num_buckets}"
            for num_buckets, hashes in self.hashes.items()
        )
        return f"CASE {cases} ELSE 1 END" if cases else "1"


def is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution splits skewed join partitions in this session."""
    return all(
        spark.conf.get(name).strip().lower() == "true"
        for name in _AQE_SKEW_JOIN_CONFIGS
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the hot values of the `key` expression, including null. Counts `df`, then scans its key columns."""
    keys_df, hashes = project(df, key=key), {}
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = keys_df.count()
    if row_count > LEAST_HOT_ROWS:
        avg_partition_rows = row_count / num_partitions
        fraction = min(SAMPLE_ROWS_PER_PARTITION / avg_partition_rows, 1.0)
        key_counts_df = summarise(
            keys_df.sample(fraction, seed=0),
            ["xxhash64(key) AS digest"],
            size=f"count(*) / {fraction!r}D",
        )
        hot_keys_df = key_counts_df.filter(
            col("size") > max(avg_partition_rows * HOT_SHARE, LEAST_HOT_ROWS)
        )
        for key_hash, estimated_rows in hot_keys_df.orderBy(
            desc("size"), "digest"
        ).take(MAX_HOT_KEYS):
            # Round the bucket count up to a power of two to limit the number of CASE branches.
            hashes.setdefault(
                2
                ** math.ceil(
                    math.log2(estimated_rows / (avg_partition_rows * PIECE_SHARE))
                ),
                [],
            ).append(key_hash)
    return HotKeys(hashes, keys_df.schema["key"].dataType.simpleString())


def row_hash_expr(df: DataFrame) -> str:
    """Build an expression that hashes a row's values. Map columns are excluded because Spark can't hash them."""
    return f"xxhash64({', '.join(['0', *(quoted(name) for name, dtype in df.dtypes if 'map<' not in dtype)])})"


def salt_expr(df: DataFrame, num_buckets: str) -> str:
    """Build an expression that assigns each row a salt from 0 to `num_buckets` - 1.

    The salt is derived from the row's values and its input partition, so even duplicate rows are spread. Unlike a
    random number or a counter, it is deterministic when a task is retried after an executor is lost.
    """
    return f"IF({num_buckets} = 1, 0, int(pmod(xxhash64(spark_partition_id(), {row_hash_expr(df)}), {num_buckets})))"
