"""Hash partitioning of source tables by key, so that a batch of keys reads only the matching partitions.

Tables are plain Parquet, partitioned by `shard` and sorted by key within each file. A `Scope` converts its keys
into a filter on that column, which enables partition pruning. A batch of k keys therefore reads at most k
shards regardless of table size, and the sort order enables row group skipping within each shard.
"""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from duebook.operators.frames import with_columns
from duebook.operators.skew import row_hash_expr

SHARD_COLUMN = "shard"

# Smaller shards reduce read amplification per batch, but the driver has to list the files of every shard.
SHARD_BYTES = 16 * 2**20
MIN_SHARDS, MAX_SHARDS = 8, 2**16

# Maps each sharded table to its source table and shard key. A source with two lookup columns is stored twice;
# no job modifies those sources, so the copies cannot diverge.
SHARDED_TABLES = {
    "loan_entries": ("loan_entries", "sublan_id"),
    "sublan": ("sublan", "object_id"),
    "sublan_by_value": ("sublan", "meta_value"),
    "sublan_collection": ("sublan_collection", "reference_id"),
    "sublan_collection_by_object": ("sublan_collection", "object_id"),
    "lapp_meta": ("lapp_meta", "object_id"),
    "process_turnaround": ("process_turnaround", "lapp_id"),
    "credit_accounts": ("credit_accounts", "lapp_id"),
    "callcenter_queue": ("callcenter_queue", "object_id"),
}


def build_shard_expr(key: str, num_shards: int = MAX_SHARDS) -> str:
    """Return the SQL expression for a key's shard ID.

    Shard counts are powers of two, so the ID for a smaller count is this ID modulo that count.
    """
    return f"int(pmod(xxhash64({key}), {num_shards}))"


def compute_shard_count(table_bytes: int) -> int:
    """Return the shard count for a table size. The count changes only when the size doubles."""
    return min(
        2 ** math.ceil(math.log2(max(table_bytes / SHARD_BYTES, MIN_SHARDS))),
        MAX_SHARDS,
    )


@dataclass(frozen=True)
class Shards:
    """Sharding spec: `count` hash partitions on the column `key`."""

    key: str
    count: int

    def __post_init__(self):
        if self.count < 1 or MAX_SHARDS % self.count:
            raise ValueError(
                f"The number of shards must be a power of two up to {MAX_SHARDS}, not {self.count}"
            )

    @classmethod
    def of(cls, df: DataFrame) -> "Shards | None":
        """Return the spec that `declare` stored in the column metadata, or None if there is none."""
        return next(
            (
                cls(**field.metadata[SHARD_COLUMN])
                for field in df.schema
                if SHARD_COLUMN in field.metadata
            ),
            None,
        )

    def declare(self, df: DataFrame) -> DataFrame:
        """Store this spec in the metadata of the `shard` column."""
        return df.withMetadata(SHARD_COLUMN, {SHARD_COLUMN: asdict(self)})

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `shard` column."""
        return with_columns(
            df, **{SHARD_COLUMN: build_shard_expr(self.key, self.count)}
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for a write partitioned by `shard`: about one file per shard, more for hot keys."""
        salted_df = with_columns(self.assign(df), spread=row_hash_expr(df))
        return (
            salted_df.repartitionByRange(SHARD_COLUMN, self.key, "spread")
            .drop("spread")
            .sortWithinPartitions(SHARD_COLUMN, self.key)
        )
