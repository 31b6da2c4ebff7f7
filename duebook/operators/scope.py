"""Scope of a job run: all objects, or a selected set of object ids."""

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duebook.functions.text import matches_label, is_in
from duebook.operators.joins import restrict
from duebook.sources.scratch import materialise
from duebook.sources.shards import SHARD_COLUMN, Shards, build_shard_expr

# The objects to process: ids, a single-column DataFrame of ids, or None for all.
Keys = Iterable[str] | DataFrame | None

# Up to this many keys are applied as an IN filter, which lets the scan skip row groups. Larger sets use a join.
FEW_KEYS = 2_000
# Up to this many keys are broadcast when a table is copied, to avoid shuffling the table.
MAX_BROADCAST_KEYS = 1_000_000


class Scope:
    """Filters tables to `keys`, a single-column DataFrame of distinct ids. None means no filtering."""

    def __init__(self, keys: DataFrame | None = None):
        self.keys = keys

    @classmethod
    def of(cls, spark: SparkSession, keys: Keys, column: str) -> "Scope":
        """Create a scope from `keys`, storing the distinct ids in `column`."""
        if keys is None:
            return cls()
        if isinstance(keys, DataFrame):
            return cls(materialise(keys.toDF(column).distinct()))
        ids = [keys] if isinstance(keys, str) else sorted(set(keys))
        return cls(
            spark.createDataFrame(pa.table({column: pa.array(ids, pa.string())}))
        )

    @property
    def is_few(self) -> bool:
        """Whether there are few enough keys for `narrow` to skip most of a table sorted by that key."""
        return self.keys is not None and len(self._first_ids) <= FEW_KEYS

    def narrow(
        self, table: DataFrame, column: str, broadcast: bool = False
    ) -> DataFrame:
        """Filter to rows whose `column` is in scope, pruning shards if the table is sharded by that column."""
        if shards := Shards.of(table):
            if self.keys is not None and shards.key == column:
                shard_ids = sorted(
                    {
                        shard_number % shards.count
                        for shard_number in self._shard_numbers
                    }
                )
                table = table.filter(is_in(SHARD_COLUMN, shard_ids or [None]))
            table = table.drop(SHARD_COLUMN)
        if self.keys is None:
            return table
        if self.is_few:
            return table.filter(is_in(column, self._first_ids or [None]))
        join_keys = {self.keys.columns[0]: column}
        if broadcast and self.keys.count() <= MAX_BROADCAST_KEYS:
            return restrict(table, self.keys.hint("broadcast"), join_keys, salted=False)
        return restrict(table, self.keys, join_keys)

    def copy(
        self, table: DataFrame, column: str, columns: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Select `columns` of the in-scope rows. Unless the scope is full, materialise them to avoid rescans."""
        scoped_df = self.narrow(table, column, broadcast=True).selectExpr(*columns)
        return scoped_df if self.keys is None else materialise(scoped_df)

    def linked(self, attributes_df: DataFrame, link: str) -> "Scope":
        """Return the scope of objects referenced by any `link` value, current or not, in this scope's attributes."""
        if self.keys is None:
            return self
        referenced_ids_df = (
            attributes_df.filter(matches_label("meta_key", link))
            .select("meta_value")
            .dropna()
        )
        return Scope.of(attributes_df.sparkSession, referenced_ids_df, "object_id")

    def linking(self, attributes_df: DataFrame, link: str) -> "Scope":
        """Return the scope of objects in `attributes_df` with any `link` value referencing an object in this scope."""
        if self.keys is None:
            return self
        referencing_df = self.narrow(
            attributes_df.filter(matches_label("meta_key", link)), "meta_value"
        )
        return Scope.of(
            attributes_df.sparkSession, referencing_df.select("object_id"), "object_id"
        )

    @cached_property
    def _first_ids(self) -> list[str]:
        return [key for (key,) in self.keys.take(FEW_KEYS + 1)]

    @cached_property
    def _shard_numbers(self) -> list[int]:
        """The keys' distinct shard numbers. Safe to collect, as the maximum shard count bounds the result."""
        shard_numbers_df = self.keys.selectExpr(
            build_shard_expr(f"string({self.keys.columns[0]})")
        ).distinct()
        return [shard_number for (shard_number,) in shard_numbers_df.collect()]


FULL_SCOPE = Scope()
