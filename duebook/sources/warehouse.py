"""Atomic multi-table commits for Parquet tables.

A job writes new directories and never modifies existing ones. It then commits by adding a small JSON
manifest under `_releases/`, which lists the directories of each table. Readers use the latest manifest,
so a job that fails midway has no visible effect and is safe to retry.

Updating a subset of keys writes a *patch* containing only those keys and their new rows; empty patches are
not committed. To keep reads cheap, small patches are merged once there are too many. When the patches,
including the new one, reach a large fraction of the table, or have too many keys to broadcast, the older
rows that are still visible are rewritten and the replaced keys are discarded. A patch whose key columns differ
from the previous patch's also triggers a rewrite; all jobs that update a table are expected to use the same key.
"""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from duebook.operators.frames import quoted, summarise
from duebook.operators.joins import lookup
from duebook.operators.merges import replace_by_key
from duebook.sources.extract import SourceSnapshot
from duebook.sources.files import FileSystemClient
from duebook.sources.schemas import PARTITION_COLUMNS, SCHEMAS
from duebook.sources.scratch import new_scratch_path
from duebook.sources.shards import SHARD_COLUMN, SHARDED_TABLES, Shards

MAX_PATCHES = 30
MAX_PATCH_SHARE = 0.5
MAX_REPLACED_KEYS = 1_000_000

# Maps each table that is initialised and incrementally loaded from the extract to its source table.
_SOURCE_BY_TABLE = {name: name for name in SCHEMAS} | {
    name: source for name, (source, _) in SHARDED_TABLES.items()
}


class SourceFilesChanged(RuntimeError):
    """Raised when source files were modified or deleted after a job published their rows."""


@dataclass
class _TableManifest:
    """A table's version directories, oldest first. A row is hidden if a later `replaced` version contains its key.

    The first `base` entries of `rows` form the base, and the rest are patches. For a source table, `covers`
    identifies the list of extract files already ingested. `base_rows` is computed when a patch first needs it.
    """

    schema: dict
    rows: list[str]
    covers: str | None = None
    shards: int | None = None
    base: int = 1
    replaced: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    base_rows: int | None = None
    patch_rows: int = 0
    replaced_keys: int = 0


class Warehouse:
    """Access to an extract's source tables and the tables published from them in `output_dir`.

    The extract is read-only. A job that modifies a source table publishes its new state, and later
    jobs read that together with any files added to the extract since. `output_dir` defaults to a
    new directory under `spark.checkpoint.dir`.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir or new_scratch_path(spark, "tables")
        self.files = FileSystemClient(spark)

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table."""
        return Release(self).read(name)

    def position(self, job_name: str) -> str | None:
        """Return the position that the job committed with its latest release."""
        return Release(self).positions.get(job_name)

    def start_afresh(self, name: str) -> None:
        """Reset a source table and its sharded copies to the extract, discarding their published changes."""
        if name not in SCHEMAS:
            raise LookupError(f"{name} is not a source table")
        with self.release() as release:
            release.forget(
                *(table for table, source in _SOURCE_BY_TABLE.items() if source == name)
            )

    @contextmanager
    def release(
        self, job_name: str | None = None, position: str | None = None
    ) -> Iterator["Release"]:
        """Open a release and, on successful exit, atomically commit its writes and the job's `position`."""
        release = Release(self)
        yield release
        if job_name is not None:
            release.positions[job_name] = position
        release.publish()


class Release:
    """A transaction that sees a snapshot of the tables from when it was opened, plus its own writes."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._number = self._latest_number()
        manifest = (
            json.loads(warehouse.files.read_text(self._listing(self._number)))
            if self._number
            else {}
        )
        self._tables = {
            name: _TableManifest(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self._delivered: dict[str, SourceSnapshot] = {}
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self.positions: dict[str, str | None] = manifest.get("positions", {})

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it is neither a source table nor published yet."""
        if table := self._tables.get(name):
            visible_df = self._visible_rows(name, table, table.rows)
            new_rows_df = self._arrivals(name, table)
            return (
                visible_df
                if new_rows_df is None
                else visible_df.unionByName(new_rows_df)
            )
        return self.delivered(name).rows if name in _SOURCE_BY_TABLE else None

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `LookupError` if it doesn't exist."""
        df = self.find(name)
        if df is None:
            raise LookupError(
                f"{name} has not been published in {self._warehouse.output_dir}"
            )
        return df

    def read_by(self, source: str, key_column: str) -> DataFrame:
        """Read a source table for filtering by a `Scope`.

        If the table is sharded by `key_column`, the result includes the `shard` column, which the `Scope` drops.
        """
        name = next(
            (
                name
                for name, layout in SHARDED_TABLES.items()
                if layout == (source, key_column)
            ),
            None,
        )
        if (shards := self.shards(name)) is None:
            return self.read(source)
        table = self._tables[name]
        visible_df = self._visible_rows(name, table, table.rows, SHARD_COLUMN)
        new_rows_df = self._arrivals(name, table)
        return shards.declare(
            visible_df
            if new_rows_df is None
            else visible_df.unionByName(shards.assign(new_rows_df))
        )

    def delivered(self, name: str) -> SourceSnapshot:
        """Return a snapshot of a source table's extract files, cached on first access in this release."""
        source = _SOURCE_BY_TABLE[name]
        if source not in self._delivered:
            self._delivered.setdefault(
                source, SourceSnapshot(self.spark, self._warehouse.input_dir, source)
            )
        return self._delivered[source]

    def shards(self, name: str | None) -> Shards | None:
        """Return a table's sharding spec, or None if it isn't sharded."""
        table = self._tables.get(name)
        return (
            Shards(SHARDED_TABLES[name][1], table.shards)
            if table and table.shards
            else None
        )

    def superseded(self, name: str) -> list[str]:
        """List a table's unreferenced data directories: old versions and uncommitted writes of failed jobs."""
        current_versions = self._tables[name].rows if name in self._tables else []
        parent_dir = posixpath.dirname(self._folder(name, "rows", ""))
        paths = {
            f"{parent_dir}/{child}"
            for child in self._warehouse.files.children(parent_dir)
        }
        return sorted(
            paths
            - {self._folder(name, "rows", version) for version in current_versions}
        )

    def overwrite(
        self, name: str, rows: DataFrame, shards: Shards | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows`, keeping its current sharding unless `shards` is given.

        Like the other write methods, this returns the written rows, read back from storage.
        """
        version = self._next_version(name)
        shards = shards or self.shards(name)
        written_df = self._write(name, "rows", version, rows, shards)
        file_list_version = (
            self._record_files(name, version) if name in _SOURCE_BY_TABLE else None
        )
        self._tables[name] = _TableManifest(
            written_df.schema.jsonValue(),
            [version],
            file_list_version,
            shards and shards.count,
        )
        return written_df

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._change(name, rows, None)

    def replace(self, name: str, rows: DataFrame, keys: DataFrame | None) -> DataFrame:
        """Replace all rows matching the distinct `keys` with `rows`. If `keys` is None, overwrite the table."""
        return (
            self.overwrite(name, rows)
            if keys is None
            else self._change(name, rows, keys)
        )

    def upsert(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Insert `rows`, replacing any existing rows with the same key."""
        return self._change(name, rows, key)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete all rows matching the distinct `keys`. Does nothing if the table doesn't exist."""
        if name in _SOURCE_BY_TABLE or name in self._tables:
            self._change(name, None, keys)

    def take_in(self, name: str) -> None:
        """Ingest new extract files into a published source table."""
        self._copy_arrivals(name, self._tables[name])
        self._merge_patches(name, self._tables[name])

    def compact(self, name: str) -> None:
        """Rewrite a table if its files still contain replaced or deleted rows."""
        if name in self._tables and self._tables[name].replaced:
            self.overwrite(name, self.read(name))

    def forget(self, *names: str) -> None:
        """Drop tables from this and later releases without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def publish(self) -> None:
        """Commit the writes. Raises `FileExistsError` if another job has committed since this release was opened."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "positions": self.positions,
        }
        self._warehouse.files.create_text(
            self._listing(self._number + 1), json.dumps(manifest)
        )

    def _change(
        self, name: str, rows: DataFrame | None, keys: DataFrame | list[str] | None
    ) -> DataFrame | None:
        table = self._tables.get(name)
        if table is None and name not in _SOURCE_BY_TABLE:
            return self.overwrite(name, rows)
        # Reserve an earlier version for new extract files, so that this patch can replace their rows too.
        version = self._next_version(name, skip=1)
        row_count = 0
        key_count = 0
        if rows is not None:
            rows = self._write(name, "rows", version, rows)
            row_count = rows.count()
        if isinstance(keys, list):
            keys = rows.select(*keys).distinct() if row_count else None
        if keys is not None:
            keys = self._write(name, "replaced", version, keys)
            key_count = keys.count()
        if not row_count + key_count:
            return rows

        new_versions = [version] if row_count else []
        keys = keys if key_count else None
        if table and (
            keys is None
            or self._takes_patch(name, table, row_count, key_count, keys.columns)
        ):
            self._copy_arrivals(name, table)
            table.rows += new_versions
            table.patch_rows += row_count
            if keys is not None:
                table.replaced.append(version)
                table.replaced_keys += key_count
                table.key = keys.columns
            self._merge_patches(name, table)
        else:
            self.overwrite(name, self._survivors(name, keys))
            self._tables[name].rows += new_versions
            self._tables[name].base += len(new_versions)
        return rows

    def _takes_patch(
        self,
        name: str,
        table: _TableManifest,
        row_count: int,
        key_count: int,
        key: list[str],
    ) -> bool:
        total_key_count = table.replaced_keys + key_count
        is_within_limit = max(
            table.patch_rows + row_count, total_key_count
        ) < self._patch_limit(name, table)
        return (
            table.key in ([], key)
            and is_within_limit
            and total_key_count <= MAX_REPLACED_KEYS
        )

    def _patch_limit(self, name: str, table: _TableManifest) -> float:
        if table.base_rows is None:
            table.base_rows = self._scan(name, "rows", table.rows[: table.base]).count()
        return table.base_rows * MAX_PATCH_SHARE

    def _survivors(self, name: str, keys: DataFrame | None) -> DataFrame:
        """Return the rows not matching `keys`. If a rebuild replaces every row, only the key columns are scanned."""
        remaining_df = replace_by_key(self.read(name), None, keys)
        return (
            remaining_df.limit(0)
            if name not in _SOURCE_BY_TABLE and remaining_df.isEmpty()
            else remaining_df
        )

    def _merge_patches(self, name: str, table: _TableManifest) -> None:
        if len({*table.rows[table.base :], *table.replaced}) <= MAX_PATCHES:
            return
        version = self._next_version(name)
        if patch_versions := table.rows[table.base :]:
            merged_df = self._write(
                name,
                "rows",
                version,
                self._visible_rows(name, table, patch_versions).hint("rebalance"),
            )
            table.rows[table.base :], table.patch_rows = [version], merged_df.count()
        if table.replaced:
            keys_df = self._write(
                name,
                "replaced",
                version,
                self._replacements(name, table).select(*table.key),
            )
            table.replaced, table.replaced_keys = [version], keys_df.count()
        elif table.patch_rows >= self._patch_limit(name, table):
            # An append-only table has no replaced rows, so its patches join the base without rewriting it.
            table.base, table.base_rows, table.patch_rows = (
                len(table.rows),
                table.base_rows + table.patch_rows,
                0,
            )

    def _copy_arrivals(self, name: str, table: _TableManifest) -> None:
        if (new_rows_df := self._arrivals(name, table)) is not None:
            version = self._next_version(name)
            table.patch_rows += self._write(name, "rows", version, new_rows_df).count()
            table.rows.append(version)
            table.covers = self._record_files(name, version)

    def _visible_rows(
        self, name: str, table: _TableManifest, versions: list[str], *extra_columns: str
    ) -> DataFrame:
        df = self._scan(name, "rows", versions)
        if table.replaced:
            # Broadcast the replaced keys (at most MAX_REPLACED_KEYS) so that reads never shuffle the table.
            df = lookup(
                df, broadcast(self._replacements(name, table)), table.key, salted=False
            )
            df = df.filter("replaced_in IS NULL OR written_in >= replaced_in")
        return _reorder_columns(
            df, [*StructType.fromJson(table.schema).names, *extra_columns]
        )

    def _replacements(self, name: str, table: _TableManifest) -> DataFrame:
        return summarise(
            self._scan(name, "replaced", table.replaced),
            table.key,
            replaced_in="max(written_in)",
        )

    def _arrivals(self, name: str, table: _TableManifest) -> DataFrame | None:
        """Read the source files not yet ingested into a published table, or return None if there are none."""
        if table.covers is None:
            return None
        snapshot = self.delivered(name)
        ingested_files = json.loads(
            self._warehouse.files.read_text(self._file_list(name, table.covers))
        )
        if changed_files := [
            file
            for file, fingerprint in ingested_files.items()
            if snapshot.files.get(file) != tuple(fingerprint)
        ]:
            raise SourceFilesChanged(
                f"{snapshot.path}{changed_files[0]} has changed or gone. Deliver new rows in new files, "
                f"or give up the published state of {_SOURCE_BY_TABLE[name]} with the job start_afresh."
            )
        new_files = snapshot.files.keys() - ingested_files.keys()
        return snapshot.only(new_files) if new_files else None

    def _record_files(self, name: str, version: str) -> str:
        self._warehouse.files.create_text(
            self._file_list(name, version), json.dumps(self.delivered(name).files)
        )
        return version

    def _next_version(self, name: str, skip: int = 0) -> str:
        """Return a version ID that sorts after the table's current ones and doesn't collide with failed runs."""
        table = self._tables.get(name)
        last_sequence = (
            int(max(table.rows + table.replaced).split("-")[0]) if table else 0
        )
        return f"{last_sequence + 1 + skip:09d}-{uuid4().hex[:12]}"

    def _folder(self, name: str, kind: str, version: str) -> str:
        return f"{self._warehouse.output_dir}/{name}/{kind}/written_in={version}"

    def _file_list(self, name: str, version: str) -> str:
        return f"{self._warehouse.output_dir}/{name}/covers/{version}.json"

    def _write(
        self,
        name: str,
        kind: str,
        version: str,
        df: DataFrame,
        shards: Shards | None = None,
    ) -> DataFrame:
        output_df = df
        partition_columns = PARTITION_COLUMNS.get(name) if kind == "rows" else None
        if kind == "rows" and (shards := shards or self.shards(name)):
            output_df = shards.arrange(df)
            partition_columns = [SHARD_COLUMN]
        path = self._folder(name, kind, version)
        output_df.write.parquet(path, partitionBy=partition_columns)
        return _reorder_columns(
            self.spark.read.schema(output_df.schema).parquet(path), df.columns
        )

    def _scan(self, name: str, kind: str, versions: list[str]) -> DataFrame:
        """Read several versions in one scan, with each row's version in `written_in`.

        The scan is cached, so Spark lists the files only once per release.
        """
        paths = tuple(self._folder(name, kind, version) for version in versions)
        if paths not in self._scans:
            table = self._tables[name]
            schema = StructType.fromJson(table.schema)
            shard_fields = (
                [StructField(SHARD_COLUMN, IntegerType())] if table.shards else []
            )
            fields = (
                [*schema, *shard_fields]
                if kind == "rows"
                else [schema[column] for column in table.key]
            )
            reader = self.spark.read.schema(
                StructType([*fields, StructField("written_in", StringType())])
            )
            self._scans[paths] = reader.option(
                "basePath", posixpath.dirname(paths[0])
            ).parquet(*paths)
        return self._scans[paths]

    def _listing(self, number: int) -> str:
        return f"{self._warehouse.output_dir}/_releases/{number:09d}.json"

    def _latest_number(self) -> int:
        """Find the latest release by exponential search. Numbers are contiguous, so no directory listing is needed."""
        number, step = 0, 1
        while step:
            if self._warehouse.files.exists(self._listing(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _reorder_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Select `columns` in the given order, since Spark moves partition columns to the end on read."""
    return rows.selectExpr(*map(quoted, columns))
