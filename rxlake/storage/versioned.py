"""Versioned, keyed tables with atomic overwrites and upserts on plain Parquet, which has no MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxlake.operators.frames import empty_frame, first_per_key
from rxlake.operators.joins import get_distinct_keys, lookup
from rxlake.storage import catalog, files

# Number of change sets in a tier that triggers compaction into the next tier. Full snapshots are the top tier.
FOLD_AT = 16
_FULL_SNAPSHOT_TIER = 99

_DELETED, _FILE = catalog.DELETED_COLUMN, "_file"


@dataclass(frozen=True)
class TableSpec:
    """A table's folder within the lake, its non-null key columns and its schema as DDL.

    Files are sorted by ``clustered_by`` to enable data skipping for filters on that column.
    """

    folder: str
    keys: tuple[str, ...]
    schema: str
    clustered_by: str | None = None


class _Commit(NamedTuple):
    version: int
    tier: int


class VersionedTable:
    """A merge-on-read table in which each write creates a versioned folder, visible once committed.

    Committed data is never modified, so an interrupted job leaves the previous version readable.
    An upsert stores only its change set, so its cost does not grow with table size. Writes with an
    explicit version, such as a streaming batch ID, are idempotent. Only one writer at a time is
    supported.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.path = f"{root}/{spec.folder}"

    @cached_property
    def schema(self) -> StructType:
        """The table's declared schema."""
        return StructType.fromDDL(self.spec.schema)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        live_commits = self._live()
        return live_commits[-1].version if live_commits else None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest. The result is empty before the first commit."""
        live_paths = self._paths(self._live(as_of))
        if not live_paths:
            return empty_frame(self.spark, self.schema)
        snapshot = self.spark.read.schema(self.schema).parquet(live_paths[0])
        if len(live_paths) == 1:
            return snapshot
        changes = self._load(live_paths[1:])
        keys = list(self.spec.keys)
        upserts = self._present(
            self._newest(changes) if len(live_paths) > 2 else changes
        )
        return upserts.unionByName(
            snapshot.join(changes.select(*keys), keys, "left_anti")
        )

    def matching(
        self,
        keys_df: DataFrame,
        join_keys: Sequence[str],
        as_of: int | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Return the rows that satisfy ``where`` and match a row of ``keys_df`` on ``join_keys``.

        Both conditions must use columns that are immutable for a given key. ``where`` is pushed down
        to Parquet and is what keeps the lookup from scanning the full table.
        """
        live_paths = self._paths(self._live(as_of))
        if not live_paths:
            return empty_frame(self.spark, self.schema)
        matches = lookup(
            self._load(live_paths).filter(where),
            get_distinct_keys(keys_df, join_keys),
            join_keys,
            "left_semi",
        )
        return self._present(self._newest(matches))

    def written_between(self, after: int, as_of: int) -> DataFrame:
        """Return the rows at version ``as_of`` written after version ``after``, plus any compacted with them."""
        newer_paths = self._paths(
            [commit for commit in self._live(as_of) if commit.version > after]
        )
        return (
            self._present(self._newest(self._load(newer_paths)))
            if newer_paths
            else empty_frame(self.spark, self.schema)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows`` as a new full snapshot."""
        write_version = self._number_for_write(self._live(), version)
        if write_version is not None:
            self._write(
                rows.to(self.schema), _Commit(write_version, _FULL_SNAPSHOT_TIER)
            )

    def upsert(
        self, rows: DataFrame, version: int | None = None, delete: Column | None = None
    ) -> None:
        """Insert or update one row per key, or delete the key where ``delete`` is true."""
        live_commits = self._live()
        write_version = self._number_for_write(live_commits, version)
        if write_version is None:
            return
        changes = rows.withColumn(
            _DELETED, F.lit(False) if delete is None else delete
        ).to(self._change_schema)
        if not live_commits:
            self._write(
                self._present(changes), _Commit(write_version, _FULL_SNAPSHOT_TIER)
            )
            return
        tier = 0
        while sum(commit.tier == tier for commit in live_commits) >= FOLD_AT - 1:
            tier += 1
        if tier:
            lower_tier_changes = self._load(
                self._paths([commit for commit in live_commits if commit.tier < tier])
            )
            changes = self._newest(
                changes.unionByName(lower_tier_changes, allowMissingColumns=True)
            ).drop(_FILE)
        self._write(changes, _Commit(write_version, tier), merges_writes=tier > 0)

    def compact(self) -> None:
        """Rewrite the latest version as a full snapshot to avoid merging on read. Safe to run alongside a writer."""
        live_commits = self._live()
        if len(live_commits) > 1:
            self._write(
                self.read(live_commits[-1].version),
                _Commit(live_commits[-1].version, _FULL_SNAPSHOT_TIER),
                merges_writes=True,
            )

    def expose(self, view_name: str) -> None:
        """Publish the latest version as a persistent view. Views in this lake's databases are refreshed on write."""
        catalog.create_or_replace_view(
            self.spark,
            view_name,
            catalog.merge_on_read_sql(
                self._paths(self._live()), self.schema, self.spec.keys
            ),
        )

    def obsolete_folders(self) -> list[str]:
        """Return the folders that can be expired because neither new readers nor a retry of the last write need them."""
        live_commits = self._live()
        if not live_commits:
            return []
        retained_commits = {*live_commits, *self._live(live_commits[-1].version - 1)}
        return self._paths(
            [
                commit
                for commit in self._writes()
                if commit < live_commits[-1] and commit not in retained_commits
            ]
        )

    @cached_property
    def _change_schema(self) -> StructType:
        return StructType(list(self.schema.fields)).add(_DELETED, "boolean")

    def _paths(self, commits: list[_Commit]) -> list[str]:
        return [
            f"{self.path}/v{commit.version:012d}.{commit.tier:02d}"
            for commit in commits
        ]

    def _writes(self) -> list[_Commit]:
        names = files.list_child_names(self.spark, self.path)
        return [
            _Commit(*map(int, name[1:].split(".")))
            for name in names
            if name.startswith("v")
        ]

    def _live(self, as_of: int | None = None) -> list[_Commit]:
        """Return the last committed snapshot and the later change sets not superseded by compaction, oldest first."""
        live_commits = []
        for commit in reversed(self._writes()):
            is_too_new = as_of is not None and commit.version > as_of
            is_compacted = bool(live_commits) and commit.tier < live_commits[0].tier
            if (
                not is_too_new
                and not is_compacted
                and files.exists(self.spark, f"{self._paths([commit])[0]}/_SUCCESS")
            ):
                live_commits.insert(0, commit)
                if commit.tier == _FULL_SNAPSHOT_TIER:
                    break
        return live_commits

    def _number_for_write(
        self, live_commits: list[_Commit], version: int | None
    ) -> int | None:
        """Return the version to write, or None if this is a retry of the latest commit."""
        latest_version = live_commits[-1].version if live_commits else -1
        if version is None:
            return latest_version + 1
        if version < latest_version:
            raise ValueError(
                f"{self.path} is already at version {latest_version}; refusing to write version {version}."
            )
        return version if version > latest_version else None

    def _load(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(self._change_schema).parquet(*paths)
        return df.selectExpr("*", f"_metadata.file_path AS {_FILE}")

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key. File paths sort by version; unwritten rows have no path and rank first."""
        return first_per_key(changes, self.spec.keys, [F.desc_nulls_first(_FILE)])

    @staticmethod
    def _present(changes: DataFrame) -> DataFrame:
        return changes.filter(f"{_DELETED} IS NOT TRUE").drop(_DELETED, _FILE)

    def _write(
        self, rows: DataFrame, commit: _Commit, merges_writes: bool = False
    ) -> None:
        if cluster_column := self.spec.clustered_by:
            rows = (
                rows.orderBy(cluster_column, *self.spec.keys)
                if merges_writes
                else rows.sortWithinPartitions(cluster_column)
            )
        writer = rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._paths([commit])[0])
        for view_name in catalog.list_published_views(
            self.spark, self.root, self.spec.folder
        ):
            self.expose(view_name)
