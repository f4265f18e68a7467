"""Versioned Parquet result tables that support overwrites and upserts with concurrent readers.

Each write goes to its own directory and is committed only once its schema file exists. Readers
always see a consistent snapshot, and writing the same version again is a no-op. A table supports
only one writer at a time.

Files are sorted by key hash, so a lookup of a few keys reads only a few pages of each file.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, xxhash64
from pyspark.sql.types import StructType

from tallyflow.sources.files import SMALL_PAGE_OPTIONS, HadoopPath

_SCHEMA_FILE = "_schema.json"
_COMMIT = "commit"
_KEY_HASH_COLUMN = "_key_hash"
# Above this many keys, a lookup uses a full scan and a semi join instead of predicate pushdown.
_MAX_LISTED_KEYS = 512


class _Commit(NamedTuple):
    """A commit directory that holds the merged result of versions ``first`` to ``last``."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.first:012d}"


class ResultTable:
    """A versioned table. The caller supplies version numbers, usually the streaming batch ID.

    Args:
        keys: the key columns that :meth:`upsert` matches on.
        retained: the number of past versions that stay readable. Expired commits are deleted
            if this instance wrote them; :meth:`superseded` lists the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        retained: int = 30,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.retained = retained
        self._written: set[_Commit] = set()

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first write."""
        return max((commit.last for commit in self._commits()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        commits = _get_snapshot_commits(self._commits(), version)
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._newest_per_key(self._scan(commits), len(commits))

    def notes(self, version: int | None = None) -> dict:
        """Return the commit metadata saved with the latest version, or with ``version``."""
        commits = _get_snapshot_commits(self._commits(), version)
        return self._marker(commits[0])["notes"] if commits else {}

    def lookup(self, lookup_df: DataFrame, before: int) -> DataFrame | None:
        """Return the rows for the keys in ``lookup_df`` as of version ``before - 1``.

        Returns None if the table did not exist yet.
        """
        commits = _get_snapshot_commits(self._commits(), before - 1)
        if not commits:
            return None
        df = self._scan(commits)
        keys_df = lookup_df.select(
            *(col(key).cast(df.schema[key].dataType) for key in self.keys)
        )
        keys_df = keys_df.dropna().distinct()
        key_hashes = (
            keys_df.select(xxhash64(*self.keys)).limit(_MAX_LISTED_KEYS + 1).collect()
        )
        if len(key_hashes) > _MAX_LISTED_KEYS:
            df = df.join(keys_df, self.keys, "left_semi")
        else:
            # Unlike a long IN list, each equality predicate is checked against the page statistics.
            df = df.filter(
                " OR ".join(f"{_KEY_HASH_COLUMN} = {key}L" for (key,) in key_hashes)
                or "false"
            )
        return self._newest_per_key(df, len(commits))

    def superseded(self) -> list[str]:
        """List the commit directories that no retained version needs and are safe to delete.

        These are left over from earlier runs, since an instance deletes only its own commits.
        """
        return [self._folder(commit) for commit in self._expired(self._commits())]

    def replace(
        self, rows: DataFrame, version: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``rows``. ``version`` defaults to the next version."""
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        self._commit(rows, _Commit(version, 0), notes)

    def upsert(
        self, updates_df: DataFrame, version: int, notes: Mapping | None = None
    ) -> None:
        """Upsert ``updates_df``, replacing all existing rows for each of its keys.

        Every second version compacts the previous one, every fourth the previous three, and so
        on. Both the number of directories per read and the number of rewrites per row therefore
        grow logarithmically with the number of versions.
        """
        first_version = version & (version + 1)
        to_compact = [
            c
            for c in _get_snapshot_commits(self._commits(), version - 1)
            if c.last >= first_version
        ]
        commit = _Commit(version, min([first_version, *(c.first for c in to_compact)]))
        if to_compact:
            latest_df = updates_df.withColumn(_COMMIT, lit(commit.name))
            combined_df = latest_df.unionByName(
                self._scan(to_compact).drop(_KEY_HASH_COLUMN)
            )
            updates_df = self._newest_per_key(combined_df, len(to_compact) + 1)
        self._commit(updates_df, commit, notes)

    def _commit(self, rows: DataFrame, commit: _Commit, notes: Mapping | None) -> None:
        commits = self._commits()
        if commits and commits[0].last > commit.last:
            raise ValueError(f"{self.path} is already past version {commit.last}")
        if commits and commits[0].last == commit.last:
            return
        marker_json = json.dumps({**rows.schema.jsonValue(), "notes": notes or {}})
        if self.keys:
            hashed_df = rows.withColumn(_KEY_HASH_COLUMN, xxhash64(*self.keys))
            rows = hashed_df.sortWithinPartitions(_KEY_HASH_COLUMN)
        rows.write.options(**SMALL_PAGE_OPTIONS).parquet(
            self._folder(commit), mode="overwrite"
        )
        HadoopPath(self.spark, f"{self._folder(commit)}/{_SCHEMA_FILE}").create_text(
            marker_json
        )
        self._written.add(commit)
        for expired in self._written.intersection(self._expired([commit, *commits])):
            HadoopPath(self.spark, self._folder(expired)).remove()
            self._written.remove(expired)

    def _expired(self, commits: list[_Commit]) -> list[_Commit]:
        min_version = commits[0].last - self.retained if commits else 0
        required = _get_snapshot_commits(commits, min_version)
        return [
            commit
            for commit in commits
            if commit.last < min_version and commit not in required
        ]

    def _commits(self) -> list[_Commit]:
        dir_names = HadoopPath(self.spark, self.path).folders_holding(_SCHEMA_FILE)
        version_ranges = (
            name.removeprefix(f"{_COMMIT}=").split("-") for name in dir_names
        )
        return sorted(
            (_Commit(int(last), int(first)) for last, first in version_ranges),
            reverse=True,
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{_COMMIT}={commit.name}"

    def _marker(self, commit: _Commit) -> dict:
        return json.loads(
            HadoopPath(self.spark, f"{self._folder(commit)}/{_SCHEMA_FILE}").read_text()
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(self._marker(commits[0]))
        schema.add(_KEY_HASH_COLUMN, "long").add(_COMMIT, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _newest_per_key(self, rows: DataFrame, num_commits: int) -> DataFrame:
        """Return each key's rows from the latest commit that contains the key."""
        if num_commits > 1:
            commit_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc(_COMMIT))
            )
            rows = rows.withColumn(_COMMIT, commit_rank).filter(col(_COMMIT) == 1)
        return rows.drop(_COMMIT, _KEY_HASH_COLUMN)


def _get_snapshot_commits(commits: list[_Commit], version: int | None) -> list[_Commit]:
    """Return the commits that make up the snapshot as of ``version``, newest first."""
    snapshot_commits: list[_Commit] = []
    for commit in commits:
        if version is None or commit.last <= version:
            snapshot_commits.append(commit)
            version = commit.first - 1
    return snapshot_commits
