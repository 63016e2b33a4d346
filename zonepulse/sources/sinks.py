"""Idempotent Parquet sinks that are safe to write again when a micro-batch is retried."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.session import create_summary_df
from zonepulse.sources.files import SUCCESS_MARKER, Location, escape_glob, join
from zonepulse.sources.tables import read_table


class AppendLog:
    """A table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(join(self._path, f"batch={batch_id}"))

    def read(self) -> DataFrame:
        if not Location(self._spark, self._path).exists():
            return create_summary_df(self._spark, [], self._schema)
        return read_table(self._spark, self._path, self._schema).drop("batch")


class _Commit(NamedTuple):
    version: int
    is_full: bool
    path: str


class KeyedTable:
    """A versioned, merge-on-read table in which an upsert replaces all rows with matching keys.

    Each upsert is committed atomically to a new directory, so readers never see a partial write
    and an interrupted write leaves the table unchanged. Reads return each key's latest version.
    To keep reads cheap, every ``compact_every``-th commit is a full snapshot. Only one writer at
    a time is supported; it deletes its own commits once they predate the previous snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every
        self._own_writes: list[_Commit] = []

    def latest_version(self) -> int | None:
        commits = self._writes()
        return commits[-1].version if commits else None

    def read(self) -> DataFrame:
        commits = self._writes()
        return (
            self._merged(commits)
            if commits
            else create_summary_df(self._spark, [], self._schema)
        )

    def read_before(self, version: int) -> DataFrame | None:
        """Return the table as it was before ``version``, or None if there are no earlier commits."""
        commits = self._writes()
        if commits and commits[-1].version > version:
            raise self._ahead_of(version, commits[-1].version)
        earlier_commits = [commit for commit in commits if commit.version < version]
        return self._merged(earlier_commits) if earlier_commits else None

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as ``version`` (by default the next one) and return that version's stored rows.

        The write is skipped if ``version`` is already the latest committed version.
        """
        active_commits = _commits_since_last_snapshot(self._writes())
        latest_version = active_commits[-1].version if active_commits else -1
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise self._ahead_of(version, latest_version)
        if version == latest_version:
            commit = active_commits[-1]
        elif len(active_commits) < self._compact_every:
            commit = self._commit(
                _with_version(df, version), version, is_full=not active_commits
            )
        else:
            snapshot_df = self._newest(
                _with_version(df, version).unionByName(self._scan(active_commits))
            )
            commit = self._commit(snapshot_df, version, is_full=True)
            self._tidy(before=active_commits[0].version)
        return self._scan([commit]).filter(f"version = {version}").drop("version")

    def _commit(self, df: DataFrame, version: int, is_full: bool) -> _Commit:
        path = join(
            self._path,
            f"{version:012d}-{'full' if is_full else 'part'}-{uuid.uuid4().hex}",
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        self._own_writes.append(_Commit(version, is_full, path))
        return self._own_writes[-1]

    def _ahead_of(self, version: int, latest_version: int) -> RuntimeError:
        return RuntimeError(
            f"{self._path} is at version {latest_version}, ahead of the stream's {version}. "
            "Its checkpoint is lost or belongs to another store."
        )

    def _writes(self) -> list[_Commit]:
        commits = []
        for marker_path in Location(self._spark, self._path).glob(
            f"[0-9]*-*-*/{SUCCESS_MARKER}"
        ):
            path = marker_path.rpartition("/")[0]
            version, commit_type, _ = path.rpartition("/")[2].split("-")
            commits.append(_Commit(int(version), commit_type == "full", path))
        return commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        paths = [escape_glob(commit.path) for commit in commits]
        return self._spark.read.schema(f"{self._schema}, version bigint").parquet(
            *paths
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("version"))
        )
        return df.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _merged(self, commits: list[_Commit]) -> DataFrame:
        active_commits = _commits_since_last_snapshot(commits)
        df = self._scan(active_commits)
        return (self._newest(df) if len(active_commits) > 1 else df).drop("version")

    def _tidy(self, before: int) -> None:
        while self._own_writes[0].version < before:
            Location(self._spark, self._own_writes.pop(0).path).remove()


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.selectExpr("*", f"{version}L AS version")


def _commits_since_last_snapshot(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        max((i for i, commit in enumerate(commits) if commit.is_full), default=0) :
    ]
