"""Parquet tables with atomic commits, so that a job can be interrupted at any point and safely rerun.

A table is a directory of ordinary Spark writes named ``commit=<number>-<name>``. A commit becomes visible once its
``_SUCCESS`` marker exists, so a partial write is never read and is retried under a new number. Nothing is overwritten
or deleted, which keeps earlier results readable during an update. Concurrent writers are not supported.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by, struct

from celltrail.settings import Settings
from celltrail.sources.storage import (
    join_path,
    is_write_complete,
    resolve_hadoop_path,
    list_names,
    save_table,
)

log = logging.getLogger(__name__)

COMPACTION_PREFIX = "fold-since-"
NULL_PARTITION = "none"
_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)-(.+)")


class Commit(NamedTuple):
    number: int
    name: str
    path: str


class CommitLog:
    """An append-only table containing the union of all its commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._known: list[Commit] = []
        self._finished: set[Commit] = set()

    def _listed(self, pattern: str) -> list[Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path, pattern)
        )
        return sorted(
            Commit(int(match[1]), match[2], join_path(self.path, match[0]))
            for match in matches
            if match
        )

    def _attempts(self) -> list[Commit]:
        """List all commit attempts. Numbers are consecutive, so after the first listing only probe for the next one."""
        self._known = self._known or self._listed("*")
        while self._known and (
            new_commits := self._listed(f"commit={self._known[-1].number + 1:06d}-*")
        ):
            self._known += new_commits
        return self._known

    def commits(self) -> list[Commit]:
        """Return completed commits, oldest first. Commits known to be complete are cached and not rechecked."""
        commits = [
            c
            for c in self._attempts()
            if c in self._finished or is_write_complete(self.spark, c.path)
        ]
        self._finished = set(commits)
        return commits

    def last(self) -> Commit | None:
        """Return the latest completed commit, or ``None`` if there is none."""
        return max(self.commits(), default=None)

    def __contains__(self, name: str) -> bool:
        return any(commit.name == name for commit in self.commits())

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Commit:
        number = max((commit.number for commit in self._attempts()), default=0) + 1
        commit = Commit(
            number, name, join_path(self.path, f"commit={number:06d}-{name}")
        )
        save_table(rows, commit.path, partition_by)
        log.info("Committed %s to %s", name, self.path)
        return commit

    def append_once(self, name: str, rows: DataFrame) -> None:
        """Append idempotently, skipping the write if a completed commit with this name exists."""
        if name not in self:
            self.append(name, rows)

    def read(self) -> DataFrame:
        return self._read([commit.path for commit in self.commits()])

    def read_last(self) -> DataFrame:
        """Read only the latest commit, for tables in which every commit is a full snapshot."""
        return self._read([commit.path for commit in self.commits()[-1:]])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"{self.path} holds no finished commit")
        return self.spark.read.parquet(*paths)


def _partition_name(part: Column) -> Column:
    return coalesce(part.cast("string"), lit(NULL_PARTITION)).alias("part")


def list_partitions(rows: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition names. These are weeks or buckets, so their count does not scale with row count."""
    return [name for (name,) in rows.select(_partition_name(part)).distinct().collect()]


class MergeOnReadTable(CommitLog):
    """A table whose commits store deltas, so that update cost scales with the change rather than the table size.

    ``merge`` reduces any rows with the table's schema to their current state, e.g. by summing counts or keeping the
    latest row per key; without it rows are simply appended. ``part`` is the partition expression, e.g. the week, and
    must put rows that merge together in the same partition. A commit writes one delta per affected partition.

    Once a partition has more than ``compact_after`` deltas, the latest are compacted into one. An older delta is
    included only if it is no larger than the newer ones combined, so each row is rewritten O(log n) times. Other
    partitions are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.merge = merge or (lambda rows: rows)
        self.part = _partition_name(lit(None) if part is None else part)
        self._parts: dict[Commit, list[str]] = {}

    def _parts_of(self, commit: Commit) -> list[str]:
        if not self._parts.get(commit):
            names = list_names(self.spark, commit.path)
            self._parts[commit] = [
                name.removeprefix("part=") for name in names if name.startswith("part=")
            ]
        return self._parts[commit]

    def _pieces(self) -> dict[str, list[Commit]]:
        """Map each partition to the commits containing its active deltas, oldest first."""
        deltas = defaultdict(list)
        for commit in self.commits():
            start_number = (
                int(commit.name.removeprefix(COMPACTION_PREFIX))
                if commit.name.startswith(COMPACTION_PREFIX)
                else commit.number
            )
            for part in self._parts_of(commit):
                deltas[part] = [
                    *(c for c in deltas[part] if c.number < start_number),
                    commit,
                ]
        return deltas

    def _write(self, name: str, rows: DataFrame) -> Commit:
        commit = super().append(name, rows.withColumn("part", self.part), ["part"])
        if not self._parts_of(commit):
            rows.limit(0).write.parquet(
                _partition_path(commit, NULL_PARTITION)
            )  # Preserve an empty commit's schema
        return commit

    def append(self, name: str, rows: DataFrame) -> Commit:
        """Commit changes and compact partitions as needed. ``rows`` must already be merged within the batch."""
        commit = self._write(name, rows)
        deltas = self._pieces()
        max_deltas = Settings.of(self.spark).compact_after
        compactions = defaultdict(list)
        for part in self._parts_of(commit):
            if len(deltas[part]) > max_deltas:
                to_compact = self._worth_folding(part, deltas[part])
                compactions[to_compact[0].number] += [
                    _partition_path(c, part) for c in to_compact
                ]
        for start_number, paths in compactions.items():
            self._write(
                f"{COMPACTION_PREFIX}{start_number}", self.merge(self._read(paths))
            )
        return commit

    def _worth_folding(self, part: str, commits: list[Commit]) -> list[Commit]:
        resolved_paths = (
            resolve_hadoop_path(self.spark, _partition_path(commit, part))
            for commit in commits
        )
        sizes = [
            fs.getContentSummary(hadoop_path).getLength()
            for fs, hadoop_path in resolved_paths
        ]
        start_indices = (
            i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return commits[next(start_indices, -2) :]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default), without opening other partitions' files."""
        deltas = [
            (commit, part)
            for part, commits in self._pieces().items()
            for commit in commits
        ]
        selected = [
            (commit, part)
            for commit, part in deltas
            if partitions is None or part in partitions
        ]
        if not selected:
            return self._read([_partition_path(*delta) for delta in deltas[:1]]).limit(
                0
            )
        rows = self._read([_partition_path(*delta) for delta in selected])
        return (
            self.merge(rows)
            if len(selected) > len({part for _, part in selected})
            else rows
        )

    def superseded(self) -> list[str]:
        """List directories superseded by compaction. They can be deleted once all earlier readers have finished."""
        deltas = self._pieces()
        return [
            _partition_path(c, part)
            for c in self.commits()
            for part in self._parts_of(c)
            if c not in deltas[part]
        ]


def _partition_path(commit: Commit, part: str) -> str:
    return join_path(commit.path, f"part={part}")


def newest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Suitable as a table's ``merge`` function."""
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(values, version).alias("newest"))
        .select(*keys, "newest.*")
    )
