"""A keyed Parquet table with atomic, idempotent merges."""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.functions.values import any_of
from cohortspark.operators.skew import heavy_keys
from cohortspark.runtime import (
    MAX_BROADCAST_KEYS,
    to_struct_type,
    create_local_dataframe,
    materialize,
)
from cohortspark.sources import formats
from cohortspark.sources.filesystem import HadoopPath

COMMIT_LOG_DIR = "_commits"
COMMIT, DELETED = "commit_id", "is_deleted"

# Once this many commits are active, the next write first compacts the recent ones.
MAX_OPEN_COMMITS = 16
# Lookup limits: sort key ranges to scan, and distinct values collected to build those ranges.
MAX_RANGES = 64
MAX_LISTED_VALUES = 10_000
# Target rows per task, since deduplicating row versions by key sorts them in memory.
ROWS_PER_TASK = 1_000_000


class Commit(NamedTuple):
    """A commit log entry. It supersedes all active commits from index ``depth`` onward."""

    id: str
    label: str
    depth: int
    has_updates: bool


class StoredTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus delta commits.

    A merge writes its rows to a new directory and then adds a marker to the commit log. Its cost
    scales with the batch size rather than the table size, and a failure between the two steps
    leaves the previous state readable. Readers resolve versions only for changed keys. Recent
    commits are compacted periodically, and an older commit is included only once they reach its
    size. Files are never modified or deleted; ``superseded`` lists the directories safe to expire.

    Every merge has a label, such as a batch ID, and is skipped if that label is already in the
    log. Concurrent writers are not supported. Null is treated as a regular key value.

    Args:
        schema: The table schema.
        keys: The primary key columns.
        combine: Order-independent function that reduces rows with the same key to one. Defaults
            to last-write-wins, which is the only strategy that supports deletes.
        partition_by: Key columns to partition the files by.
        sort_by: The key column to cluster files by; defaults to the first non-partition key.
            Choose one with few distinct values per batch, such as the event date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema).toNullable()
        self.keys = list(keys)
        self.combine = combine
        self.partition_by = list(partition_by)
        self.sort_by = sort_by or next(key for key in keys if key not in partition_by)
        self._order = list(
            dict.fromkeys([*self.partition_by, self.sort_by, *self.keys])
        )
        self._log: list[Commit] = []
        self._in_use: list[Commit] = []

    def labels(self) -> list[str]:
        """Return the labels of the committed merges, oldest first."""
        self._open_commits()
        return [commit.label for commit in self._log if commit.label]

    def version(self) -> int:
        """Return the number of committed merges."""
        return len(self.labels())

    def has(self, label: str) -> bool:
        """Return whether a merge with this label has been committed."""
        return label in self.labels()

    def read(self) -> DataFrame:
        """Return the current rows. Later merges do not affect the returned DataFrame.

        The snapshot is not shuffled unless there are too many changed keys to broadcast.
        """
        commits = self._open_commits()
        if not _have_conflicts(commits):
            return self._current(self._scan(commits), commits)
        snapshot_df = self._scan(commits[:1])
        delta_df = self._scan(commits[1:])
        if delta_df.count() > MAX_BROADCAST_KEYS:
            versions_df = self._scan(commits)
            return self._current(
                self._in_ranges(versions_df, versions_df.count()), commits
            )
        changed_keys_df = F.broadcast(delta_df.select(self.keys))
        changed_df = delta_df.unionByName(
            _null_safe_join(snapshot_df, changed_keys_df, self.keys, "left_semi")
        )
        unchanged_df = _null_safe_join(
            snapshot_df, changed_keys_df, self.keys, "left_anti"
        )
        resolved_df = self._current(changed_df if self.combine else delta_df, commits)
        return unchanged_df.select(self.schema.names).unionByName(resolved_df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the key columns it contains.

        Partitions, files and pages are pruned to those near the requested sort key values. No
        shuffle is needed unless there are too many keys to broadcast. ``keys_df`` is evaluated
        three times.
        """
        commits = self._open_commits()
        if not commits:
            return self.read()
        join_keys = [key for key in self.keys if key in keys_df.columns]
        bound_exprs = (F.array(F.min(key), F.max(key)) for key in join_keys)
        key_count, *bounds = keys_df.agg(F.count("*"), *bound_exprs).first()
        df = self._scan(commits)
        for key, (lower_bound, upper_bound) in zip(join_keys, bounds, strict=True):
            df = df.filter(
                F.col(key).isNull() | F.col(key).between(lower_bound, upper_bound)
            )
        if self.sort_by in join_keys:
            df = df.filter(_build_key_range_filter(keys_df, self.sort_by))
        lookup_df = (
            F.broadcast(keys_df.select(join_keys))
            if key_count <= MAX_BROADCAST_KEYS
            else keys_df
        )
        return self._current(
            _null_safe_join(df, lookup_df, join_keys, "left_semi"), commits
        )

    def merge(
        self, label: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Insert or update ``upserts`` and remove the keys in ``deletes`` in a single commit.

        Without ``combine``, keys must be unique across both inputs. With it, ``upserts`` is counted
        and sampled before it is combined, so materialize it if it is expensive to compute.
        """
        if deletes is not None and self.combine:
            raise ValueError("A table with its own combine rule takes no deletes")
        if self.has(label):
            return
        changes_df = self._stamped(
            self._combined_in_ranges(upserts) if self.combine else upserts
        )
        if deletes is not None and self._open_commits():
            changes_df = changes_df.unionByName(
                self._stamped(deletes.select(self.keys).to(self.schema), True)
            )
        self._append(
            label,
            changes_df if self.combine else self._in_ranges(changes_df),
            has_updates=True,
        )

    def insert_new(self, label: str, df: DataFrame) -> DataFrame:
        """Insert rows with new keys and return them. A replay returns the same rows."""
        if not self.has(label):
            new_df = df.dropDuplicates(self.keys)
            if self._open_commits():
                new_df = materialize(new_df)
                new_df = _null_safe_join(
                    new_df, self.lookup(new_df), self.keys, "left_anti"
                )
            self._append(
                label, self._in_ranges(self._stamped(new_df)), has_updates=False
            )
        matching_commits = [commit for commit in self._log if commit.label == label]
        return self._scan(matching_commits).select(self.schema.names)

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot."""
        self._fold(0)

    def superseded(self) -> list[str]:
        """List directories that no new reader or replay needs, for a retention job to delete."""
        active_commits = set(self._open_commits())
        latest_merge = [commit for commit in self._log if commit.label][-1:]
        return [
            self._folder(commit)
            for commit in self._log
            if commit not in {*active_commits, *latest_merge}
        ]

    def _open_commits(self) -> list[Commit]:
        """Read any new log markers and return the active commits: the snapshot and its deltas."""
        while (marker := self._next_marker()).exists():
            commit = Commit(**json.loads(marker.read_text()))
            self._log.append(commit)
            self._in_use = [*self._in_use[: commit.depth], commit]
        return self._in_use

    def _next_marker(self) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.path}/{COMMIT_LOG_DIR}/{len(self._log):010d}.json"
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{COMMIT}={commit.id}"

    def _append(self, label: str, df: DataFrame, has_updates: bool) -> None:
        if not label:
            raise ValueError("A merge needs a label")
        commits = self._open_commits()
        if len(commits) >= MAX_OPEN_COMMITS:
            sizes = [
                HadoopPath(self.spark, self._folder(commit)).size()
                for commit in commits
            ]
            candidate_depths = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self._fold(next(candidate_depths, len(commits) - 2))
        self._commit(label, len(self._open_commits()), has_updates, df)

    def _fold(self, depth: int) -> None:
        """Compact the commits from ``depth`` onward, keeping tombstones if older commits remain."""
        commits = self._open_commits()[depth:]
        versions_df = self._scan(commits)
        df = self._in_ranges(versions_df, versions_df.count())
        df = self._settle(df) if _have_conflicts(commits) else df.drop(COMMIT)
        has_updates = any(commit.has_updates for commit in commits)
        self._commit(
            "", depth, has_updates, df if depth else df.filter(~F.col(DELETED))
        )

    def _commit(self, label: str, depth: int, has_updates: bool, df: DataFrame) -> None:
        """Write an already range-partitioned DataFrame, then create its commit marker."""
        # The ID sorts after all earlier ones and never collides with a failed merge's directory.
        commit = Commit(
            f"{len(self._log):010d}-{uuid.uuid4().hex[:12]}", label, depth, has_updates
        )
        sorted_df = df.sortWithinPartitions(self._order)
        formats.writer(sorted_df).save(
            self._folder(commit), partitionBy=self.partition_by
        )
        self._next_marker().create(json.dumps(commit._asdict()))
        self._open_commits()

    def _in_ranges(self, df: DataFrame, row_count: int = 0) -> DataFrame:
        """Range-partition by key, so one shuffle serves both grouping by key and the file layout.

        A large ``row_count`` determines the partition count; otherwise the session default applies.
        """
        if row_count <= ROWS_PER_TASK:
            return df.repartitionByRange(*self._order)
        num_partitions = max(
            math.ceil(row_count / ROWS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        return df.repartitionByRange(num_partitions, *self._order)

    def _combined_in_ranges(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key after the shuffle, so no task sorts its entire input split.

        Only skewed keys are pre-aggregated, since range partitioning cannot split a single key.
        """
        row_count = df.count()
        key_hash = F.xxhash64(*self.keys)
        hashes_df = df.select(key_hash.alias("digest"))
        if row_count > ROWS_PER_TASK and (
            skewed_hashes := heavy_keys(hashes_df, "digest")
        ):
            preaggregated_df = self.combine(df.filter(key_hash.isin(skewed_hashes)))
            unskewed_df = df.filter(~key_hash.isin(skewed_hashes))
            df = unskewed_df.unionByName(preaggregated_df, allowMissingColumns=True)
        return self.combine(self._in_ranges(df, row_count))

    def _stamped(self, df: DataFrame, is_deleted: bool = False) -> DataFrame:
        return (
            df.select(self.schema.names)
            .to(self.schema)
            .withColumn(DELETED, F.lit(is_deleted))
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(DELETED, "boolean").add(COMMIT, "string")
        )
        if not commits:
            return create_local_dataframe(self.spark, [], schema)
        commit_paths = [self._folder(commit) for commit in commits]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_paths)
        )
        return (
            formats.restore_empty_site_name(df) if "site" in self.partition_by else df
        )

    def _current(self, df: DataFrame, commits: list[Commit]) -> DataFrame:
        if _have_conflicts(commits):
            df = self._settle(df).filter(~F.col(DELETED))
        return df.select(self.schema.names)

    def _settle(self, df: DataFrame) -> DataFrame:
        """Resolve row versions to one row per key, which may be a tombstone."""
        if self.combine:
            return self._stamped(self.combine(df.select(self.schema.names)))
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest = F.max_by(F.struct(*value_columns, DELETED), COMMIT).alias("latest")
        return df.groupBy(self.keys).agg(latest).select(*self.keys, "latest.*")


def _have_conflicts(commits: list[Commit]) -> bool:
    return any(commit.has_updates for commit in commits[1:])


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown filter matching null or a few ranges that cover all requested key values."""
    distinct_rows = keys_df.select(key).dropna().distinct().take(MAX_LISTED_VALUES + 1)
    if len(distinct_rows) > MAX_LISTED_VALUES:
        return F.lit(True)
    values = sorted(value for (value,) in distinct_rows)
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: _key_distance(values[i - 1], values[i])
    )
    boundaries = sorted({0, *indices_by_gap[1 - MAX_RANGES :], len(values)})
    range_filters = (
        F.col(key).between(values[start], values[stop - 1])
        for start, stop in pairwise(boundaries)
    )
    return any_of([F.col(key).isNull(), *range_filters])


def _key_distance(lower, upper):
    return (
        -len(commonprefix([lower, upper])) if isinstance(lower, str) else upper - lower
    )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    renamed_df = right_df.select(*(F.col(key).alias(f"other_{key}") for key in keys))
    return left_df.join(
        renamed_df, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys], how
    )
