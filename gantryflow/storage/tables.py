"""Result tables with atomic, idempotent appends and upserts on plain Parquet.

Each write is staged in its own directory and committed by renaming it, so a failed write leaves the table
unchanged. The directory name records the micro-batch ID, so replayed batches are skipped.
Upserts are merge-on-read: only changed keys are written, and reads keep the latest row per key. Commits of
similar age are compacted periodically, so five-second batches do not accumulate millions of small files.

A table supports one writer at a time. Jobs use only the methods of :class:`Table`, so a deployment whose
table format supports ``MERGE`` only needs to replace this class.
"""

import re
import time
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from gantryflow.operators.ordering import first_per_key
from gantryflow.storage.files import Location
from gantryflow.storage.pruning import time_pruning_predicate
from gantryflow.storage.workspace import cached

# Number of commits of equal span that are compacted into one.
MERGE_WIDTH = 8
# Retention period for commits superseded by a compaction or purge, so in-flight reads can finish.
REPLACED_FOLDER_SECONDS = 3600

_NO_BATCH = -1
_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)_(\d+)_(-?\d+)")


@dataclass(frozen=True)
class Layout:
    """Name, schema and storage options of a result table.

    Attributes:
        name: the table's directory name under the job's output path.
        columns: the schema as a DDL string.
        key: the primary key columns. A table without a key is append-only.
        newest_by: ordering columns whose highest values select the latest row per key; otherwise the last write wins.
        time: the date or epoch-second column used to sort compacted files and prune reads.
        partitioned: whether to partition by ``time``. If so, the key must determine the partition value.
        followed: whether streams read the directory directly. If so, files are read in order and never compacted.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    time: str | None = None
    partitioned: bool = False
    followed: bool = False

    def under(self, spark: SparkSession, output: str) -> "Table":
        """Return the table with this layout in a job's output directory."""
        return Table(spark, f"{output}/{self.name}", self)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the table's current snapshot from a job's output directory."""
        return self.under(spark, output).read()


class _Commit(NamedTuple):
    """A commit directory covering table versions ``first`` to ``last`` and batch IDs up to ``batch``."""

    first: int
    last: int
    batch: int

    @property
    def folder(self) -> str:
        return f"commit={self.first:012d}_{self.last:012d}_{self.batch}"

    @property
    def span(self) -> int:
        return self.last - self.first + 1


class Table:
    """A result table, created on first write.

    Write methods accept a micro-batch ID and are no-ops if that batch is already committed.
    Without an ID they always write.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._schema = StructType.fromDDL(layout.columns)
        self._root = Location(spark, path)
        self._written_here: dict[_Commit, float] = {}

    def read(
        self, predicate: Column | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes and stays readable for an hour.

        Both filters are applied before deduplicating by key, so excluded rows are never shuffled. A filter that
        matches a row must therefore also match all newer rows with the same key.

        Args:
            predicate: a row filter, also used to prune files.
            matching: keeps only rows that match this DataFrame in a null-safe semi join on all of its columns.
        """
        return self._current(self._commits(), predicate, matching)

    def version(self) -> int:
        """Return the table version, which increases with every write."""
        return max((commit.last for commit in self._commits()), default=-1)

    def changed_since(self, version: int) -> DataFrame:
        """Return the rows written after a :meth:`version`, plus any older rows compacted with them."""
        return self._current(
            [commit for commit in self._commits() if commit.last > version]
        )

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows written by ``batch``, which must be the latest batch."""
        return self._current(
            [commit for commit in self._commits() if commit.batch == batch]
        )

    def groups_touched_by(self, batch: int, group: Sequence[str]) -> DataFrame:
        """Return all rows in the groups that the latest batch wrote to. ``group`` must include the time column."""
        batch_df = self.written_by(batch)
        if len(self._commits()) <= 1:
            return batch_df
        return self.read(
            time_pruning_predicate(batch_df, self.layout.time), batch_df.select(*group)
        )

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((commit.batch for commit in self._commits()), default=_NO_BATCH)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows to the table."""
        self._write(df, batch)

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Upsert rows with unique keys, and delete any keys of ``instead_of`` that are missing from ``df``."""
        changes = df.withColumn("_deleted", lit(False))
        if instead_of is not None and not self.is_new():
            combined_df = changes.unionByName(
                instead_of.withColumn("_deleted", lit(True)), allowMissingColumns=True
            )
            changes = first_per_key(combined_df, self.layout.key, [col("_deleted")])
        self._write(changes, batch)

    def delete(self, df: DataFrame, batch: int | None = None) -> None:
        """Delete rows previously read from this table by writing tombstones."""
        self._write(df.withColumn("_deleted", lit(True)), batch)

    def accumulate(
        self,
        partials: DataFrame,
        agg_exprs: Mapping[str, Column],
        batch: int | None = None,
    ) -> None:
        """Merge partial aggregates, one per key, into the stored ones. ``agg_exprs`` maps columns to aggregations."""
        if self.is_new() or self._has(batch):
            self.upsert(partials, batch)
            return
        key = list(self.layout.key)
        with cached(partials.selectExpr(*self._typed_columns())) as updates:
            time_filter = (
                time_pruning_predicate(updates, self.layout.time)
                if self.layout.time
                else None
            )
            combined_df = self.read(time_filter, updates.select(*key)).unionByName(
                updates
            )
            self.upsert(
                combined_df.groupBy(*key).agg(
                    *(expr.alias(name) for name, expr in agg_exprs.items())
                ),
                batch,
            )

    def purge(self, predicate: Column) -> None:
        """Rewrite the table without the rows matching ``predicate``. Does nothing if no rows match."""
        if not self.read().filter(predicate).isEmpty():
            self.replace_with(self.read().filter(~predicate.eqNullSafe(True)))

    def replace_with(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._publish(
            df.withColumn("_deleted", lit(False)),
            _Commit(0, self.version() + 1, self.last_batch()),
        )
        self._discard_own_obsolete()

    def _typed_columns(self) -> list[str]:
        return [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self._schema
        ]

    def _has(self, batch: int | None) -> bool:
        return batch is not None and batch <= self.last_batch()

    def _commits(self) -> list[_Commit]:
        return _active_commits(_list_commits(self._root))

    def _newest(
        self,
        commits: list[_Commit],
        predicate: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key across ``commits``, including tombstones."""
        reader = self.spark.read.schema(
            f"{self.layout.columns}, _deleted boolean, commit string"
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        )
        if predicate is not None:
            df = df.filter(predicate)
        if matching is not None:
            join_condition = [
                col(name).eqNullSafe(col(f"_wanted_{name}"))
                for name in matching.columns
            ]
            df = df.join(
                matching.toDF(*(f"_wanted_{name}" for name in matching.columns)),
                join_condition,
                "left_semi",
            )
        if not self.layout.key or len(commits) == 1:
            return df
        latest_first = [desc(name) for name in (*self.layout.newest_by, "commit")]
        if not self.layout.partitioned:
            return first_per_key(df, self.layout.key, latest_first)
        # Only day partitions that appear in multiple commits can contain duplicate keys.
        counts = Counter(
            name
            for commit in commits
            for name in (self._root / commit.folder).names()
            if "=" in name
        )
        needs_dedup = col(self.layout.time).isin(
            [name.split("=")[1] for name, count in counts.items() if count > 1]
        )
        return first_per_key(
            df.filter(needs_dedup), self.layout.key, latest_first
        ).union(df.filter(~needs_dedup))

    def _current(
        self,
        commits: list[_Commit],
        predicate: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        if not commits:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        df = self._newest(commits, predicate, matching)
        return (df.filter(~col("_deleted")) if self.layout.key else df).select(
            *self._schema.names
        )

    def _write(self, df: DataFrame, batch: int | None) -> None:
        commits = self._commits()
        latest = commits[-1] if commits else _Commit(-1, -1, _NO_BATCH)
        if batch is not None and batch <= latest.batch:
            return
        if not self.layout.followed:
            self._merge_folders(commits)
        self._publish(
            df,
            _Commit(
                latest.last + 1,
                latest.last + 1,
                latest.batch if batch is None else batch,
            ),
        )

    def _merge_folders(self, commits: list[_Commit]) -> None:
        while (
            len(to_compact := commits[-MERGE_WIDTH:]) == MERGE_WIDTH
            and to_compact[0].span <= to_compact[-1].span
        ):
            df = self._newest(to_compact)
            if self.layout.key and to_compact[0].first == 0:
                df = df.filter(~col("_deleted"))
            time_cols = [self.layout.time] if self.layout.time else []
            df = df.hint("rebalance", *(time_cols if self.layout.partitioned else []))
            compacted_commit = _Commit(
                to_compact[0].first, to_compact[-1].last, to_compact[-1].batch
            )
            self._publish(
                df.sortWithinPartitions(*time_cols) if time_cols else df,
                compacted_commit,
            )
            self._discard_own_obsolete()
            commits = [*commits[:-MERGE_WIDTH], compacted_commit]

    def _discard_own_obsolete(self) -> None:
        cutoff = time.monotonic() - REPLACED_FOLDER_SECONDS
        old_commits = [
            commit
            for commit, written_at in self._written_here.items()
            if written_at <= cutoff
        ]
        for commit in set(old_commits).difference(_active_commits(old_commits)):
            (self._root / commit.folder).discard()
            del self._written_here[commit]

    def _publish(self, df: DataFrame, commit: _Commit) -> None:
        staging = self._root / f"_writing-{uuid.uuid4().hex}"
        writer = df.selectExpr(
            *self._typed_columns(), *(["_deleted"] if self.layout.key else [])
        ).write
        try:
            writer.parquet(
                staging.path,
                partitionBy=self.layout.time if self.layout.partitioned else None,
            )
            if self.layout.followed:
                staging.date_files_by_name()
            staging.publish_as(self._root / commit.folder)
        except Exception:
            staging.discard()
            raise
        self._written_here[commit] = time.monotonic()


def obsolete_folders(table_dir: Location) -> list[str]:
    """List superseded commit directories that are past the retention period.

    A writer only deletes its own commits, so restarts leave some behind.
    """
    cutoff = time.time() - REPLACED_FOLDER_SECONDS
    old_commits = [
        commit
        for commit in _list_commits(table_dir)
        if (table_dir / commit.folder).changed_at() <= cutoff
    ]
    return _superseded_paths(table_dir, old_commits)


def superseded_folders(table_dir: Location) -> list[str]:
    """Like :func:`obsolete_folders`, but ignore the retention period that protects in-flight reads."""
    return _superseded_paths(table_dir, _list_commits(table_dir))


def _superseded_paths(table_dir: Location, commits: list[_Commit]) -> list[str]:
    return [
        f"{table_dir.path}/{commit.folder}"
        for commit in sorted(set(commits).difference(_active_commits(commits)))
    ]


def _list_commits(table_dir: Location) -> list[_Commit]:
    matches = (_COMMIT_FOLDER_PATTERN.fullmatch(name) for name in table_dir.names())
    return [_Commit(*map(int, match.groups())) for match in matches if match]


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the active commits, oldest first. A compacted commit supersedes its inputs."""
    active: list[_Commit] = []
    for commit in sorted(commits, key=lambda commit: (commit.first, -commit.last)):
        if not active or commit.first > active[-1].last:
            active.append(commit)
    return active
