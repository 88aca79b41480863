"""An append-only Parquet table with atomic commits."""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, groupby
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from ownerline.operators.frames import conform_to_schema, empty_dataframe
from ownerline.operators.skew import splittable_join
from ownerline.schemas import Schema, to_ddl
from ownerline.sources import storage

# Commits of at least this size already have large enough files and are excluded from compaction.
COMPACTED_SIZE_BYTES = 256 << 20

# Partition discovery across multiple folders only works if those folders are also named like partitions.
_PARTITION_PREFIX = "commit="
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"(?P<partitioned>{_PARTITION_PREFIX})?(?P<number>\d+)-"
    r"(?P<kind>rows|snapshot|tier(?P<tier>\d\d)-from(?P<first>\d+))-[0-9a-f]+"
)
_UNESCAPED_LABEL = re.compile(r"[\w.-]+", re.ASCII)
# Lookups with more keys than this touch most pages anyway, so they fall back to a full scan.
_MAX_LOOKUP_KEYS = 512
_ROWS_PER_LOOKUP_PAGE = 2000


class _Commit(NamedTuple):
    """A folder covering commits ``first`` through ``number``, whose rows have been compacted ``tier`` times."""

    first: int
    number: int
    tier: int
    is_partitioned: bool
    folder: str


def _build_hash_predicate(hashes: list[int]) -> str:
    """Build a balanced OR tree of equality predicates.

    Parquet can skip pages using each equality, whereas it only uses the min and max of an IN list.
    """
    if len(hashes) < 2:
        return f"lookup_hash = {hashes[0]}" if hashes else "false"
    return f"({_build_hash_predicate(hashes[::2])} OR {_build_hash_predicate(hashes[1::2])})"


class Ledger:
    """A single-writer table made up of numbered commits.

    Each commit is a new folder that becomes visible only once Spark writes its ``_SUCCESS`` marker. An interrupted
    write therefore has no effect, and previously read DataFrames keep their contents. Files are never overwritten or
    deleted. With ``keys``, a commit is an upsert that supersedes all earlier rows for its keys; otherwise it appends.

    A row that fails the SQL predicate ``shown`` is a tombstone: it supersedes earlier rows but is hidden from reads.
    With ``lookup`` columns, files are sorted by a hash of those columns so that point lookups skip most pages.
    Otherwise, ``sorted_by`` can name the columns that readers filter on, which also enables page skipping.

    ``partitions`` maps columns to SQL expressions for a short partition value, such as a hash bucket. Each commit is
    then laid out in ``<column>_part=<value>`` folders, and reads for specific values prune the other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: list[str] | None = None,
        shown: str = "true",
        lookup: list[str] | None = None,
        sorted_by: list[str] | None = None,
        partitions: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.shown = shown
        self.lookup = lookup
        self.sorted_by = sorted_by
        self.partitions = partitions or {}
        self._complete: set[str] = set()

    def _newest_first(
        self, since: int = 0, until: int | None = None
    ) -> Iterator[_Commit]:
        """Yield completed commits in ``[since, until)``, newest first, checking success markers lazily."""
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                storage.names_in(self.spark, self.path),
            ),
        )
        for match in sorted(
            matches,
            key=lambda match: (int(match["number"]), match["kind"]),
            reverse=True,
        ):
            number = int(match["number"])
            folder = f"{self.path}/{match[0]}"
            if number < since:
                return
            if until is not None and number >= until:
                continue
            if folder in self._complete or storage.exists(
                self.spark, f"{folder}/_SUCCESS"
            ):
                self._complete.add(folder)
                until = (
                    0 if match["kind"] == "snapshot" else int(match["first"] or number)
                )
                yield _Commit(
                    until,
                    number,
                    int(match["tier"] or 0),
                    bool(match["partitioned"]),
                    folder,
                )

    def _commits(self, since: int = 0, until: int | None = None) -> list[_Commit]:
        return list(self._newest_first(since, until))[::-1]

    def _lookup_hash(self) -> Column:
        return F.hash(*self.lookup).alias("lookup_hash")

    def _labels(self, columns: list[str]) -> dict[str, Column]:
        """Return the partition column expressions that can be derived from ``columns``."""
        return {
            f"{name}_part": F.expr(f"string({sql})")
            for name, sql in self.partitions.items()
            if name in columns
        }

    def _write(self, df: DataFrame, number: int, kind: str) -> None:
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        sort_cols = self.sorted_by or []
        if self.lookup:
            df = df.select("*", self._lookup_hash())
            sort_cols = ["lookup_hash"]
            options["parquet.page.row.count.limit"] = _ROWS_PER_LOOKUP_PAGE
        if partition_cols := self._labels(df.columns):
            # Rebalancing writes few files per partition while still splitting large partitions across tasks.
            df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        if sort_cols:
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        name = f"{_PARTITION_PREFIX if partition_cols else ''}{number:09d}-{kind}-{uuid.uuid4().hex}"
        df.write.options(**options).parquet(
            f"{self.path}/{name}", partitionBy=list(partition_cols) or None
        )

    def _numbered(self, df: DataFrame, number: int) -> DataFrame:
        return conform_to_schema(df, self.schema).selectExpr(
            "*", f"{number}L AS commit_no"
        )

    def next_number(self) -> int:
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def commit(
        self, df: DataFrame, number: int | None = None, snapshot: bool = False
    ) -> DataFrame:
        """Commit rows and return them as stored. A snapshot supersedes all earlier commits.

        Committing with an existing ``number`` writes nothing, which makes replays idempotent.
        """
        next_number = self.next_number()
        number = next_number if number is None else number
        if number >= next_number:
            self._write(
                self._numbered(df, number), number, "snapshot" if snapshot else "rows"
            )
        return self.history(number, number + 1).where(self.shown).drop("commit_no")

    def appender(self) -> Callable[[DataFrame], None]:
        """Return a thread-safe function for appending a long series of commits.

        The table is listed only once, so commit time stays constant. No other writer may use the table meanwhile.
        """
        counter, lock = count(self.next_number()), Lock()

        def append(df: DataFrame) -> None:
            with lock:
                number = next(counter)
            self._write(self._numbered(df, number), number, "rows")

        return append

    def folders(self) -> list[str]:
        """Return the active commit folders. Any others under the table path are superseded or incomplete."""
        return [commit.folder for commit in self._commits()]

    def history(
        self,
        since: int = 0,
        until: int | None = None,
        matching: DataFrame | None = None,
        **filters: str,
    ) -> DataFrame:
        """Return the rows of the commits in ``[since, until)``, each with its ``commit_no``.

        ``filters`` are column equality filters. ``matching`` holds the values to match in other columns, and must
        include the ``lookup`` columns. Non-matching rows are dropped before any shuffle, and partitions are pruned.
        """
        commits = self._commits(since, until)
        df = self._rows_of(commits, matching, filters)
        return (
            df.where(f"commit_no >= {since}")
            if commits and commits[0].first < since
            else df
        )

    def _rows_of(
        self,
        commits: list[_Commit],
        matching: DataFrame | None,
        filters: dict[str, str],
    ) -> DataFrame:
        schema = {**self.schema, "commit_no": "bigint"}
        file_schema = {**schema, "lookup_hash": "int"}
        scans = []
        if unpartitioned_paths := [
            storage.literal(commit.folder)
            for commit in commits
            if not commit.is_partitioned
        ]:
            scans.append(
                self.spark.read.schema(to_ddl(file_schema)).parquet(
                    *unpartitioned_paths
                )
            )
        partitioned_paths = [
            commit.folder for commit in commits if commit.is_partitioned
        ]
        partition_filters = (
            self._wanted_labels(matching, filters) if partitioned_paths else {}
        )
        if folders := self._subfolders(partitioned_paths, partition_filters):
            partitioned_schema = file_schema | dict.fromkeys(
                ["commit", *self._labels(list(schema))], "string"
            )
            reader = self.spark.read.schema(to_ddl(partitioned_schema)).option(
                "basePath", self.path
            )
            scan_df = reader.parquet(*map(storage.literal, folders))
            for name, values in partition_filters.items():
                scan_df = scan_df.where(col(name).isin(values))
            scans.append(scan_df.select(*file_schema))
        if not scans:
            return empty_dataframe(self.spark, schema)
        df = reduce(DataFrame.union, scans)
        for name, value in filters.items():
            df = df.where(col(name) == value)
        if matching is not None:
            df = splittable_join(
                self._pages_with(df, matching),
                matching.distinct(),
                matching.columns,
                "left_semi",
            )
        return df.drop("lookup_hash")

    def _wanted_labels(
        self, matching: DataFrame | None, filters: dict[str, str]
    ) -> dict[str, list[str]]:
        """Return the partition values to read. Only distinct values, as few as the folders, reach the driver."""
        keys_df = self.spark.range(1, numPartitions=1) if matching is None else matching
        keys_df = keys_df.withColumns(
            {name: lit(value) for name, value in filters.items()}
        )
        if exprs := self._labels(keys_df.columns):
            return (
                keys_df.agg(
                    *[collect_set(expr).alias(name) for name, expr in exprs.items()]
                )
                .first()
                .asDict()
            )
        return {}

    def _subfolders(
        self, folders: list[str], partition_filters: dict[str, list[str]]
    ) -> list[str]:
        """Narrow each path by the leading partition columns that are filtered to a single value.

        This reduces file listing, since Spark lists everything under a path before pruning partitions.
        """
        subpath = ""
        for name in (f"{column}_part" for column in self.partitions):
            if len(
                partition_filters.get(name, ())
            ) != 1 or not _UNESCAPED_LABEL.fullmatch(partition_filters[name][0]):
                break
            subpath += f"/{name}={partition_filters[name][0]}"
        return [
            folder + subpath
            for folder in folders
            if not subpath or storage.exists(self.spark, folder + subpath)
        ]

    def _pages_with(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        if not self.lookup:
            return df
        hashes = [
            row[0]
            for row in matching.select(self._lookup_hash())
            .distinct()
            .take(_MAX_LOOKUP_KEYS + 1)
        ]
        # Commits written before the table had lookup columns have null hashes.
        return (
            df
            if len(hashes) > _MAX_LOOKUP_KEYS
            else df.where(f"lookup_hash IS NULL OR {_build_hash_predicate(hashes)}")
        )

    def _in_force(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._rows_of(commits, matching, {})
        if not self.keys or len(commits) < 2:
            return df
        latest_df = df.groupBy(*self.keys).agg(F.expr("max(commit_no) AS commit_no"))
        return splittable_join(df, latest_df, [*self.keys, "commit_no"], "left_semi")

    def read(
        self, until: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before commit ``until``. See ``history`` for ``matching``."""
        return (
            self._in_force(self._commits(until=until), matching)
            .where(self.shown)
            .drop("commit_no")
        )

    def compact(
        self, beyond: int = 1, settled_bytes: int = COMPACTED_SIZE_BYTES
    ) -> None:
        """Compact each run of more than ``beyond`` consecutive small commits into one folder that supersedes them.

        Compaction is tiered: a folder is only merged with others of the same tier, and never once it reaches
        ``settled_bytes``. The cost therefore scales with recently added data rather than with table size.
        """

        def find_long_runs(
            commits: list[_Commit], key_fn: Callable
        ) -> list[tuple[object, list[_Commit]]]:
            runs = ((key, list(run)) for key, run in groupby(commits, key_fn))
            return [(key, run) for key, run in runs if len(run) > max(beyond, 1)]

        def is_small(commit: _Commit) -> bool:
            return storage.size_in_bytes(self.spark, commit.folder) < settled_bytes

        for tier, tier_commits in find_long_runs(
            self._commits(), lambda commit: commit.tier
        ):
            for small_commits in (
                run for small, run in find_long_runs(tier_commits, is_small) if small
            ):
                df = self._in_force(small_commits)
                clustered_df = (
                    df.repartitionByRange(self._lookup_hash()) if self.lookup else df
                )
                self._write(
                    clustered_df,
                    small_commits[-1].number,
                    f"tier{tier + 1:02d}-from{small_commits[0].first}",
                )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` in a single snapshot commit, and return the stored rows."""
    return Ledger(df.sparkSession, path, dict(df.dtypes)).commit(df, snapshot=True)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table published at ``path``."""
    folders = Ledger(spark, path, {}).folders()
    if not folders:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(
        *map(storage.literal, folders), recursiveFileLookup=True
    ).drop("commit_no")
