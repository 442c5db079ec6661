"""Versioned Parquet tables with atomic commits.

Spark's built-in append and overwrite leave partial output on failure. Here every write goes to a
new directory, and is committed by creating a numbered manifest that lists that directory::

    <warehouse>/<table>/data/write=<id>/[<column>=<value>/]*.parquet
    <warehouse>/<table>/versions/00000007.json

Data files are never modified or deleted. Readers get snapshot isolation, and orphan files from
failed jobs are ignored because no manifest lists them. Versions written in a multi-table
transaction reference a shared commit marker, and become visible only once it records the commit::

    <warehouse>/changes/<id>
"""

from __future__ import annotations

import bisect
import dataclasses
import itertools
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.session import checkpoint, new_scratch_path
from skyledger.sources.files import Folder

# Tiered compaction: this many small batch writes at one level are compacted into one, until no longer small.
WRITES_PER_MERGE = 32
SMALL_WRITE_BYTES = 1 << 30

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DONE, _ABANDONED = "done", "abandoned"


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified a table since this job opened it."""


class BatchPosition(NamedTuple):
    """A monotonically increasing batch number within a feed, used to make writes idempotent."""

    feed: str
    number: int


@dataclasses.dataclass(frozen=True)
class StagedFiles:
    """Fully written Parquet directories or files, with paths relative to the warehouse root."""

    schema: StructType
    paths: tuple[str, ...] = ()


class Warehouse:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Open a table at its latest version. ``partition_by`` is ignored if the table already exists."""
        return Table(self, name, partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def snapshot(self, names: Sequence[str]) -> list[Table]:
        """Open a consistent snapshot of several tables, so that no transaction is partially visible."""
        tables = [self.table(name) for name in names]
        while any(table.paths != self.table(table.name).paths for table in tables[:-1]):
            tables = [self.table(name) for name in names]
        return tables

    @contextmanager
    def together(self, tables: Iterable[Table]) -> Iterator[None]:
        """Run a multi-table transaction: writes to ``tables`` commit atomically if the block succeeds."""
        marker_path = f"changes/{uuid.uuid4().hex}"
        tables = list(tables)
        for table in tables:
            table.change = marker_path
        try:
            yield
        finally:
            for table in tables:
                table.change = None
        try:
            self.folder.create_text(marker_path, _DONE)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                "Another job has written to one of the tables meanwhile."
            ) from error

    def expose(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Register tables as Spark SQL temp views, replacing existing views with the same names."""
        dfs_by_name = {table.name: table.read() for table in self.snapshot(names)}
        for name, df in dfs_by_name.items():
            df.createOrReplaceTempView(name)
        return dfs_by_name

    def stage_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, StagedFiles]:
        """Stage rows for several tables in one pass. ``target_table`` maps each row to a key of ``columns_by_table``."""
        staging_dir = f"splits/{uuid.uuid4().hex}"
        df.withColumn("route", target_table).write.partitionBy("route").parquet(
            self.folder.url(staging_dir)
        )
        partition_dirs = self.folder.names(staging_dir)
        return {
            table: StagedFiles(
                StructType([df.schema[name] for name in column_names]),
                (
                    (f"{staging_dir}/route={table}",)
                    if f"route={table}" in partition_dirs
                    else ()
                ),
            )
            for table, column_names in columns_by_table.items()
        }


class Table:
    """A table pinned to the version at which it was opened or that it last committed.

    Write methods accept a DataFrame or ``StagedFiles``. They are a no-op if the given ``batch`` has
    already been committed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: str | None = None
    ):
        self.name = name
        self._spark = warehouse.spark
        self._folder = warehouse.folder
        self.version = self._latest_version()
        self.change: str | None = None
        self._unfinished: set[str] = set()
        manifest = next(
            filter(self._counts, map(self._record, range(self.version, 0, -1))), {}
        )
        self.comment: str = manifest.get("comment", "")
        self.schema = StructType.fromJson(manifest["schema"]) if manifest else None
        self.partition_by: str | None = manifest.get("partition_by", partition_by)
        self.paths: tuple[str, ...] = tuple(manifest.get("paths", ()))
        self._positions: dict[str, int] = manifest.get("positions", {})
        # Compaction level of each small write, i.e. how many times its rows have been compacted.
        self._small: dict[str, int] = manifest.get("small", {})
        # Per column, the cached high-water mark and the write directories added since it was computed.
        self._highest: dict[str, tuple[int | None, list[str]]] = manifest.get(
            "highest", {}
        )

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def position(self, feed: str) -> int | None:
        """Return the number of the last batch committed from ``feed``."""
        return self._positions.get(feed)

    def has(self, batch: BatchPosition | None) -> bool:
        return (
            batch is not None
            and batch.feed in self._positions
            and batch.number <= self._positions[batch.feed]
        )

    def read(self, staged: StagedFiles | None = None) -> DataFrame:
        """Read the table, or read ``staged`` files so that they can be validated before publishing."""
        if not (staged or self.exists):
            raise MissingTableError(
                f"There is no table {self.name} in {self._folder.root}."
            )
        files = staged or StagedFiles(self.schema, self.paths)
        reader = self._spark.read.schema(files.schema)
        urls = [self._folder.url(path) for path in files.paths]
        if not (self.partition_by and urls):
            return reader.parquet(*urls)
        partitioned_df = reader.option(
            "basePath", self._folder.url(f"{self.name}/data")
        ).parquet(*urls)
        return partitioned_df.select(*files.schema.names)

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read non-null partitions whose string value matches ``predicate``. Others are pruned before file listing."""
        partition_values = {path: path.rpartition("=")[2] for path in self.paths}
        matching_paths = [
            path
            for path, value in partition_values.items()
            if value != _NULL_PARTITION and predicate(value)
        ]
        return self.read(StagedFiles(self.schema, tuple(matching_paths)))

    def highest(self, column: str) -> int:
        """Return the high-water mark of a sequential ID column, or 0 if none. It is cached in the next manifest."""
        max_value, unscanned_dirs = self._highest.get(
            column, (None, set(map(_get_write_dir, self.paths)))
        )
        if unscanned_paths := tuple(
            path for path in self.paths if _get_write_dir(path) in unscanned_dirs
        ):
            df = self.read(StagedFiles(self.schema, unscanned_paths))
            max_value = df.agg(F.greatest(F.max(column), F.lit(max_value))).first()[0]
        self._highest[column] = max_value, []
        return max_value or 0

    def stage(
        self, data: DataFrame | StagedFiles, partition_expr: Column | None = None
    ) -> StagedFiles:
        """Write ``data`` without committing it. ``partition_expr`` supplies the partition column if it is missing."""
        if isinstance(data, StagedFiles):
            return data
        write_dir = f"{self.name}/data/write=w{uuid.uuid4().hex}"
        if not self.partition_by:
            data.write.parquet(self._folder.url(write_dir))
            return StagedFiles(data.schema, (write_dir,))
        output_df = (
            data
            if partition_expr is None
            else data.withColumn(self.partition_by, partition_expr)
        )
        # Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
        writer = output_df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        )
        writer.parquet(self._folder.url(write_dir))
        partition_dirs = [
            name
            for name in self._folder.names(write_dir)
            if name.startswith(f"{self.partition_by}=")
        ]
        return StagedFiles(
            data.schema, tuple(f"{write_dir}/{name}" for name in partition_dirs)
        )

    def widen(self, schema: StructType) -> Table:
        """Add columns to the table schema without rewriting files. New columns are null for existing rows."""
        if self.schema.names == schema.names:
            return self
        return self._commit(StagedFiles(schema, self.paths), (), self._positions, None)

    def create_if_absent(self, schema: StructType, comment: str = "") -> Table:
        if not self.exists:
            self.comment = comment
            self.replace(StagedFiles(schema))
        return self

    def replace(
        self, data: DataFrame | StagedFiles, batch: BatchPosition | None = None
    ) -> Table:
        """Overwrite the table with ``data``, discarding its previous schema and batch positions."""
        return self._commit(data, (), {}, batch)

    def append(
        self, data: DataFrame | StagedFiles, batch: BatchPosition | None = None
    ) -> Table:
        return self._commit(data, self.paths, self._positions, batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection,
        batch: BatchPosition | None = None,
    ) -> Table:
        """Atomically drop the partitions in ``partition_values`` (dates or integers) and append ``df``."""
        dropped_suffixes = tuple(
            f"/{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        )
        return self._commit(
            df,
            [path for path in self.paths if not path.endswith(dropped_suffixes)],
            self._positions,
            batch,
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchPosition | None = None,
    ) -> Table:
        """Upsert ``updates`` into a partitioned table, rewriting only the affected partitions.

        ``merge_fn`` receives the union of those partitions and the updates, and returns the rows to
        keep. The updates must already be merged among themselves and have no null partition values.
        """
        if self.has(batch) or not self.paths:
            return self.append(updates, batch)
        updates = checkpoint(updates)
        affected_partitions = collect_partition_values(updates, self.partition_by)
        merged_df = merge_fn(
            self.read()
            .filter(F.col(self.partition_by).isin(affected_partitions))
            .unionByName(updates)
        )
        return self.replace_partitions(
            merged_df.select(*updates.columns), affected_partitions, batch
        )

    def replace_keys(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        batch: BatchPosition | None = None,
        searched: Mapping[str, bool] | None = None,
    ) -> Table:
        """Atomically delete the rows matching ``keys_df`` from an unpartitioned table and append ``df``.

        Only the key columns are scanned for matches, and only matching files are rewritten. To skip the scan,
        pass the result of ``search_files_for_keys`` for the same keys and table version as ``searched``.
        """
        if self.has(batch) or not self.paths:
            return self.append(df, batch)
        searched = (
            search_files_for_keys([self], keys_df) if searched is None else searched
        )
        file_matches = {
            path: has_match
            for path, has_match in searched.items()
            if path.startswith(f"{self.name}/data/")
        }

        affected_files = {path for path, has_match in file_matches.items() if has_match}
        affected_dirs = {path.rpartition("/")[0] for path in affected_files}
        retained_paths = sorted(
            {
                *self.paths,
                *(
                    path
                    for path in file_matches
                    if path.rpartition("/")[0] in affected_dirs
                ),
            }
            - affected_dirs
            - affected_files
        )
        unmatched_df = self.read(StagedFiles(self.schema, tuple(affected_files))).join(
            keys_df, keys_df.columns, "left_anti"
        )
        return self._commit(
            df.unionByName(unmatched_df), retained_paths, self._positions, batch
        )

    def compact(self) -> Table:
        """Compact the small files left by frequent appends into fewer, larger files."""
        return self._merge(self.paths, merges=1)

    def unused_folders(self) -> list[str]:
        """List the data directories this version does not reference, for cleanup by a retention policy."""
        referenced_dirs = set(map(_get_write_dir, self.paths))
        write_dirs = [
            f"{self.name}/data/{name}"
            for name in self._folder.names(f"{self.name}/data")
        ]
        return [
            self._folder.url(write_dir)
            for write_dir in write_dirs
            if write_dir not in referenced_dirs
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.name}/versions/{version:08d}.json"

    def _record(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self._version_file(version)))

    def _counts(self, manifest: dict) -> bool:
        marker_path = manifest.get("change")
        if marker_path and not self._folder.exists(marker_path):
            self._unfinished.add(marker_path)
            return False
        return not marker_path or self._folder.read_text(marker_path) == _DONE

    def _abandon_unfinished(self) -> None:
        """Abort the pending transactions skipped when opening this table, so that they cannot commit later."""
        for marker_path in self._unfinished:
            with suppress(FileExistsError):
                self._folder.create_text(marker_path, _ABANDONED)
            if self._folder.read_text(marker_path) == _DONE:
                raise ConcurrentWriteError(
                    f"{self.name} has changed since it was opened."
                )
        self._unfinished.clear()

    def _merge(self, paths: Sequence[str], merges: int) -> Table:
        df = self.read(StagedFiles(self.schema, tuple(paths)))
        partition_expr = None
        if self.partition_by and self.partition_by not in df.columns:
            partition_value = F.regexp_extract(
                "_metadata.file_path", r"=([^/=]*)/[^/]*$", 1
            )
            partition_expr = F.nullif(partition_value, F.lit(_NULL_PARTITION))
        compacted_files = self.stage(
            df if self.partition_by else df.hint("rebalance"), partition_expr
        )
        return self._commit(
            compacted_files,
            sorted(set(self.paths) - set(paths)),
            self._positions,
            None,
            merges,
        )

    def _merge_if_due(self) -> Table:
        """Run tiered compaction to keep the small-write count logarithmic in the batch count. Large writes are skipped."""
        for level in range(max(self._small.values(), default=0) + 1):
            dirs_at_level = {
                write_dir
                for write_dir, write_level in self._small.items()
                if write_level == level
            }
            if len(dirs_at_level) >= WRITES_PER_MERGE:
                self._merge(
                    [
                        path
                        for path in self.paths
                        if _get_write_dir(path) in dirs_at_level
                    ],
                    level + 1,
                )
        return self

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous from 1, so there is no need to list the thousands of manifests a stream creates.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(self._version_file(version))

        upper_bound = next(
            2**exponent for exponent in itertools.count() if is_missing(2**exponent)
        )
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit(
        self,
        data: DataFrame | StagedFiles,
        retained_paths: Sequence[str],
        positions: dict[str, int],
        batch: BatchPosition | None,
        merges: int = 0,
    ) -> Table:
        if self.has(batch):
            return self
        if retained_paths and data.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.name} is {self.schema.simpleString()}, not {data.schema.simpleString()}."
            )
        staged = self.stage(data)
        self._abandon_unfinished()
        version = self.version + 1
        paths = (*retained_paths, *staged.paths)
        positions = positions | ({batch.feed: batch.number} if batch else {})
        compaction_levels = {
            write_dir: self._small[write_dir]
            for write_dir in map(_get_write_dir, paths)
            if write_dir in self._small
        }
        staged_dirs = set(map(_get_write_dir, staged.paths))
        high_water_marks = {
            column: (
                max_value,
                sorted(
                    {*unscanned_dirs, *staged_dirs} & set(map(_get_write_dir, paths))
                ),
            )
            for column, (max_value, unscanned_dirs) in self._highest.items()
            if retained_paths
        }
        if batch or merges:
            compaction_levels |= {
                write_dir: merges
                for write_dir in staged_dirs
                if self._folder.size(write_dir) < SMALL_WRITE_BYTES
            }
        manifest = {
            "version": version,
            "change": self.change,
            "comment": self.comment,
            "schema": staged.schema.jsonValue(),
            "partition_by": self.partition_by,
            "positions": positions,
            "paths": paths,
            "small": compaction_levels,
            "highest": high_water_marks,
        }
        try:
            self._folder.create_text(self._version_file(version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.name} has changed since version {self.version}."
            ) from error
        self.version, self.schema, self.paths = version, staged.schema, paths
        self._positions, self._small, self._highest = (
            positions,
            compaction_levels,
            high_water_marks,
        )
        return self._merge_if_due() if batch else self


def _get_write_dir(path: str) -> str:
    return "/".join(path.split("/")[:3])


def search_files_for_keys(
    tables: Sequence[Table], keys_df: DataFrame, within: Column | None = None
) -> dict[str, bool]:
    """Map each file of the unpartitioned ``tables`` to whether it contains any key in ``keys_df``, in one query.

    ``within`` is an optional predicate that all keys satisfy, such as their range, used for data skipping.
    """
    file_matches, table_key_dfs = {}, []
    for table in tables:
        df, data_dir = table.read(), f"{table.name}/data/"
        if within is not None:
            # Files that the scan skips must still appear in the result.
            file_matches |= {
                data_dir + "/".join(url.split("/")[-2:]): False
                for url in df.inputFiles()
            }
            df = df.filter(within)
        file_path = F.concat(
            F.lit(data_dir), F.substring_index("_metadata.file_path", "/", -2)
        )
        table_key_dfs.append(df.select(*keys_df.columns, file_path.alias("file")))
    file_keys_df = reduce(DataFrame.union, table_key_dfs).distinct()
    flagged_df = file_keys_df.join(
        keys_df.withColumn("_doomed", F.lit(True)), keys_df.columns, "left"
    )
    # Safe to collect: there is one row per file, and the driver already holds the file listing.
    return file_matches | dict(
        flagged_df.groupBy("file").agg(F.count("_doomed") > 0).collect()
    )


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition or file column. Safe because the driver already holds such listings."""
    return [row[0] for row in df.select(column).distinct().collect()]
