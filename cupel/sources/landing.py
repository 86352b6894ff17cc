"""The landing zone: one directory of raw Parquet files per table.

Loads add one batch directory per run. Other tools may write files at any depth, and schemas may
drift over time as columns are added, reordered or widened.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from cupel.operators.unions import (
    conform_to_schema,
    create_empty_df,
    union_all,
    union_with_type_widening,
)
from cupel.session import run_concurrently
from cupel.sources import files
from cupel.sources.listing import FileListing, is_hidden, top_folder
from cupel.sources.tables import ADD, Batch, Table

ARRIVAL_NO, LANDED_AT = "arrival_no", "landed_at"
LOAD_NO, FILE, ROW = "_load_no", "_file", "_row"

COMPACTED_PREFIX = "compacted-"
RETIRED_LIST = "_retired"

_MANIFEST_SCHEMA = "source_table string, folder string, path string, size bigint"


@dataclass(frozen=True)
class LandedRows:
    """Landed rows and the names of the columns that define their arrival order.

    Rows are ordered by load, with externally written files first. Within a load they are ordered
    by ``arrival_no`` if the table has it, and otherwise by file name and row index.
    """

    rows: DataFrame
    arrival: tuple[str, ...]

    @property
    def added_columns(self) -> list[str]:
        """The row position metadata columns, which are not part of the source table."""
        return [LOAD_NO, FILE, ROW]


@dataclass(frozen=True)
class LandingSnapshot:
    """A point-in-time view of a table's landing files, with paths relative to its directory."""

    listing: FileListing | None
    sizes: dict[str, int]
    """Sizes of the active data files, keyed by path."""
    retired: set[str]
    """Paths of the files superseded by compaction."""


class LandingZone:
    """The landing files under ``root``. ``folder_name`` is the table directory name template."""

    def __init__(self, spark: SparkSession, root: str, folder_name: str = "{table}"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.folder_name = folder_name

    def folder(self, table: str) -> str:
        """Return the table's path, which may be a directory or a single file."""
        return f"{self.root}/{self.folder_name.format(table=table)}"

    def tables(self) -> list[str]:
        """List the names of the tables in the landing zone."""
        prefix, suffix = self.folder_name.split("{table}")
        matches = files.glob_paths(self.spark, self.root, f"{prefix}*{suffix}")
        visible_names = (name for name in matches if not is_hidden(name))
        return [
            name.removeprefix(prefix).removesuffix(suffix) for name in visible_names
        ]

    def loads(self, table: str) -> Table:
        """Return a :class:`Table` over the batches written by the table's loads."""
        return Table(self.spark, self.folder(table))

    def land(self, table: str, name: str, rows: DataFrame) -> None:
        """Write the rows as a new batch, unless a batch with this name already exists."""
        self.loads(table).append(name, rows)
        if not files.exists(
            self.spark, marker_path := f"{self.notices(table)}/load-{name}"
        ):
            files.write_bytes(self.spark, marker_path, b"finished")

    def notices(self, table: str) -> str:
        """Return the directory of the table's load completion markers, which trigger streams."""
        return f"{self.root}/_notices/{table}"

    def scan(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read all landed rows, unioned by column name and conformed to ``schema`` if given.

        Zero-byte files are skipped, and any other unreadable file raises an error. A missing or
        empty directory yields an empty DataFrame.
        """
        landed = self.scan_in_order(table)
        if landed is None:
            return create_empty_df(self.spark, schema or StructType())
        df = landed.rows.drop(*landed.added_columns)
        return df if schema is None else conform_to_schema(df, schema)

    def scan_in_order(
        self,
        table: str,
        paths: Sequence[str] | None = None,
        *,
        with_origin: bool = False,
    ) -> LandedRows | None:
        """Read the table's data files, or only ``paths``, with arrival order columns.

        Returns ``None`` if there are no files. ``with_origin`` ensures a ``_file`` column with
        each row's original file path.
        """
        if paths is None:
            snapshot = self.contents(table)
            listing = snapshot.listing
            paths = list(snapshot.sizes)
        else:
            listing = self._listing(table)
        if not paths:
            return None
        dfs = listing.scans(paths)
        has_arrival_no = all(ARRIVAL_NO in df.columns for df in dfs)
        position_columns = {LOAD_NO: _load_number(listing.path_column(), paths)}
        if with_origin or not has_arrival_no:
            position_columns[FILE] = listing.path_column()
        if not has_arrival_no:
            position_columns[ROW] = col("_metadata.row_index")
        combined_df = union_with_type_widening(
            _with_position(df, position_columns) for df in dfs
        )
        return LandedRows(
            combined_df,
            (LOAD_NO, ARRIVAL_NO) if has_arrival_no else (LOAD_NO, FILE, ROW),
        )

    def contents(self, table: str) -> LandingSnapshot:
        """Snapshot the table's files, excluding empty files and uncommitted loads or compactions.

        Commits are resolved before the files are listed, so a load is never partially visible.
        """
        compactions = self._compactions(table)
        committed_folders = {
            *compactions,
            *(batch.folder for batch in self.loads(table).batches()),
        }
        listing = self._listing(table)
        retired_paths = self._retired_by(table, compactions)

        def is_uncommitted(folder: str) -> bool:
            is_managed = Batch.parse(folder) is not None or folder.startswith(
                COMPACTED_PREFIX
            )
            return is_managed and folder not in committed_folders

        file_sizes = {
            path: size
            for path, size in (listing.sizes if listing else {}).items()
            if size
            and path not in retired_paths
            and not is_uncommitted(top_folder(path))
        }
        return LandingSnapshot(listing, file_sizes, retired_paths)

    def data_files(self, table: str) -> dict[str, int]:
        """Return each active data file's size, keyed by path relative to the table directory."""
        return self.contents(table).sizes

    def retired_files(self, table: str) -> set[str]:
        """Return the files superseded by compaction. Scans skip them, so they can be deleted."""
        return self._retired_by(table, self._compactions(table))

    def manifest(self, table: str | None = None) -> DataFrame:
        """Return one row per file for one table or all tables, including zero-byte files.

        Columns: ``source_table``, ``folder`` and ``path`` relative to the table, and ``size``.
        """
        return self._describe(table, count_rows=False)

    def summary(self, table: str | None = None) -> DataFrame:
        """Count zero-byte files, active rows, non-empty files and bytes per table and folder."""
        manifest_df = self._describe(table, count_rows=True)
        return manifest_df.groupBy("source_table", "folder").agg(
            count_if(col("size") == 0).alias("empty_files"),
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            count_if(col("size") > 0).alias("data_files"),
            F.sum("size").alias("total_bytes"),
        )

    def _describe(self, table: str | None, count_rows: bool) -> DataFrame:
        schema = StructType.fromDDL(
            _MANIFEST_SCHEMA + (", rows bigint" if count_rows else "")
        )

        def build_manifest(name: str) -> DataFrame:
            snapshot = self.contents(name)
            if (listing := snapshot.listing) is None:
                return create_empty_df(self.spark, schema)
            files_df = listing.as_table()
            if count_rows and (paths := list(snapshot.sizes)):
                files_df = files_df.join(listing.row_counts(paths), "path", "left")
            files_df = files_df.withColumn(
                "folder", regexp_extract("path", "(?s)^(.*)/", 1)
            )
            return conform_to_schema(
                files_df.withColumn("source_table", lit(name)), schema
            )

        tables = [table] if table else self.tables()
        manifest_dfs = run_concurrently(
            self.spark, (partial(build_manifest, name) for name in tables)
        )
        return union_all(manifest_dfs or [create_empty_df(self.spark, schema)])

    def _listing(self, table: str) -> FileListing | None:
        folder = self.folder(table)
        return (
            FileListing(self.spark, folder)
            if files.exists(self.spark, folder)
            else None
        )

    def _compactions(self, table: str) -> list[str]:
        pattern = f"{COMPACTED_PREFIX}*/{RETIRED_LIST}/paths/_SUCCESS"
        return [
            top_folder(path)
            for path in files.glob_paths(self.spark, self.folder(table), pattern)
        ]

    def _retired_by(self, table: str, compactions: Sequence[str]) -> set[str]:
        list_paths = [
            f"{self.folder(table)}/{name}/{RETIRED_LIST}/paths" for name in compactions
        ]
        if not list_paths:
            return set()
        retired_df = self.spark.read.schema("path string").parquet(
            *map(files.literal_path, list_paths)
        )
        return {row.path for row in retired_df.collect()}


def _load_number(path: Column, paths: Sequence[str]) -> Column:
    batches = (Batch.parse(folder) for folder in set(map(top_folder, paths)))
    load_numbers = {batch.number if batch else 0 for batch in batches}
    if len(load_numbers) == 1:
        return lit(load_numbers.pop())
    load_number = when(path.contains(f"-{ADD}-"), substring_index(path, f"-{ADD}-", 1))
    return coalesce(load_number.try_cast("int"), lit(0))


def _with_position(df: DataFrame, position_columns: dict[str, Column]) -> DataFrame:
    """Add the row position columns, preserving the original values stored in compacted files."""
    preserved_columns = {
        name: coalesce(name, position_columns[name])
        for name in position_columns
        if name in df.columns
    }
    return df.withColumns(position_columns | preserved_columns)
