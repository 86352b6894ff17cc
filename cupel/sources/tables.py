"""Tables stored as directories of immutable Parquet batches.

Overwriting Parquet in place loses the table if the job fails midway, and appending duplicates
rows when the job is retried. Each write is therefore a plain Spark write to a new subdirectory::

    orders/000001-base-3f9c2a71d0-20240701T000000/
    orders/000002-add-3f9c2a71d0-20250101T000000/

The directory name encodes the batch number, whether it replaces (``base``) or appends to (``add``)
earlier batches, a schema fingerprint and the name of the run that wrote it. A batch is committed
once Spark writes its ``_SUCCESS`` marker, and writes are idempotent per run name. Only appends may
run concurrently. This module never deletes data; see :meth:`Table.superseded`.

A stream would add a directory every minute, so its appends are compacted in tiers: every 16 into
one, every 16 of those into one, and so on. A million appends leave at most 76 active directories.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substr, substring_index
from pyspark.sql.types import AtomicType, StructField, StructType

from cupel.functions.columns import quoted
from cupel.functions.times import as_utc
from cupel.operators.unions import (
    conform_to_schema,
    create_empty_df,
    union_with_type_widening,
)
from cupel.sources import files

BASE, ADD = "base", "add"

_BATCH_FOLDER = re.compile(
    rf"(\d{{6,}})-({BASE}|{ADD})-([0-9a-f]{{10}})-([\w.-]+)", re.ASCII
)

# Matches the name of a micro-batch or a compacted range. Groups: stream, first ID, last ID, suffix.
_STREAM_BATCHES = re.compile(r"(.+)\.batch(\d+)(?:to(\d+))?(\..+)?")
MERGE_EVERY = 16

# Column in compacted batches that records which run originally wrote each row.
_RUN = "_run_name"

# Schemas keyed by fingerprint, to avoid a schema inference job when reading a batch.
_SCHEMA_CACHE: dict[str, StructType] = {}


class TableNotFoundError(LookupError):
    """Raised when a required table has never been written."""


def run_name(run_at: datetime) -> str:
    """Format a run timestamp as the name used for that run's batches."""
    return re.sub("[-:]", "", as_utc(run_at).isoformat())


def stream_batch_name(stream: str, number: int) -> str:
    """Return a micro-batch's name. It and any ``.suffix`` variants are reserved for that stream."""
    return f"{stream}.batch{number}"


@dataclass(frozen=True, order=True)
class Batch:
    """Metadata for a single table write, encoded in its directory name."""

    number: int
    kind: str
    layout: str
    name: str

    @classmethod
    def parse(cls, folder: str) -> Batch | None:
        """Parse a batch directory name, or return ``None`` if it does not match the format."""
        match = _BATCH_FOLDER.fullmatch(folder)
        return cls(int(match[1]), match[2], match[3], match[4]) if match else None

    @property
    def folder(self) -> str:
        """The name of the batch's directory."""
        return f"{self.number:06d}-{self.kind}-{self.layout}-{self.name}"


class Table:
    """A table whose overwrites and appends are idempotent per run name.

    If ``view`` is given as ``(namespace, name)``, that catalog view is updated to point at the
    current batches after every write, so SQL readers never see a partially written table.
    """

    def __init__(
        self, spark: SparkSession, path: str, view: tuple[str, str] | None = None
    ):
        self.spark = spark
        self.path = path
        self.view = view
        self._finished: set[Batch] = set()

    def batches(self, name: str = "*") -> list[Batch]:
        """Return the committed batches, oldest first, optionally filtered by run name."""
        markers = files.glob_paths(self.spark, self.path, f"*-{name}/_SUCCESS")
        committed = set(
            filter(None, (Batch.parse(path.split("/")[0]) for path in markers))
        )
        self._finished |= committed
        return sorted(batch for batch in committed if name in ("*", batch.name))

    def next_number(self) -> int:
        """Return the next batch number. Numbers taken by failed writes are not reused."""
        return max((batch.number for batch in self._attempts()), default=0) + 1

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table exists, or existed prior to the run named ``before``."""
        return bool(self._current(before))

    def has(self, name: str) -> bool:
        """Return whether the named run has committed its write."""
        return bool(self.batches(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        self._write(name, BASE, rows)
        self.publish()

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows``, evolving the schema to include new columns and wider types."""
        self._merge_earlier_batches(name)
        self._write(name, ADD, rows)
        self.publish()

    def fold(self) -> None:
        """Compact the table into a single base batch, so that reads skip earlier batches."""
        self.rewrite(f"folded-{self.next_number()}", lambda rows: rows)

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of ``change``, keeping each row's source run name."""
        self.replace(name, change(self.read_by_run(_RUN)))

    def read(
        self, schema: StructType | None = None, *, before: str | None = None
    ) -> DataFrame:
        """Read the table, or its snapshot from just prior to the run named ``before``.

        With a schema, the result has exactly its columns and a missing table reads as empty.
        Without one, a missing table raises :class:`TableNotFoundError`.
        """
        batches = self._current(before)
        if batches:
            rows = self._scan(batches)
            return rows if schema is None else conform_to_schema(rows, schema)
        if schema is None:
            raise TableNotFoundError(self.path)
        return create_empty_df(self.spark, schema)

    def read_batch(self, name: str) -> DataFrame:
        """Read the rows written by the named run."""
        return self._scan(self.batches(name))

    def read_by_run(self, column: str) -> DataFrame:
        """Read the table, adding ``column`` with the name of the run that wrote each row."""
        return self._scan_with_runs(self._current()).withColumnRenamed(_RUN, column)

    def publish(self) -> None:
        """Point the table's catalog view, if it has one, at the current batches.

        Retries if a concurrent append commits in the meantime, so the view is never left stale.
        """
        published = None
        while self.view and published != (current := self._current()):
            self._switch_view(self._view_text(current))
            published = current

    def superseded(self) -> list[str]:
        """List the directories that reads no longer need: replaced batches and failed writes.

        A retention policy may delete their data files. Keep their ``_SUCCESS`` markers for as
        long as the runs that wrote them might be retried.
        """
        current = self._current()
        latest_number = current[-1].number if current else 0
        return [
            self._folder(batch)
            for batch in self._attempts()
            if batch not in current and batch.number < latest_number
        ]

    def _attempts(self) -> list[Batch]:
        return sorted(
            filter(None, map(Batch.parse, files.glob_paths(self.spark, self.path, "*")))
        )

    def _is_finished(self, batch: Batch) -> bool:
        if batch in self._finished or files.exists(
            self.spark, f"{self._folder(batch)}/_SUCCESS"
        ):
            self._finished.add(batch)
        return batch in self._finished

    def _current(self, before: str | None = None) -> list[Batch]:
        """Return the active batches from one listing, without checking superseded directories."""
        attempts = self._attempts()
        candidates = takewhile(
            lambda b: b.name != before or not self._is_finished(b), attempts
        )
        current: list[Batch] = []
        for batch in reversed(list(candidates)):
            compacted = any(
                _covers_batches(later.name, batch.name) for later in reversed(current)
            )
            if not compacted and self._is_finished(batch):
                current.append(batch)
                if batch.kind == BASE:
                    break
        return current[::-1]

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/{batch.folder}"

    def _write(
        self, name: str, kind: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        fingerprint = hashlib.sha256(rows.schema.simpleString().encode()).hexdigest()[
            :10
        ]
        attempts = self._attempts()
        batch = Batch(
            attempts[-1].number + 1 if attempts else 1, kind, fingerprint, name
        )
        if Batch.parse(batch.folder) is None:
            raise ValueError(
                f"a run name takes A-Z, a-z, digits, '_', '.' and '-': {name!r}"
            )
        if not any(
            attempt.name == name and self._is_finished(attempt) for attempt in attempts
        ):
            writer = rows.write.option(files.SUCCESS_MARKER_SETTING, True).partitionBy(
                list(partition_by)
            )
            writer.options(**files.parquet_compression_options(self.spark)).parquet(
                self._folder(batch)
            )
            self._finished.add(batch)
            _SCHEMA_CACHE[fingerprint] = rows.schema

    def _merge_earlier_batches(self, name: str) -> None:
        """Compact the preceding micro-batches if this batch ID is a multiple of ``MERGE_EVERY``."""
        match, span = _STREAM_BATCHES.fullmatch(name), 1
        batch_id = int(match[2]) if match else 0
        while batch_id and batch_id % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        if span > 1:
            compacted_name = (
                f"{match[1]}.batch{batch_id - span}to{batch_id - 1}{match[4] or ''}"
            )
            if batches := [
                b for b in self._current() if _covers_batches(compacted_name, b.name)
            ]:
                self._write(compacted_name, ADD, self._scan_with_runs(batches))

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        return union_with_type_widening(
            self._scan_alike(group) for group in _group_by_layout(batches)
        ).drop(_RUN)

    def _scan_with_runs(self, batches: Sequence[Batch]) -> DataFrame:
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        run_col = substr(folder, length(substring_index(folder, "-", 3)) + 2)
        scans = map(self._scan_alike, _group_by_layout(batches))
        return union_with_type_widening(
            df if _RUN in df.columns else df.withColumn(_RUN, run_col) for df in scans
        )

    def _scan_alike(self, batches: Sequence[Batch]) -> DataFrame:
        paths = [files.literal_path(self._folder(batch)) for batch in batches]
        fingerprint = batches[0].layout
        if fingerprint not in _SCHEMA_CACHE:
            _SCHEMA_CACHE[fingerprint] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(_SCHEMA_CACHE[fingerprint]).parquet(*paths)

    def _switch_view(self, text: str) -> None:
        namespace = quoted(self.view[0])
        view = ".".join(map(quoted, self.view))
        # ALTER VIEW is atomic, whereas replacing the view would briefly drop it.
        if self.spark.catalog.tableExists(view):
            self.spark.sql(f"ALTER VIEW {view} AS {text}")
            return
        location = files.qualify_path(self.spark, posixpath.dirname(self.path))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION ?", [location]
        )
        try:
            self.spark.sql(f"CREATE VIEW {view} AS {text}")
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            self._switch_view(text)

    def _view_text(self, batches: Sequence[Batch]) -> str:
        """Build the SQL query equivalent to :meth:`_scan`."""
        schema = self._scan(batches).schema
        selects = []
        for group in _group_by_layout(batches):
            columns = ", ".join(
                _widened_column_sql(field, _SCHEMA_CACHE[group[0].layout])
                for field in schema
            )
            selects.append(f"SELECT {columns} FROM {self._files_in_sql(group)}")
        return " UNION ALL ".join(selects)

    def _files_in_sql(self, batches: Sequence[Batch]) -> str:
        folders = ",".join(batch.folder for batch in batches)
        root = files.literal_path(files.qualify_path(self.spark, self.path))
        return "parquet." + quoted(
            f"{root}/{{{folders}}}" if batches[1:] else f"{root}/{folders}"
        )


def _covers_batches(compacted_name: str, name: str) -> bool:
    """Return whether the micro-batch range in ``compacted_name`` contains that of ``name``."""
    outer = _STREAM_BATCHES.fullmatch(compacted_name)
    inner = _STREAM_BATCHES.fullmatch(name)
    if not (outer and outer[3] and inner and outer.group(1, 4) == inner.group(1, 4)):
        return False
    return int(outer[2]) <= int(inner[2]) and int(inner[3] or inner[2]) <= int(outer[3])


def _group_by_layout(batches: Sequence[Batch]) -> list[list[Batch]]:
    groups: dict[str, list[Batch]] = {}
    for batch in batches:
        groups.setdefault(batch.layout, []).append(batch)
    return list(groups.values())


def _widened_column_sql(field: StructField, batch_schema: StructType) -> str:
    """Build a SQL expression that reads a batch's column as the table's widened ``field``."""
    name = quoted(field.name)
    target_type = field.dataType.simpleString()
    if field.name not in batch_schema.names:
        return f"NULL AS {name}"
    if batch_schema[field.name].dataType.simpleString() == target_type:
        return name
    # Cast through VARIANT to match nested fields by name; a plain cast matches them by position.
    value = (
        name if isinstance(field.dataType, AtomicType) else f"to_variant_object({name})"
    )
    return f"CAST({value} AS {target_type}) AS {name}"
