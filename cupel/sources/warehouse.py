"""Storage for a single deployment: the landing zone, watermarks and downstream layers."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType, StringType, StructType

from cupel.operators.unions import create_empty_df, union_all
from cupel.sources import files
from cupel.sources.keyed import KeyedTable
from cupel.sources.landing import LandingZone
from cupel.sources.monthly import MonthlyTable
from cupel.sources.scratch import scratch_folder
from cupel.sources.tables import Table
from cupel.sources.watermarks import WatermarkStore

QUARANTINE = "quarantine"

_ROW_COUNTS_SCHEMA = (
    StructType()
    .add("layer", StringType())
    .add("table_name", StringType())
    .add("row_count", LongType())
)


class ChangedSettingsError(ValueError):
    """Raised when a run is resumed with different settings than it started with."""


class StoredTable(Protocol):
    """The table interface required by layer jobs. Each write is identified by its run name."""

    def exists(self) -> bool: ...

    def read(self, schema: StructType | None = None) -> DataFrame: ...

    def read_batch(self, name: str) -> DataFrame: ...

    def replace(self, name: str, rows: DataFrame) -> None: ...

    def append(self, name: str, rows: DataFrame) -> None: ...


class TableGroup(ABC):
    """Storage-agnostic base class for a layer's tables and their quarantine table."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @property
    def quarantine(self) -> StoredTable:
        """The shared table that holds rejected rows from all tables in the layer."""
        return self.table(QUARANTINE)

    @abstractmethod
    def table(self, name: str) -> StoredTable:
        """Return a table that supports overwrites and appends."""

    def claim_run(self, name: str, settings: Mapping[str, object]) -> None:
        """Register a run's per-table settings. May be a no-op if each run overwrites the tables."""

    def read(self, name: str) -> DataFrame:
        """Read the named table, which must exist."""
        return self.table(name).read()

    def read_existing(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that do not exist."""
        tables = {name: self.table(name) for name in names}
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def row_counts(
        self, names: Iterable[str], *, list_absent: bool = False
    ) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` for each table.

        The quarantine table is included if it is non-empty. Missing tables are omitted, or listed
        with a null count if ``list_absent`` is set.
        """
        names = list(names)
        existing = self.read_existing([*names, QUARANTINE])
        counts = {
            name: df.agg(count("*").alias("row_count")) for name, df in existing.items()
        }
        if QUARANTINE in counts:
            counts[QUARANTINE] = counts[QUARANTINE].filter("row_count > 0")
        if list_absent:
            placeholder_df = self.spark.range(1, numPartitions=1).select()
            counts = dict.fromkeys(names, placeholder_df) | counts
        labelled_dfs = (
            count_df.withColumns({"layer": lit(self.name), "table_name": lit(name)})
            for name, count_df in counts.items()
        )
        return union_all(
            [create_empty_df(self.spark, _ROW_COUNTS_SCHEMA), *labelled_dfs]
        )


class Layer(TableGroup):
    """A directory of tables, registered in the catalog as views under ``namespace``."""

    def __init__(
        self, spark: SparkSession, name: str, path: str, namespace: str | None
    ):
        super().__init__(spark, name)
        self.path = path
        self.namespace = namespace

    def table(self, name: str) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, f"{self.path}/{name}", self._view(name))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts and deletes by key."""
        return KeyedTable(self.spark, f"{self.path}/{name}", keys, self._view(name))

    def monthly_table(self, name: str, month_column: str) -> MonthlyTable:
        """Return a table partitioned by month."""
        return MonthlyTable(
            self.spark, f"{self.path}/{name}", month_column, self._view(name)
        )

    def claim_run(self, name: str, settings: Mapping[str, object]) -> None:
        """Record a hash of the run's settings, and raise if the run started with different ones.

        A resumed run skips its committed writes, so new settings would not apply to them.
        """
        folder = f"{self.path}/_settings/{name}"
        digest = hashlib.sha256(repr(sorted(settings.items())).encode()).hexdigest()[
            :16
        ]
        if set(files.glob_paths(self.spark, folder, "*")) - {digest}:
            raise ChangedSettingsError(
                f"run {name} began with other settings; use a new run time"
            )
        files.make_folder(self.spark, f"{folder}/{digest}")

    def _view(self, name: str) -> tuple[str, str] | None:
        return None if self.namespace is None else (self.namespace, name)


class Warehouse:
    """Entry point to all data stored under ``root``, which may be any path Spark can write to.

    Layer tables are registered in the catalog as ``<catalog_prefix>bronze.orders`` and so on.
    Pass ``catalog_prefix=None`` to skip registration. The ``runs`` layer holds the job logs.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.catalog_prefix = catalog_prefix
        self.landing = LandingZone(spark, f"{self.root}/landing")
        self.watermarks = WatermarkStore(spark, f"{self.root}/watermarks")
        self.bronze = self.layer("bronze")
        self.silver = self.layer("silver")
        self.gold = self.layer("gold")
        self.runs = self.layer("runs")

    @classmethod
    def temporary(cls, spark: SparkSession, *, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in scratch space, with its own namespaces if ``in_catalog``.

        It is never registered in a persistent catalog, where its views would outlive its files.
        """
        root = scratch_folder(spark)
        register = (
            in_catalog
            and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        return cls(spark, root, f"run_{root[-12:]}_" if register else None)

    def layer(self, name: str) -> Layer:
        """Return the named layer. Names are not limited to bronze, silver and gold."""
        namespace = None if self.catalog_prefix is None else self.catalog_prefix + name
        return Layer(self.spark, name, f"{self.root}/{name}", namespace)

    def checkpoint_folder(self, stream: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream}"

    def leftovers(self) -> list[str]:
        """List replaced batches, failed writes and already compacted files for retention cleanup."""
        table_paths = (
            f"{self.root}/{table}"
            for table in files.glob_paths(self.spark, self.root, "*/*")
        )
        paths = [
            path
            for table in table_paths
            for path in Table(self.spark, table).superseded()
        ]
        for table in self.landing.tables():
            folder = self.landing.folder(table)
            paths += [
                f"{folder}/{path}" for path in sorted(self.landing.retired_files(table))
            ]
        return paths
