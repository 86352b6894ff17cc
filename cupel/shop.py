"""Schemas, data quality rules and cleaned views for the web shop's five tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cupel.functions.times import time_literal
from cupel.operators.joins import lookup_join
from cupel.operators.unions import conform_to_schema, union_all
from cupel.quality.checks import run_all_checks
from cupel.quality.rules import filter_by_content_rules, filter_by_key_rules
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import ValidationResult
from cupel.session import run_concurrently
from cupel.sources import files
from cupel.sources.landing import ARRIVAL_NO, LANDED_AT, LandingZone
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse
from cupel.sources.watermarks import WATERMARK_SCHEMA

# End of the reporting period, and the default run time for named queries.
PERIOD_END = datetime(2025, 1, 1)
# Baseline run time for named queries that compare two runs.
MID_YEAR = datetime(2024, 7, 1)

# Ordering columns for rows with the same id; greater values mean a newer version.
VERSION_COLUMNS = ("updated_at", ARRIVAL_NO)

# Data quality rules by table.
RULES = {
    "customers": TableRules(
        "customer_id", required_fields=["customer_id", "email"], check_email=True
    ),
    "categories": TableRules(
        "category_id", required_fields=["category_id", "category_name"]
    ),
    "products": TableRules(
        "product_id",
        required_fields=["product_id", "product_name"],
        positive_fields=["price"],
    ),
    "orders": TableRules(
        "order_id",
        required_fields=["order_id", "customer_id"],
        date_fields=["order_date"],
        fk_column="customer_id",
        ref_table="customers",
    ),
    "order_items": TableRules(
        "order_item_id",
        required_fields=["order_item_id", "order_id", "product_id"],
        positive_fields=["quantity", "price"],
        fk_column="order_id",
        ref_table="orders",
    ),
}

TABLES = tuple(RULES)

# Revenue column for each table that has one.
AMOUNT_COLUMNS = {"orders": "total_amount", "order_items": "line_total"}

_ID = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()


def _landing_schema(**columns: DataType) -> StructType:
    columns = {ARRIVAL_NO: LongType(), LANDED_AT: _TIME, **columns, "updated_at": _TIME}
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customers": _landing_schema(
        customer_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        country=_TEXT,
        city=_TEXT,
    ),
    "categories": _landing_schema(category_id=_ID, category_name=_TEXT),
    "products": _landing_schema(
        product_id=_ID,
        product_name=_TEXT,
        category_id=_ID,
        price=_MONEY,
        stock_qty=IntegerType(),
    ),
    "orders": _landing_schema(
        order_id=_ID,
        customer_id=_ID,
        order_date=_TIME,
        total_amount=_MONEY,
        status=_TEXT,
    ),
    "order_items": _landing_schema(
        order_item_id=_ID,
        order_id=_ID,
        product_id=_ID,
        quantity=LongType(),
        price=_MONEY,
        line_total=_MONEY,
    ),
}


def source_columns(table: str) -> list[str]:
    """Return the table's column names, excluding the two ingestion metadata columns."""
    return [
        name for name in SCHEMAS[table].names if name not in (ARRIVAL_NO, LANDED_AT)
    ]


def union_table_reports(
    spark: SparkSession,
    build_report: Callable[[str], DataFrame],
    tables: Iterable[str] = TABLES,
) -> DataFrame:
    """Build a report per table and union the results, with ``source_table`` as the first column."""

    def build_labelled_report(table: str) -> DataFrame:
        return (
            build_report(table)
            .drop("source_table")
            .select(lit(table).alias("source_table"), "*")
        )

    return union_all(
        run_concurrently(
            spark, (partial(build_labelled_report, table) for table in tables)
        )
    )


@dataclass(frozen=True)
class Shop:
    """Read access to the shop's tables in ``data_dir``, as of ``run_at``.

    The directory is either a warehouse root or contains each table's raw data as
    ``raw_<table>.parquet``. :meth:`bronze` and :meth:`silver` read the warehouse's materialized
    tables if they exist. Otherwise they compute the same rows on the fly, so a report reads
    only the columns it needs directly from the landing files.
    """

    spark: SparkSession
    data_dir: str
    run_at: datetime = PERIOD_END
    landed_by: datetime | None = None

    @property
    def landing(self) -> LandingZone:
        """The landing zone that holds the raw files."""
        if self._warehouse:
            return self._warehouse.landing
        return LandingZone(self.spark, self.data_dir, "raw_{table}.parquet")

    def as_landed_by(self, cutoff: datetime) -> Shop:
        """Return a copy limited to rows that landed at or before ``cutoff``."""
        return replace(self, landed_by=cutoff)

    def raw(self, table: str) -> DataFrame:
        """Read the table's raw rows from the landing zone."""
        if self._warehouse:
            df = self.landing.scan(table)
            if df.columns and not {ARRIVAL_NO, LANDED_AT} <= set(df.columns):
                raise ValueError(
                    f"{table} lacks {ARRIVAL_NO} or {LANDED_AT}; stamp its loads"
                )
            df = conform_to_schema(df, SCHEMAS[table])
        else:
            path = files.literal_path(self.landing.folder(table))
            df = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        if self.landed_by is None:
            return df
        return df.filter(col(LANDED_AT) <= time_literal(self.landed_by))

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all five raw tables, keyed by name."""
        return {table: self.raw(table) for table in TABLES}

    def parents(self, table: str) -> dict[str, DataFrame]:
        """Return the foreign key's parent table. Raw rows suffice, as bronze keeps every id."""
        return RULES[table].parent_in(self.raw)

    def bronze(self, table: str) -> DataFrame:
        """Return the rows deduplicated by id, keeping the earliest arrival."""
        if stored_table := self._stored("bronze", table):
            return stored_table.read(SCHEMAS[table])
        return filter_by_key_rules(self.raw(table), RULES[table], [ARRIVAL_NO])

    def silver(self, table: str) -> DataFrame:
        """Return the bronze rows that pass the table's content rules."""
        if stored_table := self._stored("silver", table):
            return stored_table.read(SCHEMAS[table])
        bronze_df = self.bronze(table)
        return filter_by_content_rules(
            bronze_df, RULES[table], self.parents(table), self.run_at
        )

    def checked(self, table: str) -> ValidationResult:
        """Validate every raw row against the bronze and silver rules."""
        parents = self.parents(table)
        return run_all_checks(
            self.raw(table), table, RULES[table], parents, run_at=self.run_at
        )

    def dated_orders(self) -> DataFrame:
        """Return the silver orders with a non-null order date."""
        return self.silver("orders").filter(col("order_date").isNotNull())

    def sound(self, table: str) -> DataFrame:
        """Return silver rows, possibly with orphans, for an inner join to the parent table.

        The join drops orphans anyway, so the foreign key check can be skipped.
        """
        if self._stored("silver", table):
            return self.silver(table)
        return filter_by_content_rules(
            self.bronze(table), RULES[table], {}, self.run_at
        )

    def purchases(self) -> DataFrame:
        """Join silver items to dated silver orders, adding ``customer_id`` and ``order_date``."""
        orders_df = self.dated_orders().select("order_id", "customer_id", "order_date")
        return lookup_join(self.sound("order_items"), orders_df, "order_id", "inner")

    def saved_watermarks(self) -> DataFrame:
        """Read the watermark control table from the warehouse or ``load_watermarks.parquet``."""
        if self._warehouse:
            return self._warehouse.watermarks.read()
        path = files.literal_path(f"{self.data_dir}/load_watermarks.parquet")
        return self.spark.read.schema(WATERMARK_SCHEMA).parquet(path)

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.data_dir, catalog_prefix=None)
        return warehouse if files.exists(self.spark, warehouse.landing.root) else None

    def _stored(self, layer: str, table: str) -> Table | None:
        if self._warehouse is None or self.landed_by is not None:
            return None
        stored_table = self._warehouse.layer(layer).table(table)
        return stored_table if stored_table.exists() else None
