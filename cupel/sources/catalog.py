"""Layers backed by standard catalog tables that other jobs and engines can read and write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cupel.functions.columns import quoted
from cupel.operators.unions import (
    conform_to_schema,
    create_empty_df,
    union_with_type_widening,
)
from cupel.sources.scratch import materialize
from cupel.sources.tables import TableNotFoundError
from cupel.sources.warehouse import TableGroup

# Partition column for tables written with append().
RUN_NAME = "cupel_run"


class CatalogLayer(TableGroup):
    """A layer of all tables in ``namespace``, including those written by other tools.

    The namespace is created if it does not exist. Tables are written in ``table_format``, such as
    ``orc``, or ``delta`` if installed. Whether an overwrite is atomic depends on the format.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        namespace: str | None = None,
        table_format: str = "parquet",
        location: str | None = None,
    ):
        super().__init__(spark, name)
        self.namespace = ".".join(map(quoted, (namespace or name).split(".")))
        self.table_format = table_format
        location_clause = " LOCATION :location" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{location_clause}",
            {"location": location},
        )

    def table(self, name: str) -> CatalogTable:
        """Return a table handle that supports overwrite and append."""
        return CatalogTable(
            self.spark, f"{self.namespace}.{quoted(name)}", self.table_format
        )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table with the operations that the layer jobs use."""

    spark: SparkSession
    identifier: str
    table_format: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Given ``schema``, conform to it and treat a missing table as empty."""
        if self.exists():
            df = self.spark.table(self.identifier)
            return df if schema is None else conform_to_schema(df, schema)
        if schema is None:
            raise TableNotFoundError(self.identifier)
        return create_empty_df(self.spark, schema)

    def read_batch(self, name: str) -> DataFrame:
        """Read the rows appended by one run, or all rows of an overwrite-only table."""
        df = self.read()
        return df.filter(col(RUN_NAME) == name) if RUN_NAME in df.columns else df

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table's data and schema. A rerun writes the rows again."""
        rows.write.saveAsTable(self.identifier, self.table_format, "overwrite")

    def append(self, name: str, rows: DataFrame) -> None:
        """Write the rows to the run's partition, overwriting it on a rerun.

        New columns are added to the table. A full rewrite is needed only for type widening.
        """
        rows = rows.withColumn(RUN_NAME, lit(name))
        if not self.exists():
            rows.write.saveAsTable(
                self.identifier, self.table_format, partitionBy=RUN_NAME
            )
            return
        existing_df = self.read()
        combined_df = union_with_type_widening(
            [existing_df.filter(col(RUN_NAME) != name), rows]
        )
        if not set(existing_df.dtypes) <= set(combined_df.dtypes):
            writer = materialize(combined_df).write
            writer.saveAsTable(
                self.identifier, self.table_format, "overwrite", RUN_NAME
            )
            return
        if new_fields := combined_df.drop(*existing_df.columns).schema.toNullable():
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({new_fields.toDDL()})"
            )
        self.spark.sql(
            f"INSERT OVERWRITE {self.identifier} PARTITION ({RUN_NAME} = :run) FROM {{rows}}",
            {"run": name},
            rows=conform_to_schema(rows, self.read().drop(RUN_NAME).schema),
        )
