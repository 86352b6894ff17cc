"""SCD Type 2 history tables, which keep every version of a record with its validity period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from cupel.operators.first_rows import keep_last
from cupel.operators.joins import filter_by_keys
from cupel.operators.ordered import OrderedGroups, next_value, previous, running_sum
from cupel.quality.checks import check_null_fields
from cupel.session import run_concurrently
from cupel.sources.keyed import KeyedTable
from cupel.sources.landing import ARRIVAL_NO
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Layer


def build_scd2_versions(
    rows: DataFrame, id_column: str, tracked: Sequence[str]
) -> DataFrame:
    """Return one row per ID and version, with ``valid_from``, ``valid_to`` and ``is_current``.

    In ``updated_at`` order, a row starts a new version if its tracked columns differ from the
    previous row's. Rows with the same ID and timestamp are deduplicated to the last arrival.
    """
    states_df = keep_last(rows, [id_column, "updated_at"], [ARRIVAL_NO]).select(
        id_column, "updated_at", struct(*tracked).alias("state")
    )
    versions = (
        OrderedGroups.of(states_df, [id_column], ["updated_at"], sized_like=rows)
        .measure(earlier=previous("state"))
        .filter(~col("state").eqNullSafe(col("earlier")))
        .measure(version_no=running_sum(lit(1)), valid_to=next_value("updated_at"))
    )
    return versions.rows.select(
        id_column,
        col("version_no").cast("int"),
        "state.*",
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


@dataclass(frozen=True)
class Scd2History:
    """Maintains SCD Type 2 history for the ``tracked`` columns of a source table.

    Every incoming state is stored alongside the versions, because a late-arriving row between two
    identical states can turn the second one into a new version.
    """

    layer: Layer
    table: str
    id_column: str
    tracked: Sequence[str]

    @property
    def versions(self) -> KeyedTable:
        """The history table."""
        return self.layer.keyed_table(self.table, [self.id_column, "version_no"])

    def merge(self, name: str, batch_df: DataFrame, run_at: datetime) -> None:
        """Rebuild versions for the batch's IDs, quarantining rows missing an ID or timestamp."""
        key_columns = [self.id_column, "updated_at"]
        valid_df, rejected_df = check_null_fields(
            batch_df, key_columns, self.table, run_at=run_at
        )
        incoming_df = valid_df.select(*key_columns, ARRIVAL_NO, *self.tracked)
        ids_df = incoming_df.select(self.id_column)
        states_table = self.layer.table(f"{self.table}_states")

        def rebuild_versions() -> None:
            existing_df = filter_by_keys(
                states_table.read(incoming_df.schema, before=name), ids_df
            )
            affected_df = materialize(existing_df.unionByName(incoming_df))
            versions_df = build_scd2_versions(affected_df, self.id_column, self.tracked)
            self.versions.replace_where(name, ids_df, versions_df)

        write_rejects = partial(
            self.layer.quarantine.append, f"{name}.{self.table}", rejected_df
        )
        write_states = partial(states_table.append, name, incoming_df)
        run_concurrently(
            self.layer.spark, [rebuild_versions, write_states, write_rejects]
        )
