"""Insert-only merges into bronze, which permanently keeps the first version of each row."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, length, lit, when, xxhash64
from pyspark.sql.types import AtomicType, StructField

from cupel.functions.columns import is_missing, named
from cupel.functions.times import as_utc
from cupel.operators.first_rows import keep_first, flag_first
from cupel.operators.joins import lookup_join, get_redelivered_keys
from cupel.operators.unions import union_all
from cupel.quality.rules import dedup_key_columns, build_key_rules_from_flag
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import ValidationResult
from cupel.session import cached, run_concurrently
from cupel.sources.landing import ARRIVAL_NO, LandedRows
from cupel.sources.tables import Table
from cupel.sources.warehouse import Layer

OUTCOMES = ("null_ids", "already_stored", "repeated", "inserted")

_IS_NEW = "_is_new"
_IS_FIRST = "_is_first"
_TIE_BREAK = "_tie_break"


def insert_new(
    target: Table, rules: TableRules, name: str, delivery: LandedRows
) -> DataFrame:
    """Append the first row for each key not already in the table, and return the inserted rows.

    Only the target's key columns are read. Only existing keys that also appear in the batch
    are shuffled, and they take precedence over incoming rows during deduplication.
    """
    df = delivery.rows
    if rules.id_column:
        df = df.filter(~is_missing(df, rules.id_column))
    existing_keys = _get_existing_keys(target, rules, name, df).withColumn(
        _IS_NEW, lit(False)
    )
    combined_df = union_all([df.withColumn(_IS_NEW, lit(True)), existing_keys])
    deduped_df = keep_first(
        combined_df, dedup_key_columns(df, rules), [_IS_NEW, *delivery.arrival]
    )
    target.append(
        name, deduped_df.filter(_IS_NEW).drop(_IS_NEW, *delivery.added_columns)
    )
    return target.read_batch(name)


def merge_into_bronze(
    bronze: Layer,
    table: str,
    rules: TableRules,
    name: str,
    delivery: DataFrame | LandedRows,
    run_at: datetime,
) -> DataFrame:
    """Insert rows with new keys into bronze, quarantine the rest, and return the inserted rows.

    For a plain DataFrame, ``arrival_no`` defines the arrival order. Every row is either inserted
    or quarantined, even duplicates with the same arrival number. Matching existing keys are
    unioned with the batch and ranked ahead of it, so the batch is shuffled only once.
    """
    batch = (
        delivery
        if isinstance(delivery, LandedRows)
        else LandedRows(delivery, (ARRIVAL_NO,))
    )
    target, df = bronze.table(table), batch.rows
    # Break ties in arrival order with a content hash so that retries are deterministic.
    rank_columns = {
        _IS_NEW: lit(True),
        _TIE_BREAK: xxhash64(*map(_to_hashable, df.schema)),
    }
    existing_keys = _get_existing_keys(target, rules, name, df).withColumn(
        _IS_NEW, lit(False)
    )
    has_id = ~is_missing(df, rules.id_column) if rules.id_column else lit(True)
    ranked_df = flag_first(
        union_all([df.withColumns(rank_columns), existing_keys]),
        dedup_key_columns(df, rules),
        [_IS_NEW, *batch.arrival, _TIE_BREAK],
        _IS_FIRST,
        among=has_id | ~col(_IS_NEW),
        sized_like=df.filter(has_id),
    )
    checks = build_key_rules_from_flag(df, rules, col(_IS_FIRST))
    columns = df.drop(*batch.added_columns).columns
    result = ValidationResult.judge(
        ranked_df.filter(_IS_NEW), checks, columns, table, as_utc(run_at)
    )
    with cached(result.marked):
        writes = [
            partial(target.append, name, result.good),
            partial(bronze.quarantine.append, f"{name}.{table}", result.rejected),
        ]
        run_concurrently(bronze.spark, writes)
    return target.read_batch(name)


def get_merge_outcomes(bronze: Layer, table: str, id_column: str) -> DataFrame:
    """Return every row ever merged into an ID-keyed table, with its ``delivery`` and ``outcome``.

    A duplicate is ``repeated`` if the same batch inserted its ID, otherwise ``already_stored``.
    """
    inserted_df = bronze.table(table).read_by_run("delivery")
    rejected_df = bronze.quarantine.read_by_run("_run").filter(
        col("source_table") == table
    )
    batch_name = left("_run", length("_run") - len(f".{table}"))
    insert_batches_df = inserted_df.select(
        id_column, col("delivery").alias("_inserted_in")
    )
    null_ids, already_stored, repeated, inserted = OUTCOMES
    outcome = (
        when(is_missing(rejected_df, id_column), null_ids)
        .when(col("_inserted_in") == batch_name, repeated)
        .otherwise(already_stored)
    )
    joined_df = lookup_join(rejected_df, insert_batches_df, id_column).withColumn(
        "delivery", batch_name
    )
    rejected_outcomes_df = joined_df.select(
        *inserted_df.columns, outcome.alias("outcome")
    )
    return inserted_df.withColumn("outcome", lit(inserted)).unionByName(
        rejected_outcomes_df
    )


def _get_existing_keys(
    target: Table, rules: TableRules, name: str, delivery: DataFrame
) -> DataFrame:
    """Return the incoming keys that already existed in the target before batch ``name``."""
    if not rules.keys:
        raise ValueError("merging needs an id column or key columns")

    def select_keys(df: DataFrame) -> DataFrame:
        return df.select(dedup_key_columns(df, rules)).toDF(*rules.keys)

    if not target.exists(before=name):
        return select_keys(delivery).limit(0)
    return get_redelivered_keys(
        select_keys(target.read(before=name)), select_keys(delivery)
    )


def _to_hashable(field: StructField) -> Column:
    """Cast complex types to string, since Spark cannot hash maps."""
    value = named(field.name)
    return value if isinstance(field.dataType, AtomicType) else value.cast("string")
