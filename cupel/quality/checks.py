"""Data quality checks, run individually or as the bronze and silver suites.

Each takes any DataFrame and returns a :class:`~cupel.quality.verdicts.ValidationResult`::

    valid_df, rejected_df = check_positive_values(items, ["quantity", "price"], "order_items")

``run_at`` is the timestamp recorded on rejected rows and the cutoff for future dates. It defaults
to the current time, and a naive datetime is interpreted as UTC.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from cupel.functions.columns import is_missing, require_columns
from cupel.functions.times import as_utc
from cupel.operators.first_rows import Columns
from cupel.quality.rules import NULL_ID, Rule, build_content_rules, build_key_rules
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import ValidationResult
from cupel.sources.landing import ARRIVAL_NO
from cupel.sources.scratch import materialize


def run_bronze_checks(
    rows: DataFrame,
    id_column: str | None,
    key_columns: Sequence[str],
    source_table: str,
    *,
    arrival: Sequence[str] = (),
    prefer: Columns = (),
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject rows with a missing id, then deduplicate the rest, keeping the first row per key.

    Rows are ordered by the ``arrival`` columns, which must be unique within a key. They default
    to ``arrival_no``, or to the current row order if that column is absent. ``prefer`` is a sort
    order applied before arrival, such as ``[F.desc("updated_at")]`` to keep the latest row.
    """
    columns = rows.columns
    if not arrival:
        rows, arrival = _with_arrival_order(rows)
    flagged_df, rules = build_key_rules(
        rows, TableRules(id_column, key_columns), arrival, prefer
    )
    return ValidationResult.judge(
        flagged_df, rules, columns, source_table, as_utc(run_at)
    )


def check_null_ids(
    rows: DataFrame,
    id_column: str,
    source_table: str,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject rows whose id is null or NaN."""
    require_columns(rows, [id_column])
    rule = Rule.of(NULL_ID, is_missing(rows, id_column), id_column)
    return ValidationResult.judge(
        rows, [rule], rows.columns, source_table, as_utc(run_at)
    )


def check_duplicates(
    rows: DataFrame,
    key_columns: Sequence[str],
    source_table: str,
    *,
    arrival: Sequence[str] = (),
    prefer: Columns = (),
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject all but the first row per key, using the ordering of :func:`run_bronze_checks`."""
    return run_bronze_checks(
        rows,
        None,
        key_columns,
        source_table,
        arrival=arrival,
        prefer=prefer,
        run_at=run_at,
    )


def run_silver_checks(
    rows: DataFrame,
    source_table: str,
    settings: TableRules | Mapping[str, Any],
    parents: Mapping[str, DataFrame] | None = None,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Apply the content rules enabled in ``settings``, reporting each row's first failure.

    The foreign key rule is skipped unless ``parents`` contains the referenced table.
    """
    run_at = as_utc(run_at)
    flagged_df, rules = build_content_rules(
        rows, TableRules.of(settings), parents or {}, run_at
    )
    return ValidationResult.judge(flagged_df, rules, rows.columns, source_table, run_at)


def run_all_checks(
    rows: DataFrame,
    source_table: str,
    settings: TableRules | Mapping[str, Any],
    parents: Mapping[str, DataFrame] | None = None,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Validate every raw row against the bronze and then the silver checks in a single pass."""
    columns = rows.columns
    settings = TableRules.of(settings)
    run_at = as_utc(run_at)
    rows, arrival = _with_arrival_order(rows)
    flagged_df, key_rules = build_key_rules(rows, settings, arrival)
    flagged_df, content_rules = build_content_rules(
        flagged_df, settings, parents or {}, run_at
    )
    return ValidationResult.judge(
        flagged_df, [*key_rules, *content_rules], columns, source_table, run_at
    )


def check_null_fields(
    rows: DataFrame,
    fields: Sequence[str],
    source_table: str,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject rows in which any of the fields is null or NaN. Empty strings pass."""
    return run_silver_checks(
        rows, source_table, TableRules(required_fields=fields), run_at=run_at
    )


def check_email_format(
    rows: DataFrame, source_table: str, *, run_at: datetime | None = None
) -> ValidationResult:
    """Reject rows whose ``email`` is null or malformed. A table without that column passes."""
    return run_silver_checks(
        rows, source_table, TableRules(check_email=True), run_at=run_at
    )


def check_positive_values(
    rows: DataFrame,
    fields: Sequence[str],
    source_table: str,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject rows where any field is zero or negative. Nulls and missing columns are ignored."""
    return run_silver_checks(
        rows, source_table, TableRules(positive_fields=fields), run_at=run_at
    )


def check_no_future_dates(
    rows: DataFrame,
    fields: Sequence[str],
    source_table: str,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject rows where any field is after ``run_at``. Nulls and missing columns are ignored."""
    return run_silver_checks(
        rows, source_table, TableRules(date_fields=fields), run_at=run_at
    )


def check_referential_integrity(
    rows: DataFrame,
    fk_column: str,
    parent_df: DataFrame,
    ref_column: str,
    source_table: str,
    *,
    run_at: datetime | None = None,
) -> ValidationResult:
    """Reject rows whose foreign key is missing or has no match in the parent table."""
    settings = TableRules(
        fk_column=fk_column, ref_table="parent", ref_column=ref_column
    )
    return run_silver_checks(
        rows, source_table, settings, {"parent": parent_df}, run_at=run_at
    )


def _with_arrival_order(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    if ARRIVAL_NO in rows.columns:
        return rows, [ARRIVAL_NO]
    # Materialize the generated ids: they are nondeterministic and could change on recomputation.
    numbered_df = materialize(
        rows.withColumn("_position", monotonically_increasing_id())
    )
    return numbered_df, ["_position"]
