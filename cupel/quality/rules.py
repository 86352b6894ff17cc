"""Validation rules, each defined by a row-level failure condition and a quarantine reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cupel.functions.columns import (
    any_of,
    is_missing,
    named,
    nan_as_null,
    require_columns,
)
from cupel.functions.text import is_email
from cupel.functions.times import is_after
from cupel.operators.first_rows import Columns, keep_first, flag_first
from cupel.operators.joins import get_redelivered_keys
from cupel.operators.key_sets import (
    flag_known_keys,
    filter_known_keys,
    split_duplicate_candidates,
)
from cupel.quality.settings import TableRules

# Quarantine reasons by check name. These strings are persisted and reports match on them, so they
# must not be reworded. A column list names every checked column, not only the one that failed.
REASON_TEMPLATES = {
    "null_id": "NULL value in {}",
    "duplicate": "DUPLICATE on {}",
    "required": "NULL value in required fields {}",
    "email": "Invalid email format",
    "positive": "Non-positive value in {}",
    "future_date": "Future date in {}",
    "parent": "{} not found in {}",
}

BRONZE, SILVER = "BRONZE", "SILVER"
NULL_ID, DUPLICATE = "null_id", "duplicate"
EMAIL_COLUMN = "email"


@dataclass(frozen=True)
class Rule:
    """A named check. ``broken`` is true for the rows it rejects and is never null."""

    name: str
    layer: str
    reason: str
    broken: Column

    @classmethod
    def of(cls, name: str, failure_condition: Column, *reason_args: object) -> Rule:
        """Create a built-in rule, formatting its reason template with ``reason_args``."""
        layer = BRONZE if name in (NULL_ID, DUPLICATE) else SILVER
        return cls(
            name, layer, REASON_TEMPLATES[name].format(*reason_args), failure_condition
        )


def build_key_rules(
    rows: DataFrame, settings: TableRules, arrival: Sequence[str], prefer: Columns = ()
) -> tuple[DataFrame, list[Rule]]:
    """Return the rows flagged for deduplication, along with the null-id and duplicate rules.

    A row with a missing id is never flagged as the first for its key. For a large table, only
    duplicate candidates are shuffled.
    """
    has_id = None
    if settings.id_column:
        require_columns(rows, [settings.id_column])
        has_id = ~is_missing(rows, settings.id_column)
    if settings.keys:
        keys = dedup_key_columns(rows, settings)
        unique_df, candidates_df = split_duplicate_candidates(rows, keys) or (
            None,
            rows,
        )
        sizing_df = rows if has_id is None else rows.filter(has_id)
        rows = flag_first(
            candidates_df,
            keys,
            arrival,
            "_is_first",
            prefer=prefer,
            among=has_id,
            sized_like=sizing_df,
        )
        if unique_df is not None:
            is_first = lit(True) if has_id is None else has_id
            rows = unique_df.withColumn("_is_first", is_first).unionByName(rows)
    return rows, build_key_rules_from_flag(rows, settings, col("_is_first"))


def build_key_rules_from_flag(
    rows: DataFrame, settings: TableRules, is_first: Column
) -> list[Rule]:
    """Build the null-id and duplicate rules from a precomputed first-row-per-key flag."""
    rules = []
    if id_column := settings.id_column:
        rules.append(Rule.of(NULL_ID, is_missing(rows, id_column), id_column))
    if settings.keys:
        rules.append(Rule.of(DUPLICATE, ~is_first, list(settings.keys)))
    return rules


def build_content_rules(
    rows: DataFrame,
    settings: TableRules,
    parents: Mapping[str, DataFrame],
    run_at: datetime,
) -> tuple[DataFrame, list[Rule]]:
    """Return the rows, flagged for any foreign key rule, and the enabled content rules in order."""
    rules = _build_value_rules(rows, settings, run_at)
    if (parent_keys := _parent_keys(rows, settings, parents)) is not None:
        rows = flag_known_keys(rows, parent_keys, "_has_parent")
        reason_args = settings.fk_column, settings.ref_column or settings.fk_column
        rules.append(Rule.of("parent", ~col("_has_parent"), *reason_args))
    return rows, rules


def filter_by_key_rules(
    rows: DataFrame, settings: TableRules, arrival: Sequence[str]
) -> DataFrame:
    """Return the rows that pass :func:`build_key_rules`, without the cost of tracking rejects."""
    if settings.id_column:
        require_columns(rows, [settings.id_column])
        rows = rows.filter(~is_missing(rows, settings.id_column))
    if not settings.keys:
        return rows
    keys = dedup_key_columns(rows, settings)
    unique_df, candidates_df = split_duplicate_candidates(rows, keys) or (None, rows)
    deduped_df = keep_first(candidates_df, keys, arrival)
    return deduped_df if unique_df is None else unique_df.unionByName(deduped_df)


def filter_by_content_rules(
    rows: DataFrame,
    settings: TableRules,
    parents: Mapping[str, DataFrame],
    run_at: datetime,
) -> DataFrame:
    """Return the rows that pass :func:`build_content_rules`."""
    rows = rows.filter(
        ~any_of(rule.broken for rule in _build_value_rules(rows, settings, run_at))
    )
    parent_keys = _parent_keys(rows, settings, parents)
    return rows if parent_keys is None else filter_known_keys(rows, parent_keys)


def get_referenced_parents(
    rows: DataFrame, settings: TableRules, read_table: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Return the configured parent table, filtered to the keys referenced by the incoming batch.

    Validating against this subset gives the same results and avoids shuffling the full parent.
    """
    if not (settings.fk_column and settings.ref_table):
        return {}
    parent_df = read_table(settings.ref_table)
    ref_column = settings.ref_column or settings.fk_column
    require_columns(rows, [settings.fk_column])
    require_columns(parent_df, [ref_column])
    referenced_keys = rows.select(named(settings.fk_column).alias(ref_column))
    return {settings.ref_table: get_redelivered_keys(parent_df, referenced_keys)}


def dedup_key_columns(rows: DataFrame, settings: TableRules) -> list[Column]:
    """Return the deduplication key columns, with NaN normalized to null so the two match."""
    require_columns(rows, settings.keys)
    return [nan_as_null(rows, name) for name in settings.keys]


def _build_value_rules(
    rows: DataFrame, settings: TableRules, run_at: datetime
) -> list[Rule]:
    """Build the rules that check each row independently. Only required fields have to exist."""
    rules, existing_columns = [], set(rows.columns)
    if fields := list(settings.required_fields):
        require_columns(rows, fields)
        rules.append(
            Rule.of("required", any_of(is_missing(rows, f) for f in fields), fields)
        )
    if settings.check_email and EMAIL_COLUMN in existing_columns:
        rules.append(Rule.of("email", ~is_email(named(EMAIL_COLUMN))))
    if fields := [
        name for name in settings.positive_fields if name in existing_columns
    ]:
        rules.append(Rule.of("positive", any_of(named(f) <= 0 for f in fields), fields))
    if fields := [name for name in settings.date_fields if name in existing_columns]:
        has_future_date = any_of(is_after(rows, name, run_at) for name in fields)
        rules.append(Rule.of("future_date", has_future_date, fields))
    return rules


def _parent_keys(
    rows: DataFrame, settings: TableRules, parents: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Return the parent keys aliased to ``fk_column``, or ``None`` if the rule is disabled."""
    if not settings.fk_column or settings.ref_table not in parents:
        return None
    parent_df = parents[settings.ref_table]
    ref_column = settings.ref_column or settings.fk_column
    require_columns(rows, [settings.fk_column])
    require_columns(parent_df, [ref_column])
    non_null_df = parent_df.filter(~is_missing(parent_df, ref_column))
    return non_null_df.select(named(ref_column).alias(settings.fk_column))
