"""Propose data quality rules by profiling raw tables.

A rule is proposed if nearly all rows satisfy it, since the few violations are then most likely
defects. Each proposal reports how many rows it would reject, for manual review.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cupel.functions.columns import is_missing, named
from cupel.functions.money import safe_divide
from cupel.functions.text import is_email
from cupel.functions.times import is_after
from cupel.operators.joins import flag_matches
from cupel.quality.rules import EMAIL_COLUMN
from cupel.quality.settings import TableRules
from cupel.session import run_concurrently
from cupel.shop import union_table_reports

# Maximum fraction of rows that a proposed rule of each type may reject. Columns rarely look like
# email addresses or foreign keys by chance, so those rules tolerate more violations.
TOLERANCE = {
    "id": 0.1,
    "required": 0.05,
    "email": 0.3,
    "positive": 0.05,
    "date": 0.05,
    "parent": 0.3,
}
# Maximum average number of rows per ID. IDs can repeat because updated rows are ingested again.
MAX_ROWS_PER_ID = 4


class _CandidateRule(NamedTuple):
    """A candidate quality rule for a single column."""

    rule: str
    column_name: str
    parent_table: str | None = None
    parent_column: str | None = None


def propose_rules(
    spark: SparkSession, tables: Mapping[str, DataFrame], run_at: datetime
) -> DataFrame:
    """Return the rules supported by the data, using two aggregation passes over each table.

    The result has one row per ``source_table``, ``rule`` and ``column_name``, with the parent (if
    any), the table's ``row_count`` and the number of ``rejected_rows`` that violate the rule.
    """
    inferred_ids = run_concurrently(
        spark, (partial(_infer_id_column, df) for df in tables.values())
    )
    id_columns = {
        table: id_column for table, id_column in zip(tables, inferred_ids) if id_column
    }
    return union_table_reports(
        spark,
        lambda table: _evaluate_candidate_rules(table, tables, id_columns, run_at),
        tables,
    )


def to_table_rules(proposals_df: DataFrame, table: str) -> TableRules:
    """Convert a table's proposals to settings, using the foreign key with the fewest orphans."""
    table_proposals = proposals_df.filter(col("source_table") == table).collect()

    def get_columns(rule: str) -> list[str]:
        return [
            proposal.column_name
            for proposal in table_proposals
            if proposal.rule == rule
        ]

    fk_proposals = (
        proposal for proposal in table_proposals if proposal.rule == "parent"
    )
    foreign_key = min(
        fk_proposals, key=lambda proposal: proposal.rejected_rows, default=None
    )
    return TableRules(
        id_column=next(iter(get_columns("id")), None),
        required_fields=get_columns("required"),
        check_email=EMAIL_COLUMN in get_columns("email"),
        positive_fields=get_columns("positive"),
        date_fields=get_columns("date"),
        fk_column=foreign_key and foreign_key.column_name,
        ref_table=foreign_key and foreign_key.parent_table,
        ref_column=foreign_key and foreign_key.parent_column,
    )


def _infer_id_column(rows: DataFrame) -> str | None:
    """Return the highest-cardinality column that could be an ID, preferring integers to strings."""
    fields = [
        f for f in rows.schema if isinstance(f.dataType, (IntegralType, StringType))
    ]
    estimates = (approx_count_distinct(named(field.name)) for field in fields)
    row_count, *distinct_counts = rows.agg(count("*"), *estimates).first()
    candidates = [
        (isinstance(field.dataType, IntegralType), distinct_count, field.name)
        for field, distinct_count in zip(fields, distinct_counts)
        if distinct_count * MAX_ROWS_PER_ID >= row_count
    ]
    return max(candidates)[-1] if candidates else None


def _evaluate_candidate_rules(
    table: str,
    tables: Mapping[str, DataFrame],
    id_columns: Mapping[str, str],
    run_at: datetime,
) -> DataFrame:
    """Count violations of rules implied by column types and names; keep rules within tolerance."""
    df = tables[table]
    violations: dict[_CandidateRule, Column] = {}
    for field in tables[table].schema:
        name, dtype = field.name, field.dataType
        violations[_CandidateRule("required", name)] = is_missing(df, name)
        if name == id_columns.get(table):
            violations[_CandidateRule("id", name)] = is_missing(df, name)
            continue
        # Small integers match any table's IDs, so the column name must also refer to the parent.
        parents = [
            parent
            for parent in id_columns
            if _refers_to(name, parent, id_columns[parent])
        ]
        for parent in parents:
            parent_keys_df = (
                tables[parent]
                .select(named(id_columns[parent]).try_cast(dtype).alias(name))
                .distinct()
            )
            match_col = f"_found_{len(violations)}"
            df = flag_matches(df, parent_keys_df, match_col)
            violations[_CandidateRule("parent", name, parent, id_columns[parent])] = (
                ~col(match_col)
            )
        if isinstance(dtype, StringType):
            violations[_CandidateRule("email", name)] = ~is_email(named(name))
        elif isinstance(dtype, NumericType) and not parents:
            violations[_CandidateRule("positive", name)] = named(name) <= 0
        elif isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            violations[_CandidateRule("date", name)] = is_after(df, name, run_at)
    summaries = (
        struct(
            *(
                lit(value).cast("string").alias(name)
                for name, value in candidate._asdict().items()
            ),
            count("*").alias("row_count"),
            count_if(is_violation).alias("rejected_rows"),
            lit(TOLERANCE[candidate.rule]).alias("tolerance"),
        )
        for candidate, is_violation in violations.items()
    )
    results_df = df.agg(array(*summaries).alias("results")).select(inline("results"))
    return results_df.filter(
        safe_divide("rejected_rows", "row_count") <= col("tolerance")
    ).drop("tolerance")


def _refers_to(column: str, parent: str, parent_id: str) -> bool:
    """Return whether a name such as ``billing_customer_id`` refers to the ID of ``customers``."""
    singular = parent[:-3] + "y" if parent.endswith("ies") else parent.removesuffix("s")
    key_names = {f"{singular}_id", parent_id} - {"id"}
    return f"_{column}".lower().endswith(
        tuple(f"_{name}".lower() for name in key_names)
    )
