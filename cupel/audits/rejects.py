"""Analyze rows rejected by the data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from cupel.functions.money import money_sum
from cupel.operators.first_rows import keep_last, top_n_per_key
from cupel.quality.checks import run_silver_checks
from cupel.quality.rules import build_content_rules, filter_by_content_rules
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import FAILED_CHECK, REASON
from cupel.shop import VERSION_COLUMNS
from cupel.sources.landing import ARRIVAL_NO


def find_duplicate_ids(
    rows: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """Compare the first row, which bronze keeps, with the latest row for each duplicated id.

    Output columns: the id, ``row_count``, ``distinct_versions``, ``kept`` and ``newest`` (structs
    of ``fields``), and ``changed_fields``, which is empty if the two structs match.
    """
    versions = (
        rows.filter(col(id_column).isNotNull())
        .groupBy(id_column, *fields, "updated_at")
        .agg(
            count("*").alias("copies"),
            F.min(ARRIVAL_NO).alias("first_arrival"),
            F.max(ARRIVAL_NO).alias("last_arrival"),
        )
    )
    payload = struct(*fields)
    id_summary = versions.groupBy(id_column).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_versions"),
        min_by(payload, "first_arrival").alias("kept"),
        max_by(payload, struct("updated_at", "last_arrival")).alias("newest"),
    )
    changed = (when(~col("kept")[f].eqNullSafe(col("newest")[f]), f) for f in fields)
    return id_summary.filter("row_count > 1").withColumn(
        "changed_fields", concat_ws(",", *changed)
    )


def summarize_rule_violations(
    bronze: DataFrame,
    table_rules: TableRules,
    parents: Mapping[str, DataFrame],
    amount_column: str,
    run_at: datetime,
) -> DataFrame:
    """Return the row count and amount for each combination of violated rules.

    This covers all of a row's violations, whereas a reject reason reports only the first.
    """
    flagged, rules = build_content_rules(bronze, table_rules, parents, run_at)
    violated_rules = concat_ws(",", *(when(rule.broken, rule.name) for rule in rules))
    return flagged.groupBy(violated_rules.alias("broken_rules")).agg(
        count("*").alias("row_count"), money_sum(amount_column).alias("amount")
    )


def compare_rule_outcomes(
    bronze: DataFrame,
    current: TableRules,
    proposed: TableRules,
    parents: Mapping[str, DataFrame],
    amount_column: str,
    run_at: datetime,
) -> DataFrame:
    """Return the row count and amount by first failed check under current and proposed rules.

    A null ``current_check`` or ``proposed_check`` means that the rows pass. This is a dry run that
    writes nothing, so the impact of a stricter rule can be assessed before it is enabled.
    """
    df = bronze
    for column, table_rules in ("current_check", current), ("proposed_check", proposed):
        check_results = run_silver_checks(
            df, column, table_rules, parents, run_at=run_at
        ).verdicts
        df = check_results.drop(REASON).withColumnRenamed(FAILED_CHECK, column)
    return df.groupBy("current_check", "proposed_check").agg(
        count("*").alias("row_count"), money_sum(amount_column).alias("amount")
    )


def find_corrected_rejects(
    rejects: DataFrame,
    versions: DataFrame,
    table_rules: TableRules,
    parents: Mapping[str, DataFrame],
    run_at: datetime,
) -> DataFrame:
    """Return the silver rejects whose latest landed version passes all content rules.

    Bronze keeps the first version of each record, so a later correction is quarantined as a
    duplicate and the record never reaches the marts, even though it was fixed at the source.
    """
    record_id = col(table_rules.id_column).alias("record_id")
    latest_versions = keep_last(versions, [table_rules.id_column], VERSION_COLUMNS)
    corrections = filter_by_content_rules(
        latest_versions, table_rules, parents, run_at
    ).select(record_id, col(ARRIVAL_NO).alias("corrected_arrival_no"))
    return rejects.select(record_id, REASON, ARRIVAL_NO).join(corrections, "record_id")


def sample_for_review(quarantine: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a stratified sample of up to ``size`` full rows per table and reject reason.

    Adds ``sample_no`` and ``group_rows`` (the group's total row count). Selecting the rows with
    the lowest seeded hashes makes the sample uniform and independent of partitioning and row order.
    """
    group_keys = ["source_table", REASON]
    sample_hash = xxhash64(lit(seed), *group_keys, ARRIVAL_NO)
    sampled = top_n_per_key(
        quarantine, group_keys, [sample_hash, ARRIVAL_NO], size, "sample_no"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(ARRIVAL_NO)
    )
    group_sizes = quarantine.groupBy(*group_keys).agg(count("*").alias("group_rows"))
    return sampled.withColumn("sample_no", row_number).join(group_sizes, group_keys)
