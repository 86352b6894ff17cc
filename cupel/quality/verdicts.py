"""Validation results and quarantine metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, posexplode, when
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from cupel.functions.columns import quoted
from cupel.functions.times import time_literal
from cupel.operators.joins import flag_matches
from cupel.operators.unions import create_empty_df, union_with_type_widening
from cupel.quality.rules import Rule

REASON = "quarantine_reason"
FAILED_CHECK = "failed_check"

TAG_SCHEMA = (
    StructType()
    .add("source_table", StringType())
    .add(REASON, StringType())
    .add("quarantined_at", TimestampNTZType())
    .add("pipeline_layer", StringType())
)

# The index of the row's first failed rule, or the number of rules if it passes them all.
_PASSED = "_rules_passed"


def tag_rejects(
    rows: DataFrame,
    source_table: str,
    reason: Column | str,
    layer: Column | str,
    run_at: datetime,
) -> DataFrame:
    """Add the quarantine metadata columns: source table, reason, timestamp and layer."""
    values = lit(source_table), lit(reason), time_literal(run_at), lit(layer)
    return rows.withColumns(dict(zip(TAG_SCHEMA.names, values)))


def union_rejects(spark: SparkSession, rejected_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union tagged rejects with different schemas, placing the quarantine metadata last."""
    union_df = (
        union_with_type_widening(rejected_dfs)
        if rejected_dfs
        else create_empty_df(spark, TAG_SCHEMA)
    )
    columns = [name for name in union_df.columns if name not in TAG_SCHEMA.names]
    return union_df.select(*map(quoted, columns), *TAG_SCHEMA.names)


@dataclass(frozen=True)
class ValidationResult:
    """A validated table in which each row is flagged with the first rule it fails, if any.

    It unpacks as ``good, rejected``; together the two hold every input row exactly once. Both are
    lazily derived from ``marked``, so cache that before using both.
    """

    marked: DataFrame
    rules: tuple[Rule, ...]
    source_table: str
    run_at: datetime

    @classmethod
    def judge(
        cls,
        rows: DataFrame,
        rules: Sequence[Rule],
        columns: Sequence[str],
        source_table: str,
        run_at: datetime,
    ) -> ValidationResult:
        """Evaluate the rules in order, keeping ``columns`` and dropping the helper flag columns."""
        failures = (when(rule.broken, index) for index, rule in enumerate(rules))
        rules_passed = coalesce(*failures, lit(len(rules))).alias(_PASSED)
        return cls(
            rows.select(*map(quoted, columns), rules_passed),
            tuple(rules),
            source_table,
            run_at,
        )

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.good, self.rejected))

    @property
    def good(self) -> DataFrame:
        """The rows that pass all rules, unchanged."""
        return self.marked.filter(f"{_PASSED} = {len(self.rules)}").drop(_PASSED)

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail a rule, with all their columns followed by the quarantine metadata."""
        rows = self.marked.filter(f"{_PASSED} < {len(self.rules)}")
        reason = self._of_broken_rule("reason")
        layer = self._of_broken_rule("layer")
        return tag_rejects(rows, self.source_table, reason, layer, self.run_at).drop(
            _PASSED
        )

    @property
    def verdicts(self) -> DataFrame:
        """All rows, with ``failed_check`` and ``quarantine_reason`` added (null for valid rows)."""
        name = self._of_broken_rule("name")
        reason = self._of_broken_rule("reason")
        return self.marked.withColumns({FAILED_CHECK: name, REASON: reason}).drop(
            _PASSED
        )

    def without(self, *columns: str) -> ValidationResult:
        """Return a copy with the given columns dropped."""
        return replace(self, marked=self.marked.drop(*columns))

    def withholding(self, keys_df: DataFrame) -> ValidationResult:
        """Return a copy excluding valid rows that match ``keys_df``. The keys must be distinct."""
        flagged_df = flag_matches(self.marked, keys_df, "_withheld")
        filtered_df = flagged_df.filter(
            f"NOT _withheld OR {_PASSED} < {len(self.rules)}"
        )
        return replace(self, marked=filtered_df.drop("_withheld"))

    def metrics(self) -> DataFrame:
        """Return input, rejected and output row counts for each rule, even if it rejected none."""
        counts = [
            expr(f"array(count_if({_PASSED} = {index}), count_if({_PASSED} > {index}))")
            for index in range(len(self.rules))
        ]
        totals = self.marked.agg(
            array(*counts).cast("array<array<bigint>>").alias("counts")
        )
        rows_rejected = col("counts")[0]
        rows_out = col("counts")[1]
        return totals.select(posexplode("counts").alias(_PASSED, "counts")).select(
            lit(self.source_table).alias("source_table"),
            self._of_broken_rule("name").alias("check_name"),
            self._of_broken_rule("layer").alias("layer"),
            (rows_rejected + rows_out).alias("rows_in"),
            rows_rejected.alias("rows_rejected"),
            rows_out.alias("rows_out"),
            (rows_rejected == 0).alias("passed"),
        )

    def _of_broken_rule(self, attribute: str) -> Column:
        values = [getattr(rule, attribute) for rule in self.rules]
        return get(lit(values).cast("array<string>"), _PASSED)
