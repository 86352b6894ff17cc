"""Build the bronze, silver and gold layers as path-based or catalog tables.

A run is identified by its timestamp. Rerunning a job with the same timestamp resumes that run
without repeating completed work; a new timestamp starts a new run and rebuilds the tables.
Resuming with different rules is an error, since tables already written would not follow them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cupel.functions.times import as_utc
from cupel.operators.unions import create_local_df, union_all
from cupel.plans.marts import MARTS, Mart
from cupel.quality.checks import run_bronze_checks, run_silver_checks
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import REASON, ValidationResult, union_rejects
from cupel.session import cached, estimated_bytes, run_concurrently
from cupel.sources.files import parquet_compression_options
from cupel.sources.landing import LandingZone
from cupel.sources.scratch import Scratch
from cupel.sources.tables import run_name
from cupel.sources.warehouse import TableGroup

log = logging.getLogger(__name__)

Rules = Mapping[str, TableRules | Mapping[str, Any]]

# Optional tombstone table alongside a bronze table, holding the ids deleted in the source.
DELETED_IDS_TABLE = "{table}_deleted_ids"

# Above this input size, a layer validates, caches and unpersists one table at a time.
MAX_BYTES_TOGETHER = 1 << 30
# Input bytes per reject file, for layers within the limit above.
_BYTES_PER_REJECT_FILE = 16 << 20

_METRICS_SCHEMA = """
    run_at timestamp_ntz, source_table string, check_name string, layer string,
    rows_in bigint, rows_rejected bigint, rows_out bigint, passed boolean"""


@dataclass(frozen=True)
class LayerRun:
    """The result of a bronze or silver run. Reports are computed from the written tables."""

    layer: TableGroup
    name: str
    run_at: datetime
    tables: Sequence[str]
    checked: Sequence[ValidationResult]
    list_absent: bool = False

    def row_counts(self) -> DataFrame:
        """Return the row count of each table, including the quarantine if it is not empty."""
        return self.layer.row_counts(self.tables, list_absent=self.list_absent)

    def metrics(self) -> DataFrame:
        """Return input, rejected and output counts per table and check, without revalidating."""
        counts = self._verdict_counts() if self.checked else {}
        rows = []
        for result in self.checked:
            table = result.source_table
            rows_in = sum(
                count for (source, _), count in counts.items() if source == table
            )
            for rule in result.rules:
                rows_rejected = counts.get((table, rule.reason), 0)
                stats = (
                    rows_in,
                    rows_rejected,
                    rows_in - rows_rejected,
                    rows_rejected == 0,
                )
                rows.append((as_utc(self.run_at), table, rule.name, rule.layer, *stats))
                rows_in -= rows_rejected
        return create_local_df(self.layer.spark, _METRICS_SCHEMA, rows)

    def _verdict_counts(self) -> dict[tuple[str, str | None], int]:
        """Count the written rows by table and reject reason (``None`` for valid rows)."""
        dfs = [
            self.layer.quarantine.read_batch(self.name).select("source_table", REASON)
        ]
        for result in self.checked:
            valid_df = self.layer.table(result.source_table).read_batch(self.name)
            dfs.append(valid_df.select(lit(result.source_table).alias("source_table")))
        counts_df = union_all(dfs).groupBy("source_table", REASON).count()
        return {(table, reason): count for table, reason, count in counts_df.collect()}


def build_bronze(
    landing: LandingZone,
    bronze: TableGroup,
    rules: Rules,
    run_at: datetime,
    *,
    skip_empty: bool = True,
) -> LayerRun:
    """Overwrite each bronze table with deduplicated landing data, keeping the first row per key.

    Duplicates and rows without an id are appended to the quarantine, which retains rejects from
    earlier runs. Records known to be deleted in the source are excluded. A table with no landed
    rows is left unchanged, and is reported without a count if it does not exist. With
    ``skip_empty=False``, landed files with no rows produce an empty table instead.
    """

    def validate_table(table: str) -> tuple[DataFrame, ValidationResult] | None:
        landed = landing.scan_in_order(table)
        if landed is None or (skip_empty and landed.rows.isEmpty()):
            log.info("nothing has landed for %s", table)
            return None
        table_rules = TableRules.of(rules[table])
        tombstones = bronze.table(DELETED_IDS_TABLE.format(table=table))
        result = run_bronze_checks(
            landed.rows,
            table_rules.id_column,
            table_rules.keys,
            table,
            arrival=landed.arrival,
            run_at=run_at,
        ).without(*landed.added_columns)
        return landed.rows, (
            result.withholding(tombstones.read()) if tombstones.exists() else result
        )

    validated = list(
        filter(
            None,
            run_concurrently(bronze.spark, (partial(validate_table, t) for t in rules)),
        )
    )
    run = LayerRun(
        bronze,
        run_name(run_at),
        run_at,
        list(rules),
        [result for _, result in validated],
        True,
    )
    if validated:
        bronze.claim_run(run.name, _normalize_rules(rules))
        input_dfs = (df for df, _ in validated)
        write_validated_tables(
            bronze, run.checked, bronze.quarantine.append, run.name, input_dfs
        )
    return run


def build_silver(
    bronze: TableGroup,
    silver: TableGroup,
    rules: Rules,
    run_at: datetime,
    name: str | None = None,
) -> LayerRun:
    """Overwrite each silver table with the bronze rows that pass its rules.

    The quarantine is also overwritten, so it holds only this run's rejects. Foreign keys are
    checked against bronze, so rejections do not cascade to child rows. Missing bronze tables are
    skipped, along with any rules that reference them. ``name`` distinguishes runs with the same
    timestamp.
    """
    parents = (TableRules.of(settings).ref_table for settings in rules.values())
    bronze_dfs = bronze.read_existing({*rules, *filter(None, parents)})
    checks = (
        partial(
            run_silver_checks,
            bronze_dfs[table],
            table,
            rules[table],
            bronze_dfs,
            run_at=run_at,
        )
        for table in rules
        if table in bronze_dfs
    )
    results = run_concurrently(silver.spark, checks)
    run = LayerRun(silver, name or run_name(run_at), run_at, list(rules), results)
    silver.claim_run(run.name, _normalize_rules(rules))
    write_validated_tables(
        silver, results, silver.quarantine.replace, run.name, bronze_dfs.values()
    )
    return run


def build_gold(
    silver: TableGroup,
    gold: TableGroup,
    run_at: datetime,
    marts: Mapping[str, Mart] = MARTS,
    name: str | None = None,
) -> DataFrame:
    """Overwrite every mart and return the row counts.

    Fails before writing any mart if a required silver table is missing.
    """
    silver_dfs = {
        table: silver.read(table) for mart in marts.values() for table in mart.inputs
    }
    mart_dfs = {mart_name: mart.of(silver_dfs.get) for mart_name, mart in marts.items()}
    replace_tables(gold, mart_dfs, name or run_name(run_at))
    return gold.row_counts(marts)


def replace_tables(
    layer: TableGroup, tables: Mapping[str, DataFrame], name: str
) -> None:
    """Overwrite multiple tables in a layer concurrently."""
    writes = (
        partial(layer.table(table).replace, name, df) for table, df in tables.items()
    )
    run_concurrently(layer.spark, writes)


def write_validated_tables(
    layer: TableGroup,
    results: Sequence[ValidationResult],
    write_quarantine: Callable[[str, DataFrame], None],
    name: str,
    input_dfs: Iterable[DataFrame],
) -> None:
    """Overwrite each table with its valid rows and pass the unioned rejects to ``write_quarantine``.

    Each validation result is cached because it feeds both writes. If ``input_dfs`` are large, only
    one table is cached at a time, and rejects are staged in scratch space until all are done.
    """
    input_bytes = sum(map(estimated_bytes, input_dfs))

    def write_valid_rows(result: ValidationResult) -> None:
        layer.table(result.source_table).replace(name, result.good)

    def write_rejects() -> None:
        rejects_df = union_rejects(layer.spark, [result.rejected for result in results])
        write_quarantine(
            name, rejects_df.coalesce(input_bytes // _BYTES_PER_REJECT_FILE + 1)
        )

    if input_bytes <= MAX_BYTES_TOGETHER:
        with cached(*(result.marked for result in results)):
            writes = [partial(write_valid_rows, result) for result in results]
            run_concurrently(layer.spark, [*writes, write_rejects])
    else:
        with Scratch(parquet_compression_options(layer.spark)) as scratch:
            staged_rejects = []
            for result in results:
                with cached(result.marked):
                    write_valid_rows(result)
                    staged_rejects.append(scratch.store(result.rejected))
            # Spark combines small files into partitions on read, so no shuffle is needed here.
            write_quarantine(name, union_rejects(layer.spark, staged_rejects))
    log.info(
        "%s run %s stored %s",
        layer.name,
        name,
        [result.source_table for result in results],
    )


def _normalize_rules(rules: Rules) -> dict[str, TableRules]:
    return {table: TableRules.of(settings) for table, settings in rules.items()}
