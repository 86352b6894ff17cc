"""The command line: one subcommand per job, for a scheduler or a person to run."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from fractions import Fraction
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.catalogue import get_named_queries
from cupel.functions.times import as_utc
from cupel.incremental.bronze import merge_into_bronze
from cupel.incremental.current import upsert_latest
from cupel.incremental.history import Scd2History
from cupel.learning.figures import get_holdout_metrics
from cupel.learning.rule_suggestions import to_table_rules, propose_rules
from cupel.operators.unions import union_all
from cupel.plans.deletes import sync_deletes
from cupel.plans.erasure import PII_COLUMNS, erase_customers
from cupel.plans.gate import DECISIONS_TABLE, publish_if_sound
from cupel.plans.layers import build_bronze, build_gold, build_silver
from cupel.plans.loads import CHANGE_TIME, Source, load_changes, load_missed, load_whole
from cupel.plans.marts import MARTS, Mart
from cupel.plans.order_lines import rebuild_order_lines, rebuild_order_month
from cupel.plans.refresh import inventory, log_checks, refresh, refresh_catalog
from cupel.quality.settings import TableRules, load_rules
from cupel.quality.verdicts import TAG_SCHEMA
from cupel.session import build_session
from cupel.shop import RULES, SCHEMAS
from cupel.sources.compaction import DEFAULT_FILE_BYTES, compact
from cupel.sources.database import DatabaseSource
from cupel.sources.landing import ARRIVAL_NO, LANDED_AT
from cupel.sources.tables import run_name
from cupel.sources.warehouse import ChangedSettingsError, Warehouse
from cupel.streaming.layers import feed_bronze, feed_silver
from cupel.streaming.marts import LiveDailyRevenue, LiveOrderStatus, LiveProductSales
from cupel.streaming.matching import ItemMatcher
from cupel.streaming.monitoring import DefectMonitor

log = logging.getLogger(__name__)

STREAMS = (
    "bronze",
    "silver",
    "daily-revenue",
    "product-sales",
    "status",
    "matches",
    "defects",
)


class UsageError(ValueError):
    """The options do not fit together."""


@dataclass(frozen=True)
class Commands:
    """The subcommands. Each returns the report to show, if it has one."""

    options: argparse.Namespace

    def refresh(self) -> DataFrame:
        """Load the source and rebuild bronze, silver and gold."""
        settings = self._run_at, self._rules, self._marts
        return refresh(
            self._source, self._warehouse, *settings, stamp=self.options.stamp
        )

    def load(self) -> DataFrame:
        """Copy source rows into the landing zone."""
        landing = self._warehouse.landing
        watermarks = self._warehouse.watermarks
        if self.options.mode == "missed":
            load_missed(self._source, landing, self._run_at, stamp=self.options.stamp)
        else:
            job = load_whole if self.options.mode == "whole" else load_changes
            job(
                self._source,
                landing,
                watermarks,
                self._run_at,
                stamp=self.options.stamp,
            )
        return watermarks.read()

    def bronze(self) -> DataFrame:
        """Rebuild bronze from the landing zone, and log the counts of its checks."""
        warehouse = self._warehouse
        run = build_bronze(
            warehouse.landing, warehouse.bronze, self._rules, self._run_at
        )
        return log_checks(warehouse, [run])

    def silver(self) -> DataFrame:
        """Rebuild silver from bronze, and log the counts of its checks."""
        warehouse = self._warehouse
        run = build_silver(
            warehouse.bronze, warehouse.silver, self._rules, self._run_at
        )
        return log_checks(warehouse, [run])

    def gold(self) -> DataFrame:
        """Rebuild the marts from silver."""
        return build_gold(
            self._warehouse.silver, self._warehouse.gold, self._run_at, self._marts
        )

    def publish(self) -> DataFrame:
        """Rebuild bronze and silver, and the marts only if few enough rows were rejected."""
        warehouse = self._warehouse
        settings = (self._run_at, self._rules, self._marts)
        publish_if_sound(
            warehouse.landing, warehouse, self.options.reject_limit, *settings
        )
        return warehouse.runs.table(DECISIONS_TABLE).read_batch(run_name(self._run_at))

    def sync_deletes(self) -> DataFrame:
        """Take records that the source has deleted out of bronze, silver and gold."""
        return sync_deletes(
            self._source, self._warehouse, self._run_at, self._rules, self._marts
        )

    def erase(self) -> None:
        """Erase customers' personal data, and print the old files that you must then delete."""
        ids = self._spark.read.parquet(self.options.ids)
        for path in erase_customers(
            self._warehouse, ids, self._run_at, self.options.columns
        ):
            print(path)

    def catalog(self) -> DataFrame:
        """Rebuild bronze, silver and gold from the landing zone as ordinary catalog tables."""
        tables = self.options.namespaces, self.options.format
        settings = self._run_at, self._rules, self._marts
        return refresh_catalog(self._warehouse.landing, *tables, *settings)

    def order_lines(self) -> None:
        """Rebuild the wide table of order lines, or one month of it."""
        job = self._warehouse.silver.read, self._warehouse.gold, self._run_at
        if self.options.month:
            rebuild_order_month(*job, self.options.month.date())
        else:
            rebuild_order_lines(*job)

    def merge(self) -> None:
        """Merge one delivery into bronze, a table of current rows or a history."""
        options = self.options
        warehouse = self._warehouse
        rules = self._table_rules
        rows = self._spark.read.parquet(options.delivery)
        delivery = options.name, rows, self._run_at
        if options.into == "bronze":
            merge_into_bronze(warehouse.bronze, options.table, rules, *delivery)
        elif options.into == "current":
            upsert_latest(
                warehouse.layer("current"), options.table, rules.id_column, *delivery
            )
        else:
            tracked = rows.drop(
                rules.id_column, ARRIVAL_NO, LANDED_AT, CHANGE_TIME
            ).columns
            history = Scd2History(
                warehouse.layer("history"), options.table, rules.id_column, tracked
            )
            history.merge(*delivery)

    def stream(self) -> None:
        """Follow the landing zone with a streaming job."""
        warehouse = self._warehouse
        table = self.options.table
        every = self.options.every
        clock = {"run_at": self.options.run_at, "every": every}

        def landed(name: str) -> DataFrame:
            return warehouse.landing.scan(name, SCHEMAS.get(name))

        def settings() -> tuple:
            rules = self._table_rules
            return warehouse, table, landed(table).schema, rules

        starts = {
            "bronze": lambda: feed_bronze(*settings(), **clock),
            "silver": lambda: feed_silver(*settings(), landed, **clock),
            "daily-revenue": lambda: LiveDailyRevenue(warehouse).start(landed, **clock),
            "product-sales": lambda: LiveProductSales(warehouse).start(landed, every),
            "status": lambda: LiveOrderStatus(warehouse).start(every),
            "matches": lambda: ItemMatcher(warehouse).start(every),
            "defects": lambda: DefectMonitor(warehouse).start(every),
        }
        starts[self.options.job]().awaitTermination()

    def compact(self) -> None:
        """Rewrite a table's small landed files into a few large ones per month."""
        options = self.options
        compact(
            self._warehouse.landing,
            options.table,
            options.time_column,
            options.file_bytes,
        )

    def manifest(self) -> DataFrame:
        """List the landed files with their sizes."""
        return self._warehouse.landing.manifest(self.options.table)

    def inventory(self) -> DataFrame:
        """Count the rows and revenue of every table in every layer."""
        return inventory(self._warehouse, self._rules, self._marts)

    def rejects(self) -> DataFrame:
        """Count the quarantined rows by run, table and reason, newest run first."""
        layers = self._warehouse.bronze, self._warehouse.silver
        tags = union_all(layer.quarantine.read(TAG_SCHEMA) for layer in layers)
        return (
            tags.groupBy(tags.columns)
            .count()
            .orderBy(tags.quarantined_at.desc(), *tags.columns)
        )

    def suggest_rules(self) -> None:
        """Print the rule settings that the landed tables support, in the form --rules takes."""
        landing = self._warehouse.landing
        landed = {
            t: landing.scan(t).drop(ARRIVAL_NO, LANDED_AT) for t in landing.tables()
        }
        if not (
            tables := {table: rows for table, rows in landed.items() if rows.columns}
        ):
            raise UsageError(f"nothing has landed in {landing.root}")
        proposals = propose_rules(self._spark, tables, as_utc(self.options.run_at))
        print(
            json.dumps(
                {t: asdict(to_table_rules(proposals, t)) for t in tables}, indent=2
            )
        )

    def leftovers(self) -> None:
        """Print the files and folders that no job reads any more. Nothing is deleted."""
        for path in self._warehouse.leftovers():
            print(path)

    def queries(self) -> None:
        """List the named queries."""
        for name, query in get_named_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")

    def query(self) -> DataFrame:
        """Run a named query."""
        options = self.options
        if (query := get_named_queries().get(options.name)) is None:
            raise UsageError(
                f"there is no query {options.name!r}; 'cupel queries' lists them"
            )
        clock = {"run_at": as_utc(options.run_at)} if options.run_at else {}
        if not clock.keys() <= inspect.signature(query).parameters.keys():
            raise UsageError(f"{options.name} takes no run time")
        result = query(self._spark, options.data, **clock)
        if figures := get_holdout_metrics(result):
            print(json.dumps(figures))
        return result

    @cached_property
    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self.options.root, self.options.catalog_prefix)

    @cached_property
    def _run_at(self) -> datetime:
        run_at = as_utc(self.options.run_at)
        log.info(
            "to resume this run after a stop, pass --run-at %s", run_at.isoformat()
        )
        return run_at

    @cached_property
    def _rules(self) -> dict[str, TableRules]:
        return load_rules(self.options.rules) if self.options.rules else RULES

    @property
    def _table_rules(self) -> TableRules:
        if self.options.table not in self._rules:
            raise UsageError(f"--table must be one of {list(self._rules)}")
        return self._rules[self.options.table]

    @property
    def _marts(self) -> dict[str, Mart]:
        """The marts whose tables the rules cover."""
        return {
            name: m for name, m in MARTS.items() if set(m.inputs) <= self._rules.keys()
        }

    @property
    def _source(self) -> Source:
        place, rules = self.options.source, self._rules
        if not place.startswith("jdbc:"):
            if "{table}" not in place:
                raise UsageError(
                    "--source takes a JDBC URL or a path that contains {table}"
                )
            return {
                t: self._spark.read.parquet(place.replace("{table}", t)) for t in rules
            }
        given = (
            json.loads(self.options.database.read_text())
            if self.options.database
            else {}
        )
        ids = {table: rules[table].id_column for table in rules}
        return DatabaseSource(self._spark, place, **{"split_columns": ids, **given})


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    common, stored, sourced = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )

    common.add_argument(
        "--run-at", type=datetime.fromisoformat, help="the run's time, in UTC"
    )
    common.add_argument("--output", help="write the report to this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=50, help="print up to this many report rows"
    )
    stored.add_argument("--root", required=True, help="the folder of the warehouse")
    stored.add_argument(
        "--rules", type=Path, help="a JSON file of rule settings by table"
    )
    stored.add_argument(
        "--catalog-prefix", default="", help="put before the layers' namespaces"
    )
    sourced.add_argument(
        "--source", required=True, help="a JDBC URL, or a path with {table}"
    )
    sourced.add_argument(
        "--database", type=Path, help="a JSON file of DatabaseSource settings"
    )
    sourced.add_argument(
        "--stamp", action="store_true", help="add arrival_no and landed_at"
    )

    def command(run: Callable, *groups: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        text = run.__doc__
        own = subcommands.add_parser(
            name, parents=[*groups, common], help=text, description=text
        )
        own.set_defaults(run=run)
        return own.add_argument

    command(Commands.refresh, stored, sourced)
    option = command(Commands.load, stored, sourced)
    option("--mode", choices=["changes", "whole", "missed"], default="changes")
    for run in (Commands.bronze, Commands.silver, Commands.gold):
        command(run, stored)
    option = command(Commands.publish, stored)
    option("--reject-limit", type=Fraction, required=True, help="a share, such as 0.05")
    command(Commands.sync_deletes, stored, sourced)
    option = command(Commands.erase, stored)
    option("ids", help="Parquet files with a column customer_id")
    option("--columns", nargs="+", default=PII_COLUMNS)
    option = command(Commands.catalog, stored)
    option("--namespaces", nargs=3, required=True, metavar=("BRONZE", "SILVER", "GOLD"))
    option("--format", default="parquet", help="the tables' format, such as orc")
    option = command(Commands.order_lines, stored)
    option(
        "--month", type=lambda text: datetime.strptime(text, "%Y-%m"), metavar="YYYY-MM"
    )

    option = command(Commands.merge, stored)
    option("delivery", help="the delivery's Parquet files")
    option("--into", choices=["bronze", "current", "history"], required=True)
    option("--table", required=True)
    option(
        "--name",
        required=True,
        help="names the delivery; a repeated name changes nothing",
    )

    option = command(Commands.stream, stored)
    option("job", choices=STREAMS)
    option("--table", help="the table that the bronze or silver job follows")
    option(
        "--every",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )

    option = command(Commands.compact, stored)
    option("--table", required=True)
    option(
        "--time-column",
        default=LANDED_AT,
        help="the column whose month groups the rows",
    )
    option("--file-bytes", type=int, default=DEFAULT_FILE_BYTES)

    command(Commands.manifest, stored)("--table")
    for run in (
        Commands.inventory,
        Commands.rejects,
        Commands.suggest_rules,
        Commands.leftovers,
    ):
        command(run, stored)
    command(Commands.queries)
    option = command(Commands.query)
    option("name")
    option(
        "--data", required=True, help="a warehouse, or a folder of raw_<table>.parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand and show or store its report."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    try:
        report = options.run(Commands(options))
    except (UsageError, ChangedSettingsError) as error:
        parser.error(str(error))
    if report is None:
        return
    if options.output:
        report.write.parquet(options.output)
    else:
        report.show(options.show, truncate=False)
