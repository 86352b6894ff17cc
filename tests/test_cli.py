"""End-to-end CLI tests, from source ingestion to reports on the warehouse layers."""

from __future__ import annotations

import json
import shlex

import pytest

from cupel.catalogue import load_expected_sql, get_named_queries
from cupel.cli import main
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI subcommand against the test warehouse."""

    def run_command(command: str) -> None:
        common_args = [
            "--root",
            f"{tmp_path}/warehouse",
            "--catalog-prefix",
            f"{tmp_path.name}_",
        ]
        main([*shlex.split(command), *common_args])

    return run_command


@pytest.fixture
def own_rules(tmp_path) -> str:
    rules = {"t": {"id_column": "id", "positive_fields": ["price"]}}
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    return f"--rules {tmp_path}/rules.json"


def test_reports_run_on_refreshed_warehouse(
    spark, run, warehouse, awkward_shop, tmp_path
):
    run(f"refresh --source {awkward_shop}/raw_{{table}}.parquet --run-at 2025-01-01")
    run("compact --table orders")
    for name in "stock_cover", "lost_updates":
        main(
            ["query", name, "--data", warehouse.root, "--output", f"{tmp_path}/{name}"]
        )
        report = spark.read.parquet(f"{tmp_path}/{name}")
        assert_matches_sql(
            report, load_expected_sql(get_named_queries()[name]), awkward_shop
        )


def test_pipeline_processes_arbitrary_table_with_custom_rules(
    run, own_rules, warehouse, table, tmp_path, capsys
):
    table("id int, price int", (1, 5), (2, 0), (None, 1)).write.parquet(f"{tmp_path}/t")
    run(f"load --mode whole --source {tmp_path}/{{table}} {own_rules}")
    for command in "bronze", "silver", "silver", "inventory", "manifest":
        run(f"{command} {own_rules}")
    assert_same_rows(warehouse.silver.read("t"), [(1, 5)])
    run("rejects")
    assert "Non-positive value in ['price']" in capsys.readouterr().out
    run("leftovers")
    unused_paths = capsys.readouterr().out.split()
    assert [path.split("/")[-2] for path in unused_paths] == ["quarantine", "t"]


def test_suggested_rules_work_without_edits(run, warehouse, table, tmp_path, capsys):
    rows = [(i, 5 if i else -5) for i in range(50)]
    warehouse.landing.land("t", "one", table("id int, price int", *rows))
    run("suggest-rules")
    (tmp_path / "rules.json").write_text(capsys.readouterr().out)
    for layer in "bronze", "silver":
        run(f"{layer} --rules {tmp_path}/rules.json")
    assert_same_rows(warehouse.silver.read("t"), rows[1:])


def test_stream_processes_timestamped_loads(run, own_rules, warehouse, table, tmp_path):
    for i, rows in enumerate([[(1, 5)], [(1, 6), (2, 7)]]):
        table("id int, price int", *rows).write.parquet(f"{tmp_path}/{i}/t")
        run(f"load --mode whole --stamp --source {tmp_path}/{i}/{{table}} {own_rules}")
        run(f"stream silver --table t {own_rules}")
    assert_same_rows(warehouse.silver.read("t").select("id", "price"), [(1, 5), (2, 7)])


@pytest.mark.parametrize(
    "into, prices", [("bronze", [5]), ("current", [6]), ("history", [5, 6])]
)
def test_merges_batch_into_target_layer(
    spark, run, own_rules, table, tmp_path, into, prices
):
    schema = "arrival_no int, id int, price int, updated_at int"
    table(schema, (1, 1, 5, 1), (2, 1, 6, 2)).write.parquet(f"{tmp_path}/delivery")
    run(f"merge {tmp_path}/delivery --into {into} --table t --name first {own_rules}")
    merged_rows = spark.table(f"{tmp_path.name}_{into}.t").collect()
    assert sorted(row.price for row in merged_rows) == prices


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data", "nowhere"])
    assert "no query 'nonsense'" in capsys.readouterr().err
