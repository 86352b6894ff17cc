"""Tests for row-level data quality checks and check suites. All email addresses are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

import cupel
from cupel.operators.skew import MAX_GROUP_ROWS_SETTING
from cupel.quality.settings import TableRules, load_rules
from cupel.quality.verdicts import REASON, TAG_SCHEMA, ValidationResult
from tests.comparing import assert_same_rows

NOW = datetime(2025, 1, 1)
TICK = timedelta(microseconds=1)
NAN = float("nan")


def rejection_reasons(result: ValidationResult) -> list[str | None]:
    """Return each row's rejection reason (None if valid), ordered by the first column."""
    return [
        row[REASON] for row in sorted(result.verdicts.collect(), key=lambda row: row[0])
    ]


def rejected_ids(result: ValidationResult) -> list[int]:
    """Return the sorted first-column values of the rejected rows."""
    return sorted(row[0] for row in result.rejected.collect())


def test_valid_rows_are_unchanged_and_rejected_rows_gain_metadata(table):
    df = table("id long, `a.b` array<int>", (1, [1, 2]), (None, [3]))
    valid, rejected = cupel.check_null_ids(df, "id", "orders", run_at=NOW)
    assert valid.schema == df.schema
    assert_same_rows(valid, [(1, [1, 2])])
    assert rejected.columns == df.columns + TAG_SCHEMA.names
    assert_same_rows(
        rejected, [(None, [3], "orders", "NULL value in id", NOW, "BRONZE")]
    )


def test_clean_table_returns_empty_rejects_with_full_schema(table):
    rejected = cupel.check_null_ids(table("id long", 1, 2), "id", "orders").rejected
    assert rejected.isEmpty()
    assert rejected.columns == ["id", *TAG_SCHEMA.names]


def test_quarantine_timestamp_defaults_to_current_time(table):
    rejected = cupel.check_null_fields(
        table("id long", None), ["id"], "orders"
    ).rejected.first()
    age = datetime.now(timezone.utc).replace(tzinfo=None) - rejected.quarantined_at
    assert timedelta(0) <= age < timedelta(minutes=10)
    assert rejected.pipeline_layer == "SILVER"


def test_nan_is_treated_as_null(table):
    df = table("arrival_no int, id double", *enumerate([1.0, NAN, None]))
    assert rejected_ids(cupel.check_null_ids(df, "id", "t")) == [1, 2]
    assert rejected_ids(cupel.check_null_fields(df, ["id"], "t")) == [1, 2]
    assert rejected_ids(cupel.check_duplicates(df, ["id"], "t")) == [2]
    assert rejected_ids(cupel.check_referential_integrity(df, "id", df, "id", "t")) == [
        1,
        2,
    ]
    assert rejected_ids(cupel.check_positive_values(df, ["id"], "t")) == []


def test_composite_key_dedup_is_null_safe_and_keeps_first_arrival(table):
    keys = [(7, None), (None, 7), (7, 1), (7, None), (None, None), (None, None)]
    df = table(
        "arrival_no int, a int, b int", *[(n, *key) for n, key in enumerate(keys)][::-1]
    )
    reason = "DUPLICATE on ['a', 'b']"
    actual = rejection_reasons(cupel.check_duplicates(df, ["a", "b"], "t"))
    assert actual == [None, None, None, reason, None, reason]


def test_dedup_uses_row_order_without_arrival_numbers(table):
    df = table("id int, status string", (1, "first"), (2, "only"), (1, "again"))
    valid, rejected = cupel.check_duplicates(df, ["id"], "t")
    assert_same_rows(valid, [(1, "first"), (2, "only")])
    assert rejected.first().status == "again"


def test_dedup_applies_preferred_ordering_before_arrival_order(table):
    df = table("arrival_no int, id int, version int", (0, 1, 1), (1, 1, 2), (2, 1, 2))
    assert rejected_ids(
        cupel.check_duplicates(df, ["id"], "t", prefer=[desc("version")])
    ) == [0, 2]


def test_null_ids_are_rejected_before_dedup(table):
    df = table(
        "arrival_no int, id int, key int", (0, None, 5), (1, 1, 5), (2, 2, 5), (3, 1, 6)
    )
    actual = rejection_reasons(cupel.run_bronze_checks(df, "id", ["key"], "t"))
    assert actual == ["NULL value in id", None, "DUPLICATE on ['key']", None]


@pytest.mark.parametrize("group_rows", [1, 1000])
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(st.lists(st.tuples(*[st.none() | st.integers(0, 2)] * 3), max_size=40))
def test_bronze_checks_match_reference_implementation(
    table, configure, group_rows, values
):
    configure({MAX_GROUP_ROWS_SETTING: group_rows})
    rows = [(arrival_no, *row) for arrival_no, row in enumerate(values)]
    df = table("arrival_no int, id int, a int, b int", *rows).repartition(3)
    first_by_key = {row[2:]: row for row in reversed(rows) if row[1] is not None}
    valid, rejected = cupel.run_bronze_checks(df, "id", ["a", "b"], "t")
    assert_same_rows(valid, first_by_key.values())
    assert_same_rows(
        rejected.select(df.columns), set(rows) - set(first_by_key.values())
    )


def test_null_check_reports_all_required_fields_and_allows_empty_strings(table):
    df = table(
        "n int, a string, b string", (0, "", " "), (1, None, "x"), (2, None, None)
    )
    reason = "NULL value in required fields ['a', 'b']"
    assert rejection_reasons(cupel.check_null_fields(df, ["a", "b"], "t")) == [
        None,
        reason,
        reason,
    ]


def test_email_format(table):
    valid = [
        "a@b.test",
        "A.B-c_d@x-y.z.TEST",
        "josé@b.test",
        "a²@b.test",
        "..@..c",
        "a@b.c\n",
    ]
    invalid = [
        None,
        "",
        "plain",
        "a@b",
        "a+x@b.test",
        " a@b.test",
        "a@b.test\r",
        "a@b.test\r\n",
    ]
    invalid += ["a@b.test\n\n", "josé@b.test", "a@b@c.test", "a@b.c-d", "a@b.test "]
    df = table("n int, email string", *enumerate(valid + invalid))
    expected = [None] * len(valid) + ["Invalid email format"] * len(invalid)
    assert rejection_reasons(cupel.check_email_format(df, "t")) == expected


def test_long_email_is_validated_without_truncation(table):
    address = "a." * 100_000 + "@" + "b." * 100_000 + "test"
    df = table("n int, email string", (0, address), (1, address + "!"))
    assert rejected_ids(cupel.check_email_format(df, "t")) == [1]


def test_positive_check_allows_nulls_and_ignores_missing_columns(table):
    values = [(1, 0.01), (0, 1.0), (None, -5.0), (None, None)]
    df = table(
        "n int, units long, price double", *((n, *v) for n, v in enumerate(values))
    )
    reason = "Non-positive value in ['units', 'price']"
    actual = rejection_reasons(
        cupel.check_positive_values(df, ["units", "discount", "price"], "t")
    )
    assert actual == [None, reason, reason, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    "kind, on_time, later",
    [
        ("timestamp_ntz", NOW, NOW + TICK),
        (
            "timestamp",
            NOW.replace(tzinfo=timezone.utc),
            NOW.replace(tzinfo=timezone.utc) + TICK,
        ),
        ("date", date(2025, 1, 1), date(2025, 1, 2)),
        ("string", "2025-01-01", "2025-01-01T00:00:00.000001"),
        ("string", "2025-01-01T05:30:00+05:30", "2024-12-31T19:00:01-05:00"),
    ],
)
def test_rejects_only_dates_strictly_after_run_time(
    table, configure, zone, kind, on_time, later
):
    df = table(f"n int, at {kind}", (0, on_time), (1, later), (2, None))
    configure({"spark.sql.session.timeZone": zone})
    result = cupel.check_no_future_dates(df, ["absent", "at"], "t", run_at=NOW)
    assert rejection_reasons(result) == [None, "Future date in ['at']", None]


def test_unparseable_date_fails_job(table):
    result = cupel.check_no_future_dates(
        table("at string", "2024-01-01", "soon"), ["at"], "t"
    )
    with pytest.raises(Exception, match="unreadable date in at: soon"):
        result.good.collect()


def test_foreign_key_check_does_not_fan_out_or_match_null_keys(table):
    df = table("n int, buyer long", (0, 1), (1, 999), (2, None))
    parent = table("id int", 1, 1, None)
    reason = "buyer not found in id"
    actual = rejection_reasons(
        cupel.check_referential_integrity(df, "buyer", parent, "id", "t")
    )
    assert actual == [None, reason, reason]


def test_empty_parent_table_rejects_all_rows_and_missing_parent_table_skips_check(
    table,
):
    df = table("id long", 1, 2)
    rules = {"fk_column": "id", "ref_table": "parent"}
    assert rejected_ids(
        cupel.run_silver_checks(df, "t", rules, {"parent": df.limit(0)})
    ) == [1, 2]
    assert rejected_ids(cupel.run_silver_checks(df, "t", rules)) == []


def test_rules_with_missing_columns_or_settings_are_skipped(table):
    rules = {"check_email": True, "positive_fields": ["x"], "date_fields": ["y"]}
    result = cupel.run_silver_checks(
        table("id long", None), "t", {**rules, "required_fields": []}
    )
    assert result.good.count() == 1
    assert result.rejected.isEmpty() and result.metrics().isEmpty()


@pytest.mark.parametrize(
    "check",
    [
        lambda df: cupel.check_null_ids(df, "x", "t"),
        lambda df: cupel.check_duplicates(df, ["arrival_no", "x"], "t"),
        lambda df: cupel.check_null_fields(df, ["x"], "t"),
        lambda df: cupel.check_referential_integrity(df, "x", df, "arrival_no", "t"),
        lambda df: cupel.check_referential_integrity(df, "arrival_no", df, "x", "t"),
    ],
)
def test_missing_key_or_required_column_raises(table, check):
    with pytest.raises(ValueError, match=re.escape("no column ['x']")):
        check(table("arrival_no long", 1))


def test_first_failed_rule_sets_reason_and_later_rules_skip_rejected_rows(table):
    future = NOW + TICK
    df = table(
        "n int, email string, price int, at timestamp_ntz, parent int",
        (0, None, 0, future, 9),
        (1, "plain", 0, future, 9),
        (2, "a@b.test", 0, future, 9),
        (3, "a@b.test", 1, NOW, 9),
        (4, "a@b.test", 1, NOW, 1),
    )
    rules = {"fk_column": "parent", "ref_table": "parents", "ref_column": "id"}
    rules |= {"date_fields": ["at"], "positive_fields": ["price"]}
    rules |= {"check_email": True, "required_fields": ["email"]}
    result = cupel.run_silver_checks(
        df, "t", rules, {"parents": table("id int", 1)}, run_at=NOW
    )
    assert rejection_reasons(result) == [
        "NULL value in required fields ['email']",
        "Invalid email format",
        "Non-positive value in ['price']",
        "parent not found in id",
        None,
    ]
    assert [row[1:] for row in result.metrics().collect()] == [
        ("required", "SILVER", 5, 1, 4, False),
        ("email", "SILVER", 4, 1, 3, False),
        ("positive", "SILVER", 3, 1, 2, False),
        ("future_date", "SILVER", 2, 0, 2, True),
        ("parent", "SILVER", 2, 1, 1, False),
    ]


def test_rules_load_from_json_and_invalid_rules_raise(tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(
        json.dumps({"t": {"id_column": "id", "positive_fields": ["price"]}})
    )
    assert load_rules(path) == {"t": TableRules("id", positive_fields=["price"])}
    with pytest.raises(TypeError):
        TableRules.of({"positive_feilds": ["price"]})
    with pytest.raises(TypeError, match="list of column names"):
        TableRules(required_fields="email")
