"""Tests for reading, listing and compacting landing zone files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel import build_bronze
from cupel.sources import compaction
from cupel.sources.compaction import CompactionError, compact
from cupel.sources.landing import LandingZone
from tests.comparing import assert_same_rows, get_physical_plan
from tests.failures import run_with_crashes

JANUARY = datetime(2024, 1, 31)
FEBRUARY = datetime(2024, 2, 1)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing [zone]")


def drop(
    landing: LandingZone, path: str, content: bytes = b"", **columns: list
) -> None:
    """Write a landing file as an external tool would: Parquet if given columns, else raw bytes."""
    file = Path(landing.root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    if columns:
        pq.write_table(pa.table(columns), file)
    else:
        file.write_bytes(content)


def ids_in_arrival_order(landing: LandingZone) -> list[int]:
    scan = landing.scan_in_order("t")
    return [row.id for row in scan.rows.orderBy(*scan.arrival).collect()]


def test_scan_reads_files_recursively_and_unions_by_name(landing):
    drop(landing, "t/a.parquet", id=[1], units=[2])
    drop(landing, "t/x=1/deep er/b+c%20.parquet", units=[3], id=[2])
    drop(landing, "t/x=1/no_suffix", id=[3], units=[0.5], channel=["web"])
    drop(landing, "t/x=1/empty.parquet")
    drop(landing, "t/_notes", b"not data")
    drop(landing, "t_other/a.parquet", id=[9])
    actual = landing.scan("t").select("id", "units", "channel")
    assert_same_rows(actual, [(1, 2.0, None), (2, 3.0, None), (3, 0.5, "web")])


def test_all_null_column_type_is_inferred_from_other_files(landing):
    drop(landing, "t/a.parquet", id=[1], at=[None])
    drop(landing, "t/b.parquet", id=[2], at=[JANUARY])
    assert_same_rows(landing.scan("t"), [(1, None), (2, JANUARY)])


def test_mixed_precision_timestamps_are_truncated_to_microseconds(
    landing, configure, warehouse
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    times = pd.to_datetime(
        ["2024-03-10 02:30:00.000001999", "1969-12-31 23:59:59.999999999", None]
    )
    drop(landing, "t/a.parquet", id=[0], at=[JANUARY])
    pandas_df = pd.DataFrame(
        {"id": [1, 2, 3], "at": times, "instant": times.tz_localize("UTC")}
    )
    pandas_df.to_parquet(Path(landing.root, "t/b.parquet"))
    expected = [
        (0, JANUARY, None),
        (1, datetime(2024, 3, 10, 2, 30, 0, 1), 1_710_037_800_000_001),
        (2, datetime(1969, 12, 31, 23, 59, 59, 999_999), -1),
        (3, None, None),
    ]
    build_bronze(landing, warehouse.bronze, {"t": {"id_column": "id"}}, FEBRUARY)
    for df in landing.scan("t"), warehouse.bronze.read("t"):
        assert_same_rows(df.selectExpr("id", "at", "unix_micros(instant)"), expected)
        assert "Python" not in get_physical_plan(df)


def test_missing_or_empty_directory_returns_empty_dataframe(landing, table):
    drop(landing, "hollow/empty.parquet")
    schema = table("id long").schema
    for name in "absent", "hollow":
        assert landing.scan(name).isEmpty()
        assert landing.scan(name, schema).columns == ["id"]


def test_corrupt_file_raises_even_with_ignore_corrupt_files_enabled(landing, configure):
    configure({"spark.sql.files.ignoreCorruptFiles": True})
    drop(landing, "t/a.parquet", id=[1])
    # Deliberately corrupt content, made up for this test.
    drop(landing, "t/b.parquet", b"PAR1 and then nothing sensible")
    with pytest.raises(Exception, match="b.parquet"):
        landing.scan("t").collect()


def test_arrival_order_is_by_load_then_file_then_row_position(landing, table):
    landing.land("t", "z", table("id long", 4))
    run_with_crashes(lambda: landing.land("t", "a", table("id long", 5)))
    drop(landing, "t/b.parquet", id=[3])
    drop(landing, "t/a.parquet", id=[2, 1])
    assert ids_in_arrival_order(landing) == [2, 1, 3, 4, 5]


def test_manifest_includes_zero_byte_files_and_excludes_marker_files(landing):
    assert landing.manifest().isEmpty()
    drop(landing, "t/q1/a b.parquet", id=[1, 2])
    drop(landing, "t/q1/empty.parquet")
    drop(landing, "t/q1/_SUCCESS")
    drop(landing, "t/q1/.checksum", b"1")
    drop(landing, "u/empty.parquet")
    size = Path(landing.root, "t/q1/a b.parquet").stat().st_size
    t_entries = [
        ("t", "q1", "q1/a b.parquet", size),
        ("t", "q1", "q1/empty.parquet", 0),
    ]
    assert_same_rows(landing.manifest("t"), t_entries)
    assert_same_rows(landing.manifest(), [*t_entries, ("u", "", "empty.parquet", 0)])
    assert_same_rows(
        landing.summary(), [("t", "q1", 1, 2, 1, size), ("u", "", 1, 0, 0, 0)]
    )


def test_compaction_preserves_rows_and_order_and_rewrites_only_changed_months(
    landing, table
):
    drop(landing, "t/a.parquet", id=[3, 1], landed_at=[FEBRUARY, JANUARY])
    drop(landing, "t/b.parquet", id=[1, 2], landed_at=[JANUARY, None])
    landing.land("t", "one", table("id long, landed_at timestamp_ntz", (0, FEBRUARY)))
    original_rows = landing.scan("t").collect()
    compact(landing, "t")
    compacted_files = landing.data_files("t")
    assert len(compacted_files) == 3
    compact(landing, "t")
    assert landing.data_files("t") == compacted_files

    for path in landing.retired_files("t"):
        Path(landing.folder("t"), path).unlink()
    landing.land("t", "two", table("id long, landed_at timestamp_ntz", (7, FEBRUARY)))
    compact(landing, "t")
    assert len(landing.data_files("t").keys() & compacted_files.keys()) == 2
    assert_same_rows(landing.scan("t"), [*original_rows, (7, FEBRUARY)])
    assert ids_in_arrival_order(landing) == [3, 1, 1, 2, 0, 7]


def test_compaction_splits_month_by_target_file_size(landing):
    drop(landing, "t/a.parquet", id=list(range(1000)), landed_at=[JANUARY] * 1000)
    compact(landing, "t", file_bytes=sum(landing.data_files("t").values()) // 4 + 1)
    assert len(landing.data_files("t")) == 4
    assert ids_in_arrival_order(landing) == list(range(1000))


def test_compaction_keeps_original_files_on_row_count_mismatch(landing, monkeypatch):
    drop(landing, "t/a.parquet", id=[1, 2], landed_at=[JANUARY, JANUARY])
    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(
            compaction, "_one_task_per_file", lambda scan, _: scan.rows.limit(1)
        )
        compact(landing, "t")
    assert list(landing.data_files("t")) == ["a.parquet"]
    compact(landing, "t")
    assert ids_in_arrival_order(landing) == [1, 2]
