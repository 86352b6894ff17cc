"""Tests for the generic operators against plain Python or Spark reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise, product
from statistics import median_high, median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, when

from cupel.operators import joins, ordered
from cupel.operators.components import connected_components
from cupel.operators.first_rows import keep_last
from cupel.operators.similarity import pairs_within_one_edit
from cupel.operators.skew import MAX_GROUP_ROWS_SETTING, hot_key_filter
from cupel.operators.unions import union_with_type_widening
from tests.comparing import assert_same_rows


@pytest.fixture(params=["whole", "sliced"])
def either_way(request, configure):
    """Run a test twice: with ordered groups unsplit, and with them split into slices."""
    if request.param == "sliced":
        no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": False}
        configure({MAX_GROUP_ROWS_SETTING: 1, **no_coalescing})


def test_hot_key_filter_matches_only_skewed_keys(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(300_000).select("id", key)
    assert hot_key_filter(df, ["id"]) is None
    assert hot_key_filter(df.limit(0), ["key"]) is None
    assert_same_rows(
        df.filter(hot_key_filter(df, ["key"])).select("key").distinct(), [(None,)]
    )


def test_keep_last_sorts_nulls_first(table):
    df = table(
        "key int, time int, n int", (1, None, 9), (1, 5, 1), (1, 5, 2), (None, None, 1)
    )
    assert_same_rows(
        keep_last(df, ["key"], ["time", "n"]), [(1, 5, 2), (None, None, 1)]
    )


def test_lookup_join_is_null_safe_only_when_enabled(table):
    df = table("key int", 1, 2, None)
    lookup_df = table("key long, name string", (1, "a"), (None, "b"))
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key"), [(1, "a"), (2, None), (None, None)]
    )
    matched = joins.lookup_join(df, lookup_df, "key", "inner", match_nulls=True)
    assert_same_rows(matched, [(1, "a"), (None, "b")])


@pytest.mark.parametrize(
    "kind, broadcast_ids", [("long", 10), ("long", 0), ("string", 10)]
)
def test_filter_by_keys_returns_rows_matching_batch_keys(
    table, monkeypatch, kind, broadcast_ids
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)

    def make_keys(*values: int | None):
        return table("key int", *values).select(col("key").cast(kind))

    target_df = make_keys(None, 1, 2, 3, 4, 4, 5)
    assert_same_rows(
        joins.filter_by_keys(target_df, make_keys(2, 2, 4)), make_keys(2, 4, 4)
    )
    assert_same_rows(joins.filter_by_keys(target_df, make_keys(None, 9)), [(None,)])
    assert joins.filter_by_keys(target_df, make_keys()).isEmpty()


def test_flag_possible_matches_preserves_rows_and_has_no_false_negatives(table):
    df = table("key long", None, *range(500), *range(500))
    flagged = joins.flag_possible_matches(
        df, table("key int", None, 7, 7, 900), "possible"
    )
    assert_same_rows(flagged, [(key, key in (None, 7)) for (key,) in df.collect()])


def test_tiled_join_matches_regular_join(table, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    sizes = {1: (10, 7), 2: (1, 4), 3: (2, 2)}

    def make_side(column: str, side: int):
        rows = (
            (key, *counts, n)
            for key, counts in sizes.items()
            for n in range(counts[side])
        )
        return table(f"key int, lefts int, rights int, {column} int", *rows)

    joined = joins.tiled_join(
        make_side("a", 0), make_side("b", 1), "key", "lefts", "rights"
    )
    expected = [
        (key, *pair) for key in sizes for pair in product(*map(range, sizes[key]))
    ]
    assert_same_rows(joined.select("key", "a", "b"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_measures_match_native_window_functions(table, either_way, keys):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, 1, 1, 1, 1, 2, 3, n]), n, rng.choice([None] * 9 + [n]))
        for n in range(200)
    ]
    df = table("key int, n int, value int", *rows)
    window = Window.partitionBy(*keys).orderBy("n")
    groups = ordered.OrderedGroups.of(df, keys, ["n"]).filter(col("n") % 50 < 20)
    groups = groups.measure(
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        before=ordered.previous("n"),
        after=ordered.next_value("n"),
        known=ordered.last_non_null("value"),
    )
    expected = df.filter(col("n") % 50 < 20).select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        lag("n").over(window),
        lead("n").over(window),
        last("value", True).over(window),
    )
    assert_same_rows(groups.rows, expected)


def test_middle_values_match_exact_low_and_high_medians(table, either_way):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(30) for _ in range(size)]
        for size in (1, 2, 3, 4, 100, 101)
    }
    df = table("key int, value int", *((key, v) for key in groups for v in groups[key]))
    expected = [
        (key, median_low(v), median_high(v), len(v), sum(v))
        for key, v in groups.items()
    ]
    assert_same_rows(ordered.middle_values(df, ["key"], "value"), expected)


def test_as_of_join_matches_latest_version_at_or_before_event(table, either_way):
    events = table(
        "key int, at int", (1, 9), (1, 10), (1, 10), (1, 25), (1, 99), (2, 9), (None, 9)
    )
    history = [
        (1, 10, "a"),
        (1, 20, None),
        (1, 30, "c"),
        (2, None, "d"),
        (None, 1, "e"),
    ]
    versions = table("key int, since int, price string", *history)
    actual = ordered.as_of_join(events, versions, "key", "at", "since")
    expected = [(1, 10, 10, "a"), (1, 10, 10, "a"), (1, 25, 20, None), (1, 99, 30, "c")]
    assert_same_rows(actual, expected + [(key, 9, None, None) for key in (1, 2, None)])


def test_connected_components_handles_long_chains_and_large_stars(table):
    chain = list(range(120))
    star = list(range(200, 260))
    ring = [300, 301, 302]
    edges = [
        *pairwise(chain),
        *((259, leaf) for leaf in star),
        *pairwise(ring + ring),
        (999, 999),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        table("a long, b long", *edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [chain, star, ring]


def test_pairs_within_one_edit_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab 𠮷", k=rng.randint(1, 4))) for _ in range(150)]
    texts += ["x" * 3000 + suffix for suffix in ("", "x", "y", "yy") * 2]
    rows = [(row_id, rng.randrange(2), text) for row_id, text in enumerate(texts)]

    def is_within_one_edit(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) <= 1
        positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
        return any(longer[:i] + longer[i + 1 :] == shorter for i in positions)

    expected = [
        (a[0], b[0], int(a[2] != b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_within_one_edit(*sorted([a[2], b[2]], key=len))
    ]
    people = table("n long, city int, name string", *rows)
    assert_same_rows(pairs_within_one_edit(people, "n", ["city"], "name"), expected)


def test_pairs_within_one_edit_compares_long_strings_in_full(table):
    padding = "x" * 100_000
    texts = [padding + middle + padding for middle in ("", "a", "b", "cc")]
    people = table(
        "n long, city int, name string", *((n, 1, t) for n, t in enumerate(texts))
    )
    actual = pairs_within_one_edit(people, "n", ["city"], "name")
    assert_same_rows(actual, [(0, 1, 1), (0, 2, 1), (1, 2, 1)])


def test_union_widens_numeric_and_date_types_and_casts_other_conflicts_to_string(table):
    first = table("amount long, at date, code long", (1, date(2024, 1, 1), 7))
    noon = datetime(2024, 1, 1, 12)
    second = table(
        "code string, amount double, at timestamp_ntz, new int", ("A7", 1.5, noon, 1)
    )
    expected = [(1.0, datetime(2024, 1, 1), "7", None), (1.5, noon, "A7", 1)]
    assert_same_rows(union_with_type_widening([first, second]), expected)
