"""Tests for sampling rejected rows for review. Other audits are tested against their reference SQL."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql.functions import desc

from cupel import Shop
from cupel.audits.queries import quarantine_review_sample
from cupel.audits.rejects import sample_for_review
from cupel.shop import TABLES


def test_samples_up_to_twenty_rows_per_table_and_reason(spark, awkward_shop):
    groups = defaultdict(set)
    samples = defaultdict(list)
    for table in TABLES:
        for row in Shop(spark, awkward_shop).checked(table).rejected.collect():
            groups[table, row.quarantine_reason].add(row.arrival_no)
    for row in sorted(quarantine_review_sample(spark, awkward_shop).collect()):
        samples[row[:2]].append(row.arrival_no)
        assert (row.sample_no, row.group_rows) == (
            len(samples[row[:2]]),
            len(groups[row[:2]]),
        )
    for group_key, members in groups.items():
        assert samples[group_key] == sorted(members.intersection(samples[group_key]))
        assert len(samples[group_key]) == min(20, len(members))


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    rejected_df = spark.range(10_000).selectExpr(
        "id AS arrival_no", "'t' AS source_table", "'why' AS quarantine_reason"
    )

    def sample_ids(df, seed: int) -> set[int]:
        return {row.arrival_no for row in sample_for_review(df, 1000, seed).collect()}

    baseline = sample_ids(rejected_df, 1)
    assert baseline == sample_ids(
        rejected_df.orderBy(desc("arrival_no")).repartition(3), 1
    )
    assert baseline != sample_ids(rejected_df, 2)
    assert 430 < sum(arrival_no < 5000 for arrival_no in baseline) < 570
