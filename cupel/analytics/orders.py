"""Order status transitions and daily backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    least,
    lit,
    to_date,
)

from cupel.functions.money import safe_divide
from cupel.functions.text import folded
from cupel.functions.times import seconds_between, time_literal
from cupel.operators.first_rows import keep_last
from cupel.operators.ordered import OrderedGroups, middle_values, previous
from cupel.sources.landing import ARRIVAL_NO, LANDED_AT

SECONDS_PER_HOUR = 3600


def compute_status_transitions(versions: DataFrame) -> DataFrame:
    """Compute the transition count and the mean and median duration in hours per status pair.

    ``versions`` holds all ingested order rows. A transition's duration runs from the first row
    with the old status to the first row with the new one.
    """
    changes = (
        _get_status_changes(versions)
        .measure(since=previous("updated_at"))
        .rows.dropna(subset="since")
    )
    transitions = changes.withColumn("seconds", seconds_between("since", "updated_at"))
    middle_sum = col("lower_middle") + col("upper_middle")
    return middle_values(transitions, ["from_status", "to_status"], "seconds").select(
        "from_status",
        "to_status",
        col("value_count").alias("transitions"),
        (safe_divide("value_sum", "value_count") / SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
        safe_divide(middle_sum, lit(2 * SECONDS_PER_HOUR)).alias("median_hours"),
    )


def compute_daily_backlog(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Count orders entering, leaving and remaining in each status on days with a transition.

    Each transition adds one to the new status and subtracts one from the old, which avoids
    exploding orders into one row per day. The running total covers one row per calendar day. Only
    rows ingested by ``as_of`` count, and a transition's event time is capped at its ingestion time.
    """
    ingested = versions.dropna(subset="updated_at").filter(
        col(LANDED_AT) <= time_literal(as_of)
    )
    deltas = explode(create_map(lit(1), "to_status", lit(-1), "from_status"))
    daily_counts = (
        _get_status_changes(
            ingested.withColumn("updated_at", least("updated_at", LANDED_AT))
        )
        .rows.select(
            to_date("updated_at").alias("status_day"), deltas.alias("step", "status")
        )
        .dropna(subset="status")
        .groupBy("status", "status_day")
        .agg(
            count_if(col("step") > 0).alias("entered"),
            count_if(col("step") < 0).alias("moved_on"),
        )
    )
    running_window = Window.partitionBy("status").orderBy("status_day")
    balance = F.sum(col("entered") - col("moved_on")).over(running_window)
    return daily_counts.withColumn("orders_at_close", balance)


def _get_status_changes(versions: DataFrame) -> OrderedGroups:
    """Return the rows where an order enters a new ``to_status``, with its prior ``from_status``."""
    complete = versions.dropna(subset=["order_id", "status", "updated_at"])
    statuses = keep_last(complete, ["order_id", "updated_at"], [ARRIVAL_NO]).select(
        "order_id", "updated_at", folded("status").alias("to_status")
    )
    return (
        OrderedGroups.of(statuses, ["order_id"], ["updated_at"], sized_like=complete)
        .measure(from_status=previous("to_status"))
        .filter(~col("to_status").eqNullSafe(col("from_status")))
    )
