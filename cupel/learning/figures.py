"""Store a model's holdout metrics alongside its predictions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

_METADATA_KEY = "held_out"


def attach_metrics(
    rows: DataFrame, column: str, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Attach the metrics to the prediction column as metadata, which is preserved in Parquet."""
    return rows.withMetadata(column, {_METADATA_KEY: json.dumps(dict(metrics))})


def get_holdout_metrics(rows: DataFrame) -> dict[str, float | None]:
    """Return the holdout metrics attached to a model's output, or an empty dict if it has none."""
    payloads = (
        field.metadata[_METADATA_KEY]
        for field in rows.schema
        if _METADATA_KEY in field.metadata
    )
    return json.loads(next(payloads, "{}"))
