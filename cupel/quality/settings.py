"""Per-table configuration of the data quality checks."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableRules:
    """Validation rules for one table. An omitted or empty setting disables its rule.

    Bronze uses ``id_column`` and ``key_columns``. Silver applies the rest in the order listed
    here, regardless of their order in the configuration.
    """

    id_column: str | None = None
    """Rows with a missing value in this column are rejected."""
    key_columns: Sequence[str] = ()
    """Deduplication key, defaulting to ``id_column``. Only the first row per key is kept."""
    required_fields: Sequence[str] = ()
    """Rows with a missing value in any of these columns are rejected."""
    check_email: bool = False
    """Whether the ``email`` column must hold a well-formed address."""
    positive_fields: Sequence[str] = ()
    """Rows with a zero or negative value in any of these columns are rejected."""
    date_fields: Sequence[str] = ()
    """Rows with a timestamp after the run time in any of these columns are rejected."""
    fk_column: str | None = None
    """Foreign key column. Rows with no match in ``ref_column`` of ``ref_table`` are rejected."""
    ref_table: str | None = None
    ref_column: str | None = None

    def __post_init__(self) -> None:
        for name in (
            "key_columns",
            "required_fields",
            "positive_fields",
            "date_fields",
        ):
            value = getattr(self, name) or ()
            if isinstance(value, str):
                raise TypeError(f"{name} takes a list of column names, not {value!r}")
            object.__setattr__(self, name, tuple(value))

    @classmethod
    def of(cls, settings: TableRules | Mapping[str, Any]) -> TableRules:
        """Build rules from a mapping, or return an instance as is. Unknown keys raise an error."""
        return settings if isinstance(settings, cls) else cls(**settings)

    @property
    def keys(self) -> tuple[str, ...]:
        """The deduplication key columns."""
        return tuple(self.key_columns or filter(None, [self.id_column]))

    def parent_in(self, read_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        """Load the referenced table, if any, as the ``parents`` mapping that the checks expect."""
        return {self.ref_table: read_table(self.ref_table)} if self.ref_table else {}


def load_rules(path: str | Path) -> dict[str, TableRules]:
    """Load validation rules from a JSON file that maps table names to settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: TableRules.of(settings) for name, settings in config.items()}
