"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    ball bucket component_id content copies count digest draw found kept metadata n_words node
    number offset outcome piece position predicted redacted row row_hash rule score sequence_id
    set size spans start starts text_hash verdict width""".split()


@pytest.fixture
def cluttered(table) -> Callable[..., DataFrame]:
    """Like ``table``, but with several partitions and extra columns to test name collisions."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        df = table(schema, *rows)
        extra_columns = {
            name: lit("clash") for name in CLASHING_NAMES if name not in df.columns
        }
        return df.withColumns(extra_columns).repartition(3)

    return create_df


@pytest.fixture
def documents(cluttered) -> Callable[[list[tuple]], DataFrame]:
    return lambda rows: cluttered("doc_id long, text string", *rows)


@pytest.fixture(scope="session")
def sample_rows(medium_shop) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a sample table as row tuples."""

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{medium_shop}/{table_name}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    return read_rows
