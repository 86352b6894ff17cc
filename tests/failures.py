"""Fault injection for testing that jobs recover from crashes."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Callable
from typing import TypeVar
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cupel.sources import files
from cupel.sources.tables import Batch

T = TypeVar("T")


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def run_with_crashes(job: Callable[[], T]) -> T:
    """Restart the job until it completes, injecting two crashes at every table write.

    The first crash leaves all the data files behind, but no success marker. The second happens
    just after the write is committed.
    """
    attempts = Counter()
    write = DataFrameWriter.parquet

    def write_and_crash(writer: DataFrameWriter, path: str) -> None:
        table, folder = posixpath.split(path)
        if (batch := Batch.parse(folder)) is None:
            return write(writer, path)
        attempts[table, batch.name] += 1
        write(
            writer.option(
                files.SUCCESS_MARKER_SETTING, attempts[table, batch.name] > 1
            ),
            path,
        )
        raise SimulatedCrash

    with mock.patch.object(DataFrameWriter, "parquet", write_and_crash):
        while True:
            previous_attempts = attempts.total()
            try:
                result = job()
            except (SimulatedCrash, StreamingQueryException):
                if attempts.total() == previous_attempts:
                    raise
                assert max(attempts.values()) <= 2, "a finished write was repeated"
            else:
                assert attempts, "the job wrote no table"
                return result
