"""Helpers for running vectorized code on the executors, a few megabytes of text at a time."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from cupel.sources import files
from cupel.sources.scratch import scratch_folder

# Bounds worker memory, since the vectorized code needs tens of bytes per byte of text.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def text_of(column: Column | str = "text") -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each. Longer texts are never split."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy())
    split_points = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its inputs. The first must be text.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice per row, which
    otherwise happens when the result is used in both a filter and a projection.
    """
    distribute_package(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        outputs = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        result = pa.concat_arrays(list(outputs))
        # Workers are reused, and Arrow would otherwise retain its peak allocation between tasks.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field each."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distribute_package(spark: SparkSession) -> None:
    """Make Cupel importable in Python workers that do not have it installed.

    Also caps the Arrow batch size, unless the session already sets a limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    scratch_dir = files.qualify_path(spark, scratch_folder(spark))
    path = f"{scratch_dir}/{posixpath.basename(scratch_dir)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
