"""List a directory and read its Parquet files, including files with incompatible schemas.

Spark lists the directory and reads the footers in parallel. Only file names and sizes are
collected to the driver, as they are for any scan.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substr, url_decode
from pyspark.sql.types import StructType

from cupel.sources import files, nanoseconds


class _FileGroup(NamedTuple):
    """Files that can be read with a single schema."""

    paths: Sequence[str]
    schema: StructType
    nanosecond_times: dict[str, bool]


class FileListing:
    """A recursive listing of an existing directory, with file paths relative to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._entries = (
            self._reader().format("binaryFile").load(files.literal_path(folder))
        )
        self._uri = files.as_uri(spark, folder)
        prefix_length = len(urlsplit(self._uri).path) + 1
        encoded_paths = [
            urlsplit(uri).path[prefix_length:] for uri in self._entries.inputFiles()
        ]
        self._needs_decoding = any("%" in path for path in encoded_paths)
        self._all_paths = sorted(map(unquote, encoded_paths))

    @property
    def paths(self) -> list[str]:
        """Sorted file paths, excluding files whose name starts with an underscore or a dot."""
        return [
            path for path in self._all_paths if not is_hidden(posixpath.basename(path))
        ]

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The size in bytes of each file, including the zero-byte files that Spark's scan omits."""
        scanned_sizes = dict(
            self._entries.select(self.path_column(), "length").collect()
        )
        return {path: scanned_sizes.get(path, 0) for path in self.paths}

    def as_table(self) -> DataFrame:
        """Return a DataFrame with the ``path`` and ``size`` of each file."""
        paths = pa.array(self.sizes, pa.string())
        sizes = pa.array(self.sizes.values(), pa.int64())
        return self.spark.createDataFrame(pa.table({"path": paths, "size": sizes}))

    def row_counts(self, paths: Sequence[str]) -> DataFrame:
        """Return ``path`` and ``rows`` for each non-empty file, without reading data columns."""
        df = self._reader().schema(StructType()).parquet(*self._roots(paths))
        counts_df = df.groupBy("_metadata.file_path").agg(F.count("*").alias("rows"))
        return counts_df.select(self.path_column("file_path").alias("path"), "rows")

    def path_column(self, uri_column: str = "_metadata.file_path") -> Column:
        """Return an expression for each row's relative file path in a scan of these files."""
        path = substr(uri_column, lit(len(self._uri) + 2))
        if self._needs_decoding:
            return url_decode(replace(path, lit("+"), lit("%2B")))
        return path

    def scans(self, paths: Sequence[str]) -> list[DataFrame]:
        """Read the files in as few scans as possible: one, unless column types conflict."""
        groups_by_schema: dict[tuple, list[_FileGroup]] = {}
        for group in self._mergeable_pieces(sorted(paths)):
            schema_key = group.schema.simpleString(), *sorted(
                group.nanosecond_times.items()
            )
            groups_by_schema.setdefault(schema_key, []).append(group)
        scans = []
        for groups in groups_by_schema.values():
            roots = self._roots([path for group in groups for path in group.paths])
            df = self._reader().schema(groups[0].schema).parquet(*roots)
            scans.append(
                nanoseconds.truncate_to_microseconds(df, groups[0].nanosecond_times)
            )
        return scans

    def _mergeable_pieces(self, paths: Sequence[str]) -> list[_FileGroup]:
        """Recursively bisect the files until Spark can merge the schemas within each group.

        Types change rarely and usually at directory boundaries, so few splits are needed.
        """
        try:
            return [self._merged(paths)]
        except (Py4JJavaError, PySparkException) as error:
            if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
                raise
        folder_groups = [list(group) for _, group in groupby(paths, posixpath.dirname)]
        split_at = (
            sum(map(len, folder_groups[: len(folder_groups) // 2])) or len(paths) // 2
        )
        return self._mergeable_pieces(paths[:split_at]) + self._mergeable_pieces(
            paths[split_at:]
        )

    def _merged(self, paths: Sequence[str]) -> _FileGroup:
        def infer_schema(spark: SparkSession) -> StructType:
            return (
                self._reader(spark)
                .parquet(*self._roots(paths), mergeSchema=True)
                .schema
            )

        try:
            return _FileGroup(paths, infer_schema(self.spark), {})
        except (Py4JJavaError, PySparkException) as error:
            if not nanoseconds.is_nanosecond_error(error):
                raise
        schema = infer_schema(nanoseconds.nanos_as_long_session(self.spark))
        full_paths = (f"{self.folder}/{path}".rstrip("/") for path in paths)
        return _FileGroup(
            paths, schema, nanoseconds.time_columns(self.spark, full_paths, schema)
        )

    def _roots(self, paths: Sequence[str]) -> list[str]:
        """Return reader input paths, collapsing fully selected subdirectories to a single path."""
        selected, totals = (
            Counter(map(top_folder, group)) for group in (paths, self._all_paths)
        )
        full_dirs = {name for name, count in selected.items() if count == totals[name]}
        roots = sorted(
            full_dirs | {path for path in paths if top_folder(path) not in full_dirs}
        )
        return [
            files.literal_path(f"{self.folder}/{root}".rstrip("/")) for root in roots
        ]

    def _reader(self, spark: SparkSession | None = None) -> DataFrameReader:
        reader = (spark or self.spark).read
        return reader.options(recursiveFileLookup=True, ignoreCorruptFiles=False)


def is_hidden(name: str) -> bool:
    """Return whether the name denotes a marker, checksum or temporary file rather than data."""
    return name.startswith(("_", "."))


def top_folder(path: str) -> str:
    """Return the first component of a relative path."""
    return path.split("/", 1)[0]
