"""File system operations that Spark's reader and writer do not provide.

They use the Hadoop FileSystem API, so they share Spark's storage access and credentials.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Writer option that forces a _SUCCESS marker on commit, regardless of the cluster configuration.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI, matching ``_metadata.file_path``."""
    return _get_fs_and_path(spark, qualify_path(spark, path))[1].toUri().toString()


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal_path(base_dir)}/{pattern}")
    depth = pattern.count("/") + 1
    if (statuses := fs.globStatus(hadoop_path)) is None:
        return []
    matches = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch the paths as a single string: one JVM call instead of several per path.
    joined_paths = (
        _jvm_class(spark, "scala.Predef").genericWrapArray(matches).mkString("\0")
    )
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0") if path
    )


def parquet_logical_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Read each top-level column's logical type, such as ``DATE``, from a Parquet footer."""
    input_file_cls = _jvm_class(spark, "org.apache.parquet.hadoop.util.HadoopInputFile")
    file = input_file_cls.fromPath(
        _get_fs_and_path(spark, path)[1], _hadoop_conf(spark)
    )
    with closing(
        _jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(file)
    ) as reader:
        fields = reader.getFileMetaData().getSchema().getFields()
    return {field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A new, randomly named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/cupel-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


@lru_cache
def _jvm_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet writer options, using zstd and version 2 unless the session overrides them.

    Version 2 stores ids and timestamps with delta encoding and bit packing.
    """
    version_key = "parquet.writer.version"
    default_version = spark._jsc.hadoopConfiguration().get(version_key, "v2")
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
        version_key: spark.conf.get(version_key, default_version),
    }
