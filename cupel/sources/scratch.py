"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cupel.session import switched_on
from cupel.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return files.TemporaryFolder(spark, _shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This truncates the lineage, survives executor loss, allows column pruning on later reads and
    gives the optimizer accurate size statistics. The files are kept until the application exits;
    use :class:`Scratch` for shorter-lived results.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession))


class Scratch:
    """A context manager that materializes intermediate DataFrames and deletes their files on exit.

    Results used after the block must not depend on those files; call :meth:`keep` to retain one.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, options: Mapping[str, str] | None = None) -> None:
        self._options = options or {}
        self._folders: dict[DataFrame, files.TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows as :func:`materialize` does, and clean up shuffle files immediately."""
        spark = rows.sparkSession
        folder = files.TemporaryFolder(spark, _shared_folder(spark))
        with switched_on(spark, _SHUFFLE_CLEANUP_SETTING):
            stored_df = _materialize(rows, folder.path, **self._options)
        self._folders[stored_df] = folder
        return stored_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the rows, then release the DataFrame they were derived from."""
        stored_df = self.store(rows)
        self.release(previous_df)
        return stored_df

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, then release all previously stored DataFrames."""
        previous_dfs = list(self._folders)
        stored_df = self.store(rows)
        self.release(*previous_dfs)
        return stored_df

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows unless already stored, and exclude them from cleanup on exit."""
        stored_df = rows if rows in self._folders else self.store(rows)
        del self._folders[stored_df]
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames returned by :meth:`store`. They must not be read again."""
        for df in dfs:
            self._folders.pop(df).remove()


def _materialize(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal_path(path))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="cupel-")
