"""Stream the landing zone and pass each micro-batch to an incremental job.

Spark's file source detects new files and assigns batch ids, but the rows are read by the same scan
that the batch jobs use. A stream therefore reads only complete, committed loads, handles added
columns, widened types and nanosecond timestamps, and does not reprocess rows after compaction. A
batch contains everything that has landed since the previous one, regardless of file count or age.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.operators.joins import lookup_join
from cupel.operators.unions import (
    create_empty_df,
    create_local_df,
    union_all,
    union_with_type_widening,
)
from cupel.session import run_concurrently
from cupel.sources import files
from cupel.sources.landing import (
    ARRIVAL_NO,
    COMPACTED_PREFIX,
    FILE,
    LandedRows,
    LandingZone,
)
from cupel.sources.tables import Table, stream_batch_name
from cupel.sources.warehouse import Warehouse

# The layer in which streams persist their state between batches.
STATE_LAYER = "stream_state"

# Returns a table's current rows given its name, like ``LandingZone.scan``. Streams call it for
# every batch, so they see parent rows that landed after they started.
ParentReader = Callable[[str], DataFrame]

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# By default Spark ignores files that are more than a week older than the newest one.
_MAX_FILE_AGE = "365000d"


def start_landing_stream(
    warehouse: Warehouse,
    job_name: str,
    schemas: Mapping[str, StructType],
    process: Callable[..., object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process(name, *inputs)`` for every batch, with one :class:`LandedRows` per table.

    Each input has at least the columns of its table's schema. After a restart the unfinished batch
    is replayed with the same rows and name, and table writes are idempotent per batch name. The
    name includes the checkpoint's query id, so batches from a new checkpoint never collide with
    old ones.
    """
    spark = warehouse.spark
    landing = warehouse.landing
    state = warehouse.layer(STATE_LAYER)

    def handle_batch(_: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")[:8]
        name = stream_batch_name(f"{job_name}.{query_id}", batch_id)

        def read_input(table: str) -> LandedRows:
            file_log = Table(spark, f"{state.path}/{job_name}.{query_id}.{table}_files")
            return _read_unprocessed_rows(
                landing, table, schemas[table], file_log, name
            )

        process(
            name,
            *run_concurrently(spark, (partial(read_input, table) for table in schemas)),
        )

    def stream_file_paths(folder: str) -> DataFrame:
        files.make_folder(spark, folder)
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        return reader.load(
            files.literal_path(folder), "binaryFile", _FILE_SCHEMA
        ).select("path")

    folders = (
        get_dir(table)
        for table in schemas
        for get_dir in (landing.folder, landing.notices)
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        union_all(map(stream_file_paths, folders))
        .writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", warehouse.checkpoint_folder(job_name))
        .trigger(**trigger)
        .start()
    )


def backfill(
    landing: LandingZone,
    batches: Mapping[str, Sequence[DataFrame]],
    start_job: Callable[[], StreamingQuery],
) -> None:
    """Land each table's batches in order, resuming the job from its checkpoint after each step."""
    for batch_index, dfs in enumerate(zip(*batches.values(), strict=True)):
        land = partial(landing.land, name=f"backfill-{batch_index}")
        run_concurrently(
            landing.spark, (partial(land, t, rows=df) for t, df in zip(batches, dfs))
        )
        start_job().awaitTermination()


def _read_unprocessed_rows(
    landing: LandingZone, table: str, schema: StructType, file_log: Table, name: str
) -> LandedRows:
    """Read the landed rows no earlier batch processed. ``file_log`` tracks each batch's files."""
    empty_df = create_empty_df(landing.spark, schema)
    processed = file_log.read(StructType.fromDDL("path string"), before=name)
    if not file_log.has(name):
        contents = landing.contents(table)
        # Log retired files too: their rows are read from the compacted file that replaced them.
        is_read = dict.fromkeys(contents.retired, False) | dict.fromkeys(
            contents.sizes, True
        )
        listing_df = create_local_df(
            landing.spark, "path string, is_read boolean", is_read.items()
        )
        file_log.append(
            name, listing_df.join(processed, "path", "anti").hint("rebalance")
        )
    paths = [row.path for row in file_log.read_batch(name).filter("is_read").collect()]
    if not paths:
        return LandedRows(empty_df, (ARRIVAL_NO,))
    has_compacted = any(path.startswith(COMPACTED_PREFIX) for path in paths)
    landed = landing.scan_in_order(table, paths, with_origin=has_compacted)
    df = (
        lookup_join(landed.rows, processed.toDF(FILE), FILE, "anti")
        if has_compacted
        else landed.rows
    )
    return LandedRows(union_with_type_widening([empty_df, df]), landed.arrival)
