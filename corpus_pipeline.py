"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last return exactly the columns
of ``documents``; other columns are dropped. Empty input produces empty output, and long texts are
never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cupel.llm.decontamination import mark_contamination
from cupel.llm.jaccard_join import drop_near_duplicates
from cupel.llm.packing import assemble_sequences, pack_pieces
from cupel.llm.pii import detect_pii
from cupel.llm.recipe import (
    DOCUMENT_COLUMNS,
    PLACEMENT_COLUMNS,
    tokenize_with_checksums,
    fit_quality,
    read_table,
)
from cupel.session import build_session
from cupel.sources.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality classifier's threshold.

    The classifier is trained on the labelled documents in ``sf_dir``. Null text is scored as empty
    text, and duplicate rows get the same prediction.
    """
    scored = fit_quality(spark, sf_dir).score(docs, keep=DOCUMENT_COLUMNS)
    return scored.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Duplicate rows collapse to one. Rows with null or blank text are not grouped and are all kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Rows with null or empty text are kept, and duplicate rows get the same result.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = mark_contamination(docs, benchmark, keep=DOCUMENT_COLUMNS)
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``.

    No rows are dropped. Rows with no PII or with null text are unchanged.
    """
    detected = detect_pii(
        docs, keep=[name for name in DOCUMENT_COLUMNS if name != "text"]
    )
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    redacted = detected.withColumns({"text": col("redacted"), "n_chars": n_chars})
    return redacted.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence placement and token ``ids``.

    Every row is packed, with null text treated as empty. ``assemble_sequences`` concatenates the
    chunks into padded sequences.
    """
    return pack_pieces(tokenize_with_checksums(docs)).select(*PLACEMENT_COLUMNS, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and deleted once
    the next stage has consumed it.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for _, stage in STAGES:
            docs = scratch.advance(stage(spark, docs, sf_dir))
        return scratch.keep(docs)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id that pads them"
    )
    args = parser.parse_args(arguments)
    chunks = run(SparkSession.getActiveSession() or build_session(), args.data)
    assemble_sequences(chunks, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
