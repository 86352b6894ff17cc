"""Tables and settings shared by the named corpus queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cupel.llm.packing import tokenize_into_pieces
from cupel.llm.quality import QualityClassifier
from cupel.llm.tokenization import resolve_tokenizer_path
from cupel.llm.url_filter import ALLOW, BLOCK, UrlRule

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"
FOLDS = 5

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet corpus table from any path that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for documents in the holdout fold used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the corpus labels, excluding the holdout fold.

    Language and source are not used as features, so no text is rejected because of its origin.
    """
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(
        read_table(spark, data_dir, "documents"), labels, ["n_chars"]
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum of each piece's ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))
