"""Named queries that apply each corpus operator to a full table and return row-level results.

``data_dir`` holds the tables as ``<name>.parquet``. Long outputs, such as texts and token ids, are
reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from cupel.llm.decontamination import mark_contamination
from cupel.llm.embedding_dedup import find_near_duplicate_vectors
from cupel.llm.jaccard_join import find_near_duplicate_documents
from cupel.llm.packing import pack_pieces
from cupel.llm.pii import detect_pii
from cupel.llm.pii_patterns import PATTERN_KINDS
from cupel.llm.quotations import thread_and_format_conversations
from cupel.llm.recipe import (
    COUNTING_VOCABULARY,
    PLACEMENT_COLUMNS,
    URL_RULES,
    tokenize_with_checksums,
    fit_quality,
    is_held_out,
    read_table,
)
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.llm.token_counts import UnigramModel, count_tokens
from cupel.llm.tokenization import resolve_tokenizer_path
from cupel.llm.url_filter import UrlRule, apply_url_rules


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether it is retained."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids")).select(*PLACEMENT_COLUMNS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, in matched words and benchmark items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return mark_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Return each page's matching URL rule and whether the page is allowed."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and all detected PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that belong to duplicated passages."""
    single_spaced = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as training text, in reply order and with quotes removed."""
    chats = thread_and_format_conversations(
        read_table(spark, data_dir, "conversations")
    )
    summary_columns = {
        "n_messages": size("messages").cast("long"),
        "messages": to_json("messages"),
    }
    return chats.withColumns(summary_columns)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under a unigram model."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    scored = fit_quality(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def ngram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group."""
    return find_near_duplicate_documents(read_table(spark, data_dir, "documents"))
