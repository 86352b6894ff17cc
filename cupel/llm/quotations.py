"""Reconstruct reply threads from quoted text and format conversations in reply order.

Only built-in Spark functions are used. No task has to hold an entire conversation: messages are
numbered in range slices, and reply trees are ordered by pointer jumping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from cupel.operators.joins import filter_by_keys, lookup_join, flag_possible_matches
from cupel.operators.ordered import OrderedGroups, previous, running_sum
from cupel.sources.scratch import Scratch

# The digest of role and text distinguishes messages that share a turn.
_MESSAGE_KEYS = ["conv_id", "turn", "digest"]
_MESSAGE_NUMBER_KEYS = ["conv_id", "number"]

_CODE_BLOCK_PATTERN = r"^```(?s:.*?)(?:^```|\z)"
_ATTRIBUTION_PATTERN = (
    r"^[^\n>]*(?:wrote|writes|schrieb|a écrit|escribió)[^\n:]{0,80}:\s*\n(?=[ \t]*>)"
)
_QUOTED_LINE_PATTERN = r"^[ \t]*>[^\n]*\n?"
# Matches consecutive lines at the same quote depth. Blanks before markers must be removed first.
_QUOTE_BLOCK_PATTERN = r"(?md)^(>*+)[^\n]*+(?:\n\1(?!>)[^\n]*+)*+"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n\s*\n"


def thread_messages(messages: DataFrame, min_passage_chars: int = 12) -> DataFrame:
    """Link each message to its parent, strip its quotes and assign its position in reply order.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Lines that start with ``>``
    outside code fences are quotes, and the number of markers is the nesting depth. Quoted passages
    (sentences and lines of at least ``min_passage_chars``, ignoring case, punctuation and
    wrapping) are joined to the first earlier message in the conversation that has them unquoted.

    ``link`` records how the parent was chosen, in order of precedence:

    - ``quote``: the message quoted at the shallowest depth. Ties go to the message with the most
      quoted text, then to the latest.
    - ``nested``: inferred from a reply that quotes both this message and, one level deeper, its
      parent.
    - ``previous``: the preceding message.

    Returns one row per distinct message: ``conv_id``, ``position``, ``turn``, ``role``,
    ``reply_to`` (a turn), ``link`` and ``text``. ``position`` is the zero-based index in a preorder
    traversal of the reply tree, oldest reply first. The first message has no link. All quotes,
    matched or not, and their "... wrote:" attribution lines are removed from ``text``.

    Rows are deduplicated, and messages that share a turn are ordered by hash. Null turns sort
    first, null ``conv_id`` values form one conversation, null roles are preserved and null text is
    treated as empty. Long texts are not truncated, and empty input gives an empty result.
    """
    messages = _add_message_digest(messages)
    join_key = to_json(struct(*_MESSAGE_KEYS)).alias("message")
    positions = _compute_thread_positions(messages, min_passage_chars).select(
        join_key, "position", "reply_to", "link"
    )
    # Deduplicate and join on the same key so that the texts are shuffled only once.
    deduplicated = (
        _strip_quotes(messages).select("*", join_key).dropDuplicates(["message"])
    )
    threaded = deduplicated.join(positions, "message")
    return threaded.select(
        "conv_id", "position", "turn", "role", "reply_to", "link", "text"
    )


def format_conversations(threaded: DataFrame, part_messages: int = 64) -> DataFrame:
    """Format the output of :func:`thread_messages` as ChatML, in reply order.

    Returns one row per ``conv_id`` and ``part``. Conversations are split into parts of at most
    ``part_messages`` messages, which limits row size without dropping any. ``messages`` lists the
    ``turn``, ``role``, ``reply_to`` and ``link`` of each message in the part, and ``text`` holds
    the rendered ChatML. Null roles are rendered as ``unknown``.
    """
    message = struct("position", "turn", "role", "reply_to", "link", "text")
    parts = threaded.groupBy("conv_id", _part_index(part_messages))
    return _render_chatml(parts.agg(collect_list(message).alias("messages")))


def thread_and_format_conversations(
    messages: DataFrame, min_passage_chars: int = 12, part_messages: int = 64
) -> DataFrame:
    """Combine :func:`thread_messages` and :func:`format_conversations` into one operation.

    The result is identical, including edge cases, with about half the shuffle volume. Texts of
    single-part conversations are shuffled directly to that part and paired with their positions
    there; only texts of longer conversations need a join to look up their part first.
    """
    messages = _add_message_digest(messages)
    positions = _compute_thread_positions(messages, min_passage_chars).select(
        "*", _part_index(part_messages)
    )
    multipart_ids = positions.filter(col("position") == part_messages).select("conv_id")
    texts = flag_possible_matches(_strip_quotes(messages), multipart_ids, "continued")
    part_texts = _null_safe_join(
        texts.filter("continued"),
        positions.select(*_MESSAGE_KEYS, "part"),
        _MESSAGE_KEYS,
    )
    part_texts = part_texts.unionByName(
        texts.filter("NOT continued").withColumn("part", lit(0))
    )

    contents = part_texts.select(
        "conv_id", "part", expr("struct(turn, digest, role, text) AS said")
    )
    position_struct = expr("struct(turn, digest, position, reply_to, link) AS place")
    combined = contents.unionByName(
        positions.select("conv_id", "part", position_struct), allowMissingColumns=True
    )
    # Both arrays have one entry per distinct message, so they align after sorting.
    zipped = zip_with(
        sort_array(collect_set("said")),
        sort_array(collect_list("place")),
        lambda msg, pos: struct(
            pos.position, msg.turn, msg.role, pos.reply_to, pos.link, msg.text
        ),
    )
    return _render_chatml(
        combined.groupBy("conv_id", "part").agg(zipped.alias("messages"))
    )


def _add_message_digest(messages: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    digest = xxhash64(col("role").isNull(), "role", text).alias("digest")
    return messages.select("conv_id", "turn", digest, "role", text.alias("text"))


def _compute_thread_positions(messages: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct message's ``position``, ``reply_to`` and ``link``, without its text."""
    ordered = OrderedGroups.sliced(
        messages.select(*_MESSAGE_KEYS).distinct(), ["conv_id"], _MESSAGE_KEYS[1:]
    )
    with Scratch() as scratch:
        measures = {"number": running_sum(lit(1)), "before": previous(struct("turn"))}
        numbered = scratch.store(ordered.measure(**measures).rows)
        quoted = scratch.store(
            _find_quoted_messages(messages, numbered, min_chars, scratch)
        )
        replies = scratch.advance(_resolve_parents(numbered, quoted))
        positioned = lookup_join(
            replies,
            _compute_tree_positions(replies, scratch),
            _MESSAGE_NUMBER_KEYS,
            match_nulls=True,
        )
        position = coalesce("position", col("number") - 1).alias("position")
        return scratch.keep(
            positioned.select(*_MESSAGE_KEYS, position, "reply_to", "link")
        )


def _strip_quotes(messages: DataFrame) -> DataFrame:
    unquoted = regexp_replace(
        "text",
        f"(?md)({_CODE_BLOCK_PATTERN})|{_ATTRIBUTION_PATTERN}|{_QUOTED_LINE_PATTERN}",
        "$1",
    )
    trimmed = btrim(unquoted, lit(" \t\r\n"))
    return messages.withColumn(
        "text", when(_has_quotes(), trimmed).otherwise(col("text"))
    )


def _part_index(part_messages: int) -> Column:
    if part_messages < 1:
        raise ValueError("a part must hold at least one message")
    return expr(f"position div {part_messages}").alias("part")


def _render_chatml(parts: DataFrame) -> DataFrame:
    """Render each part's ``messages`` as ChatML. Position must be the first struct field."""

    def extract_metadata(message: Column) -> Column:
        return message.dropFields("position", "text")

    def render_message(message: Column) -> Column:
        header = concat(lit("<|im_start|>"), coalesce(message.role, lit("unknown")))
        return concat(header, lit("\n"), message.text, lit("<|im_end|>\n"))

    return parts.withColumn("messages", sort_array("messages")).select(
        "conv_id",
        "part",
        transform("messages", extract_metadata).alias("messages"),
        array_join(transform("messages", render_message), "").alias("text"),
    )


def _has_quotes() -> Column:
    return col("text").contains(">") & col("text").rlike(f"(?md){_QUOTED_LINE_PATTERN}")


def _extract_passages(
    messages: DataFrame, depth_filter: Column, min_chars: int
) -> DataFrame:
    """Return the ``passage`` hash and ``chars`` length of passages matching ``depth_filter``."""
    prose = regexp_replace("text", f"(?md){_CODE_BLOCK_PATTERN}", "")
    compacted = regexp_replace(prose, r"(?md)(?:^|\G)[ \t]*>", ">")
    block = explode(regexp_extract_all(compacted, lit(_QUOTE_BLOCK_PATTERN), 0))
    blocks = messages.select(*_MESSAGE_KEYS, block.alias("block")).select(
        *_MESSAGE_KEYS,
        length(regexp_extract("block", "^>*", 0)).alias("depth"),
        lower(regexp_replace("block", "(?md)^>+", "")).alias("body"),
    )
    segments = array_union(split("body", _SENTENCE_BREAK_PATTERN), split("body", "\n"))
    normalized = transform(
        segments, lambda segment: trim(regexp_replace(segment, r"[^\p{L}\p{N}]+", " "))
    )
    words = explode(array_distinct(normalized)).alias("words")
    passages = blocks.filter(depth_filter).select(*_MESSAGE_KEYS, "depth", words)
    passage_columns = {"passage": xxhash64("words"), "chars": length("words")}
    return (
        passages.withColumns(passage_columns)
        .filter(col("chars") >= min_chars)
        .drop("words")
    )


def _find_quoted_messages(
    messages: DataFrame, numbered: DataFrame, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Return the number and turn of the most-quoted ``original`` per message and ``depth``."""
    messages_with_quotes = messages.filter(_has_quotes())
    quotes = scratch.store(
        _extract_passages(messages_with_quotes, col("depth") > 0, min_chars).distinct()
    )
    conversation_ids = scratch.store(quotes.select("conv_id").distinct())
    candidates = filter_by_keys(messages, conversation_ids)
    originals = (
        _extract_passages(candidates, col("depth") == 0, min_chars)
        .groupBy("conv_id", "passage")
        .agg(F.min(struct("turn", "digest")).alias("source"))
    )
    matched = (
        lookup_join(
            quotes, originals, ["conv_id", "passage"], "inner", match_nulls=True
        )
        .filter(col("source") < struct("turn", "digest"))
        .groupBy(*_MESSAGE_KEYS, "depth", "source")
        .agg(F.sum("chars").alias("chars"))
        .groupBy(*_MESSAGE_KEYS, "depth")
        .agg(F.max(struct("chars", "source"))["source"].alias("source"))
    )
    sources = numbered.select(
        "conv_id",
        struct("turn", "digest").alias("source"),
        struct("number", "turn").alias("original"),
    )
    resolved = lookup_join(
        matched, sources, ["conv_id", "source"], "inner", match_nulls=True
    )
    return _null_safe_join(resolved, numbered, _MESSAGE_KEYS).select(
        *_MESSAGE_NUMBER_KEYS, "depth", "original"
    )


def _resolve_parents(numbered: DataFrame, quoted: DataFrame) -> DataFrame:
    """Return each message with its ``parent`` number, the parent's turn and the link type."""

    def build_candidates(
        rows: DataFrame, number_col: str, rank: Column, link: str
    ) -> DataFrame:
        candidate = struct(rank.alias("rank"), "original.*", lit(link).alias("link"))
        return rows.select(
            "conv_id", col(number_col).alias("number"), candidate.alias("offer")
        )

    outer_quotes = quoted.select(
        *_MESSAGE_NUMBER_KEYS, expr("depth + 1 AS depth"), expr("original AS quoting")
    )
    nested_quotes = _null_safe_join(
        quoted, outer_quotes, [*_MESSAGE_NUMBER_KEYS, "depth"]
    ).filter("original < quoting")
    best_candidates = (
        build_candidates(quoted, "number", 1 / col("depth"), "quote")
        .union(build_candidates(nested_quotes, "quoting.number", lit(0.0), "nested"))
        .groupBy(*_MESSAGE_NUMBER_KEYS)
        .agg(F.max("offer").alias("offer"))
    )
    fallback_link = when(col("number") > 1, lit("previous"))
    reply_to = when(isnull("offer"), col("before.turn")).otherwise(col("offer.turn"))
    return lookup_join(
        numbered, best_candidates, _MESSAGE_NUMBER_KEYS, match_nulls=True
    ).select(
        *_MESSAGE_KEYS,
        "number",
        coalesce("offer.number", col("number") - 1).alias("parent"),
        reply_to.alias("reply_to"),
        coalesce("offer.link", fallback_link).alias("link"),
    )


def _compute_tree_positions(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the preorder ``position`` of each message in conversations with branching replies.

    An Euler tour of the tree enters message ``n`` at step ``n`` and exits it at step ``-n``. Each
    step stores its predecessor in ``behind``, or 0 at the start. Pointer jumping then counts the
    messages entered up to each step in a logarithmic number of joins.
    """
    branching_ids = replies.filter("parent != number - 1").select("conv_id").distinct()
    trees = lookup_join(replies, branching_ids, "conv_id", "semi", match_nulls=True)
    trees = scratch.store(trees.select(*_MESSAGE_NUMBER_KEYS, "parent"))
    max_messages = trees.agg(F.max("number")).first()[0]
    if max_messages is None:
        return trees.withColumnRenamed("parent", "position")
    siblings = OrderedGroups.sliced(trees, ["conv_id", "parent"], ["number"])
    entry_steps = siblings.measure(elder=previous("number")).rows.selectExpr(
        "conv_id",
        "number AS step",
        "coalesce(-elder, parent) AS behind",
        "1L AS entered",
    )
    edges = trees.select(
        *_MESSAGE_NUMBER_KEYS, explode(array("number", "parent")).alias("head")
    )
    exit_steps = (
        edges.filter("head > 0")
        .groupBy("conv_id", "head")
        .agg(F.max("number").alias("youngest"))
        .selectExpr("conv_id", "-head", "if(youngest = head, head, -youngest)", "0L")
    )
    steps = scratch.store(entry_steps.union(exit_steps))
    finished = []
    for _ in range((2 * max_messages).bit_length()):
        finished.append(steps.filter("behind = 0"))
        all_steps = reduce(DataFrame.union, finished[:-1], steps)
        predecessors = all_steps.toDF("conv_id", "behind", "further", "more")
        pending = steps.filter("behind != 0")
        joined = lookup_join(
            pending, predecessors, ["conv_id", "behind"], "inner", match_nulls=True
        )
        steps = scratch.store(
            joined.selectExpr(
                "conv_id", "step", "further AS behind", "entered + more AS entered"
            )
        )
    ranked_entries = reduce(DataFrame.union, finished, steps).filter("step > 0")
    return ranked_entries.selectExpr(
        "conv_id", "step AS number", "entered - 1 AS position"
    )


def _null_safe_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return lookup_join(rows, table, keys, "inner", match_nulls=True)
