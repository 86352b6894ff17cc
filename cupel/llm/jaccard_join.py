"""Near-duplicate document clustering with an exact prefix-filter Jaccard join on word shingles.

When shingles are sorted by ascending frequency, two similar sets must share a token in their
prefixes. Only such sets become a candidate pair, which must then pass the length, positional and
suffix filters (Xiao, Wang, Lin and Yu, 2008) before its overlap is computed. Pairs already in the
same connected component are never generated, so a large cluster of near duplicates costs about
one comparison per member.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cupel.functions.columns import fingerprint
from cupel.llm.clusters import assign_component_ids
from cupel.llm.recurrence import HashedPieces, find_duplicate_pieces
from cupel.llm.words import (
    Words,
    counts_to_offsets,
    unique_per_group,
    enumerate_groups,
    hash_sequences,
)
from cupel.llm.workers import to_list_array, to_struct_array, make_text_udf, text_of
from cupel.operators.components import connected_components
from cupel.operators.joins import filter_by_keys, lookup_join, tiled_join
from cupel.sources.scratch import Scratch

# The remaining pairs are enumerated once there are at most this many per prefix entry. Until then,
# pivot rounds continue while they at least halve the pair count. This only affects performance.
PAIRS_PER_ENTRY = 20
SUFFIX_FILTER_DEPTH = 2

# A token packs a shingle's log-scale frequency bucket (four per doubling) above 56 bits of its
# hash, so sorting tokens numerically puts the rarest first.
_HASH_BITS = 56
_STEPS_PER_DOUBLING = 4
_TOP_STEP = 127


def find_near_duplicate_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Label each document with the minimum ``doc_id`` in its component of the similarity graph.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains its
    distinct ``shingle_words``-grams, or a single shingle of all its words if it is shorter.
    Two documents are linked if their Jaccard similarity is greater than or equal to ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``. Null or blank
    texts have no shingles and match nothing, and long texts are not truncated. Only the text is
    compared, so duplicate rows match each other. Null ids are preserved but never used as the id
    of a component that has a non-null one. Empty input produces an empty result.
    """
    texts = docs.select("doc_id", "text")
    members, linked = _link_documents(
        texts, _Shingler(shingle_words), _JaccardBounds.at(threshold)
    )
    content_doc_ids = members.dropna(subset="content").select("content", "doc_id")
    candidate_ids = linked.select("content", "component_id").union(content_doc_ids)
    min_ids = candidate_ids.groupBy("content").agg(F.min("component_id").alias("least"))
    return lookup_join(members, min_ids, "content").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("least", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one full row per cluster found by :func:`find_near_duplicate_documents`.

    The row with the minimum ``doc_id`` is kept, with nulls last and ties broken by row hash.
    Identical rows are also deduplicated. Rows with null or blank text belong to no cluster, so
    they are all kept.
    """
    members, linked = _link_documents(
        docs, _Shingler(shingle_words), _JaccardBounds.at(threshold)
    )
    candidates = lookup_join(
        members, linked.filter("NOT leads").select("content"), "content", "anti"
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row_hash")
    blank_text_key = when(isnull("content"), sort_key)
    groups = candidates.groupBy("content", blank_text_key).agg(
        F.min(sort_key).alias("best"), F.count("*")
    )
    num_copies = when(isnull("content"), col("count(1)")).otherwise(1)
    representatives = groups.select("best.row_hash", num_copies.alias("copies"))
    distinct_rows = docs.select(
        _row_hash(docs), struct("*").alias("row")
    ).dropDuplicates(["row_hash"])
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        distinct_rows.join(representatives, "row_hash")
        .select("row", copy_index)
        .select("row.*")
    )


def difference_bound(a: np.ndarray, b: np.ndarray, allowed: int, depth: int) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets (suffix filter).

    Both sets are split at the median token of ``b``. On each side of the split, they differ by at
    least the difference in their sizes. Recursion stops early once the bound exceeds ``allowed``.
    """
    if not depth or not len(a) or not len(b):
        return abs(len(a) - len(b))
    middle = len(b) // 2
    split = int(a.searchsorted(b[middle]))
    shared = int(split < len(a) and a[split] == b[middle])
    right_a = a[split + shared :]
    right_b = b[middle + 1 :]
    right_diff = abs(len(right_a) - len(right_b)) + 1 - shared
    left_diff = abs(split - middle)
    if left_diff + right_diff <= allowed:
        left_diff = difference_bound(
            a[:split], b[:middle], allowed - right_diff, depth - 1
        )
    if left_diff + right_diff <= allowed:
        right_diff = (
            1
            - shared
            + difference_bound(right_a, right_b, allowed - left_diff, depth - 1)
        )
    return left_diff + right_diff


@dataclass(frozen=True)
class _Shingler:
    length: int

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size and 128-bit fingerprint (null for an empty set)."""
        shingles, bounds = self._shingles(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end]) if start < end else None
            for start, end in pairwise(bounds.tolist())
        ]
        return to_struct_array(
            size=np.diff(bounds), content=pa.array(fingerprints, pa.binary())
        )

    def pieces(self, docs: pa.RecordBatch) -> HashedPieces:
        shingles, bounds = self._shingles(docs["text"])
        return HashedPieces(
            shingles, docs.select(["doc_id"]).take(enumerate_groups(np.diff(bounds))[0])
        )

    def sets(self, texts: pa.Array, fingerprints: pa.Array) -> pa.Array:
        """Return each text's shingle set, or null if it does not match the given fingerprint."""
        shingles, bounds = self._shingles(texts)
        rows = [
            row if xxhash.xxh3_128_digest(shingles[start:end]) == expected else None
            for row, (start, end, expected) in enumerate(
                zip(bounds, bounds[1:], fingerprints.tolist())
            )
        ]
        return to_list_array(bounds, shingles.view(np.int64)).take(
            pa.array(rows, pa.int32())
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.length + 1, np.minimum(words.counts, 1))
        rows, offsets = enumerate_groups(counts)
        starts = words.firsts[rows] + offsets
        ends = np.minimum(starts + self.length, words.firsts[rows + 1])
        hashes = hash_sequences(words.hashes(), starts, ends)
        shingles, _, bounds = unique_per_group(hashes, counts_to_offsets(counts))
        return shingles, bounds


@dataclass(frozen=True)
class _JaccardBounds:
    """Size and overlap bounds implied by a Jaccard threshold, in exact integer arithmetic."""

    threshold: Fraction

    @classmethod
    def at(cls, threshold: float) -> _JaccardBounds:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1: {threshold}"
            )
        return cls(Fraction(threshold).limit_denominator())

    def is_most_of(self, overlap: Column, size: Column) -> Column:
        """Check that ``overlap`` meets the minimum a set of ``size`` needs to match any set."""
        return overlap * self.threshold.denominator >= size * self.threshold.numerator

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check that ``overlap`` meets the threshold for two sets of combined ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def may_link(self, a: str, b: str) -> Column:
        """Apply the length and positional filters to two prefix entries for the same token."""
        sizes = col(f"{a}.size"), col(f"{b}.size")
        length_filter = self.is_most_of(least(*sizes), greatest(*sizes))
        return length_filter & self.suffices(
            least(f"{a}.rest", f"{b}.rest"), sizes[0] + sizes[1]
        )

    def verify(
        self, a_sets: pa.Array, b_sets: pa.Array, total_sizes: pa.Array
    ) -> pa.Array:
        """Check each pair's similarity with the suffix filter, then with the exact overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()

        def is_similar(a: np.ndarray, b: np.ndarray, size: int) -> bool:
            min_overlap = -(-size * numerator // (numerator + denominator))
            allowed = len(a) + len(b) - 2 * min_overlap
            if difference_bound(a, b, allowed, SUFFIX_FILTER_DEPTH) > allowed:
                return False
            return (
                np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
                >= min_overlap
            )

        sets = (column.to_numpy(zero_copy_only=False) for column in (a_sets, b_sets))
        return pa.array(np.fromiter(map(is_similar, *sets, total_sizes.tolist()), bool))


def _row_hash(docs: DataFrame) -> Column:
    """Hash each row to a string. A stored struct changes type on read, which forces a shuffle."""
    return fingerprint(docs.columns).cast("string").alias("row_hash")


def _link_documents(
    docs: DataFrame, shingler: _Shingler, bounds: _JaccardBounds
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set ``size`` and ``content`` fingerprint, and the linked fingerprints."""
    describe_udf = make_text_udf(
        docs.sparkSession, shingler.describe, "size long, content binary"
    )
    fingerprinted = docs.select(
        "doc_id", _row_hash(docs), describe_udf(text_of()).alias("set")
    )
    docs = docs.select("doc_id", text_of().alias("text"))
    with Scratch() as scratch:
        members = scratch.keep(fingerprinted.select("doc_id", "row_hash", "set.*"))
        candidates = scratch.store(
            _find_candidate_sets(docs, members, shingler, bounds)
        )
        sets = _build_frequency_ordered_sets(
            docs, candidates, shingler, bounds, scratch
        )
        return members, scratch.keep(
            assign_component_ids(candidates, _find_components(sets, bounds, scratch))
        )


def _find_candidate_sets(
    docs: DataFrame, members: DataFrame, shingler: _Shingler, bounds: _JaccardBounds
) -> DataFrame:
    """Return the distinct sets with a shared shingle in their prefix, each with a ``node`` id.

    Shingles that occur in only one document sort first and cannot match. In most documents they
    fill the entire prefix, so the document is pruned before any pairs are generated.
    """
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    duplicates = find_duplicate_pieces(
        docs, shingler.pieces, docs.select("doc_id").schema, total_shingles
    )
    shared_counts = duplicates.groupBy(col("doc_id").alias("first_id")).agg(
        F.count("*").alias("shared")
    )
    by_content = members.dropna(subset="content").groupBy("content", "size")
    distinct_sets = by_content.agg(F.min("doc_id").alias("first_id"))
    return (
        lookup_join(distinct_sets, shared_counts, "first_id", "inner", match_nulls=True)
        .filter(bounds.is_most_of(col("shared"), col("size")))
        .select(
            "content", "first_id", "size", monotonically_increasing_id().alias("node")
        )
    )


def _build_frequency_ordered_sets(
    docs: DataFrame,
    candidates: DataFrame,
    shingler: _Shingler,
    bounds: _JaccardBounds,
    scratch: Scratch,
) -> DataFrame:
    """Return each set's ``node``, ``size`` and sorted ``tokens``, omitting unshared shingles."""
    shingles_udf = make_text_udf(docs.sparkSession, shingler.sets, "array<long>")
    candidate_docs = filter_by_keys(
        docs, candidates.select(col("first_id").alias("doc_id"))
    )
    representatives = candidate_docs.join(candidates, expr("doc_id <=> first_id"))
    shingled = representatives.select(
        "node", "size", shingles_udf("text", "content").alias("shingles")
    )
    unordered = scratch.store(shingled)

    shingles = unordered.select("node", "size", explode("shingles").alias("shingle"))
    freq_bucket = least(floor(log2("count") * _STEPS_PER_DOUBLING), lit(_TOP_STEP))
    frequencies = (
        shingles.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", freq_bucket)
    )
    ranked = lookup_join(
        shingles, frequencies.toDF("shingle", "step"), "shingle", "inner"
    )
    token = shiftleft("step", _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    sets = (
        ranked.select("node", "size", token.alias("token"))
        .repartition("node")
        .groupBy("node", "size")
        .agg(sort_array(collect_set("token")).alias("tokens"))
        .filter(bounds.is_most_of(F.size("tokens").cast("long"), col("size")))
    )
    return scratch.replace(unordered, sets)


def _find_components(
    sets: DataFrame, bounds: _JaccardBounds, scratch: Scratch
) -> DataFrame:
    """Return the ``node`` and ``component`` of every linked set.

    Sets that share a prefix token are first compared with a single pivot set, which connects
    clusters of near duplicates. The remaining cross-component pairs are compared exhaustively.
    """
    entries = scratch.store(_build_prefix_index(sets, bounds))
    # Pick a central pivot: the largest fraction of tokens remaining means the fewest rare tokens.
    pairs = scratch.store(
        _build_pivot_pairs(entries, -col("rest") / col("size"), bounds)
    )
    components = connected_components(_verified(pairs, sets, bounds))
    checked_pairs = pairs
    prev_num_pairs = float("inf")
    for iteration in count():
        entries = scratch.replace(entries, _labelled(entries, components))
        tokens = scratch.store(_find_cross_component_tokens(entries))
        num_pairs, num_entries = tokens.agg(F.sum("pairs"), F.sum("entries")).first()
        if not num_pairs:
            return components
        entries = scratch.replace(
            entries, lookup_join(entries, tokens, "token", "inner")
        )
        is_final = (
            num_pairs <= PAIRS_PER_ENTRY * num_entries or 2 * num_pairs > prev_num_pairs
        )
        random_key = xxhash64("node", lit(iteration))
        candidates = (
            _find_cross_component_pairs(entries, bounds)
            if is_final
            else _build_pivot_pairs(entries, random_key, bounds)
        )
        pairs = scratch.store(candidates.join(checked_pairs, ["a", "b"], "anti"))
        edges = scratch.store(_verified(pairs, sets, bounds))
        if edges.count():
            components = connected_components(edges.union(components))
        if is_final:
            return components
        checked_pairs = checked_pairs.union(pairs)
        prev_num_pairs = num_pairs


def _build_prefix_index(sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return one row per set and prefix token; ``rest`` counts the tokens from there to the end.

    The smaller set of a similar pair must have a match within an even shorter prefix, whose
    entries are flagged as ``indexed``. Each set starts in its own ``component``.
    """
    numerator, denominator = bounds.threshold.as_integer_ratio()
    prefix_length = expr(
        f"int(size(tokens) + 1 - (size * {numerator} + {denominator - 1}) div {denominator})"
    )
    entries = sets.select(
        "node",
        "size",
        F.size("tokens").cast("long").alias("shared"),
        posexplode(F.slice("tokens", 1, prefix_length)).alias("position", "token"),
    ).withColumn("rest", col("shared") - col("position"))
    indexed = bounds.suffices(col("rest"), 2 * col("size")).alias("indexed")
    component = col("node").alias("component")
    return entries.select("token", "node", "size", "rest", indexed, component)


def _labelled(entries: DataFrame, components: DataFrame) -> DataFrame:
    unlabelled = entries.select("token", "node", "size", "rest", "indexed")
    labelled = lookup_join(unlabelled, components, "node")
    return labelled.withColumn("component", coalesce("component", "node"))


def _entry_struct() -> Column:
    return struct("size", "node", "rest", "component")


def _build_pivot_pairs(
    entries: DataFrame, sort_key: Column, bounds: _JaccardBounds
) -> DataFrame:
    """Pair each token's entries with its pivot, the indexed entry with the lowest ``sort_key``."""
    pivot = F.min(struct(sort_key, _entry_struct().alias("entry")))["entry"]
    pivots = entries.filter("indexed").groupBy("token").agg(pivot.alias("pivot"))
    joined = lookup_join(
        entries.select("token", _entry_struct().alias("other")),
        pivots,
        "token",
        "inner",
    )
    return _filter_candidate_pairs(joined, "pivot", "other", bounds)


def _find_cross_component_tokens(entries: DataFrame) -> DataFrame:
    """Find tokens that span components, with counts inside and outside the largest (``major``)."""
    component_counts = entries.groupBy("token", "component").agg(
        F.count("*").alias("entries"), count_if("indexed").alias("indexed")
    )
    tokens = component_counts.groupBy("token").agg(
        F.sum("entries").alias("entries"),
        F.sum("indexed").alias("all_indexed"),
        F.max(struct("entries", "component", "indexed")).alias("major"),
    )
    minor_counts = {
        "minor_entries": col("entries") - col("major.entries"),
        "minor_indexed": col("all_indexed") - col("major.indexed"),
    }
    pairs = expr(
        "double(minor_indexed) * (entries - 1) + double(major.indexed) * minor_entries"
    )
    return (
        tokens.withColumns(minor_counts).withColumn("pairs", pairs).filter("pairs > 0")
    )


def _find_cross_component_pairs(
    entries: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Generate all cross-component candidate pairs, joining in tiles of bounded size.

    Indexed entries in a token's largest component use a separate join key that matches only
    entries outside it, so pairs within that component are never generated.
    """
    in_major = col("component") == col("major.component")

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            expr("if(with_major, ~token, token)").alias("key"),
            expr("if(with_major, major.indexed, minor_indexed)").alias("smaller_rows"),
            expr("if(with_major, minor_entries, entries)").alias("larger_rows"),
            _entry_struct().alias(alias),
        ).filter("smaller_rows > 0")

    with_major_flags = when(in_major, lit([False])).otherwise(lit([False, True]))
    smaller = build_join_side(
        entries.filter("indexed").withColumn("with_major", in_major), "smaller"
    )
    larger = build_join_side(
        entries.withColumn("with_major", explode(with_major_flags)), "larger"
    )
    joined = tiled_join(smaller, larger, "key", "smaller_rows", "larger_rows")
    return _filter_candidate_pairs(
        joined.filter("smaller < larger"), "smaller", "larger", bounds
    )


def _filter_candidate_pairs(
    joined: DataFrame, left: str, right: str, bounds: _JaccardBounds
) -> DataFrame:
    """Return distinct cross-component pairs ``a < b`` passing the length and positional filters."""
    is_cross_component = col(f"{left}.component") != col(f"{right}.component")
    nodes = f"{left}.node", f"{right}.node"
    candidates = joined.filter(is_cross_component & bounds.may_link(left, right))
    return candidates.select(
        least(*nodes).alias("a"), greatest(*nodes).alias("b")
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold."""

    @arrow_udf("boolean")
    def is_similar(a: pa.Array, b: pa.Array, total_sizes: pa.Array) -> pa.Array:
        return bounds.verify(a, b, total_sizes)

    for side in "ab":
        pairs = lookup_join(
            pairs, sets.toDF(side, f"{side}_size", f"{side}_tokens"), side, "inner"
        )
    total_sizes = col("a_size") + col("b_size")
    is_match = is_similar.asNondeterministic()("a_tokens", "b_tokens", total_sizes)
    return (
        pairs.select("a", "b", is_match.alias("similar"))
        .filter("similar")
        .select("a", "b")
    )
