"""Cluster near-duplicate embeddings using LSH, exact cosine similarity and connected components.

Each of several tables hashes a vector by the signs of its random hyperplane projections
(Charikar, 2002). Only these sign bits, the *sketch*, are shuffled to every table. The full vector
is joined only to the few buckets where it first collides with a similar sketch, and is compared
there with one matrix product. This emits a link count and at most one edge per vector, so pairs
are never materialised as rows.

Skewed buckets are split into tiles of bounded size. The usual cause of skew, a very large group of
near duplicates, needs no pairwise comparisons: vectors within half the threshold angle of a common
centre, a *ball*, are all linked by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cupel.functions.columns import fingerprint
from cupel.llm.clusters import assign_component_ids
from cupel.llm.words import as_binary, to_byte_buffer, mix64
from cupel.llm.workers import to_list_array, to_struct_array, distribute_package
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.skew import get_shuffle_partitions
from cupel.sources.scratch import Scratch

# The signature length is chosen so that a bucket holds about BUCKET_ROWS unrelated vectors.
BUCKET_ROWS, MIN_BITS = 64, 8
BLOCK_ROWS = 256
# Sign bits or vector elements compared per call, and the number of tables shuffled per pass.
SHARD_SIGNS = 32_000_000
SHARD_VALUES = 4_000_000
TABLES_PER_PASS = 8
# Sketch bits used to screen candidates, and the fraction of the miss rate budgeted for screening.
SCREEN_BITS, SCREEN_MISS_SHARE = 256, 0.001
# Only the largest skewed buckets get a ball. Vectors in the others are compared exactly in tiles.
MAX_BALLS = 512

_ROUNDING_MARGIN = 1e-9
_TILE_KEYS = ["table_no", "bucket", "low", "high"]


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, miss_rate: float = 0.001, seed: int = 0
) -> DataFrame:
    """Link ``embedding`` vectors with the same ``label`` and cosine similarity >= ``threshold``.

    Similarities are computed in double precision, and no pair below the threshold is linked. Enough
    tables are used that a pair exactly at the threshold is missed with probability ``miss_rate``.
    Closer pairs are missed far less often, and identical vectors are never missed.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether that is the
    row's own id). A row has no links if its label is null, or its vector is null, empty or zero or
    has a null or non-finite element. Vectors of different dimensions never link, and duplicate rows
    link to each other. Null ids are preserved but never identify a component that has a non-null
    id. Empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError(
            "the threshold and the miss rate must lie strictly between 0 and 1"
        )
    distribute_package(vectors.sparkSession)
    content = when(_is_valid_embedding(), fingerprint(["label", "embedding"])).alias(
        "content"
    )
    fingerprinted = vectors.select("vec_id", "label", "embedding", content)
    with Scratch() as scratch:
        distinct = scratch.store(
            fingerprinted.dropna(subset="content")
            .groupBy("content", "label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
            .withColumn("length", size("embedding"))
            .withColumn("space", xxhash64("label", "length"))
        )
        links = _find_links(distinct, threshold, miss_rate, seed, scratch)
        components = connected_components(links.select(col("node").alias("a"), "b"))
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        assignments = scratch.keep(
            distinct.join(link_counts, "node", "left")
            .join(assign_component_ids(distinct, components), "content", "left")
            .select(
                "content",
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("component_id", "first_id").alias("component_id"),
            )
        )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        fingerprinted.select("vec_id", "content"), assignments, "content"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH with ``count`` hash tables, each using ``bits`` random hyperplanes through the origin.

    Two sketches are similar if the Hamming distance over their first ``SCREEN_BITS`` bits is at
    most ``max_flips``.
    """

    count: int
    bits: int
    max_flips: int
    seed: int

    @classmethod
    def sized(
        cls, rows: int, threshold: float, miss_rate: float, seed: int
    ) -> HyperplaneLsh:
        """Size the tables for up to ``rows`` comparable vectors, keeping the miss rate constant."""
        bits = max(MIN_BITS, (rows // BUCKET_ROWS).bit_length())
        p_flip = math.acos(threshold) / math.pi
        p_screen_miss = miss_rate * SCREEN_MISS_SHARE
        count = math.ceil(
            math.log(miss_rate - p_screen_miss) / math.log1p(-((1 - p_flip) ** bits))
        )
        return cls(
            count, bits, _binomial_bound(SCREEN_BITS, p_flip, p_screen_miss), seed
        )

    @property
    def signs(self) -> int:
        """The sketch length in bits. A sketch starts with the concatenated table signatures."""
        return max(SCREEN_BITS, self.count * self.bits)

    def hashes(self, vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        """Return each vector's ``sketch`` and ``buckets``. Buckets are per table and space."""
        dims = pc.list_value_length(vectors).to_numpy()
        signs = np.zeros((len(vectors), self.signs), bool)
        for dim in np.unique(dims):
            planes = np.random.default_rng(self.seed).normal(size=(self.signs, dim))
            rows = np.flatnonzero(dims == dim)
            unit_vectors = _to_unit_vectors(vectors.take(rows))
            for start in range(0, self.signs, SCREEN_BITS):
                chunk = slice(start, start + SCREEN_BITS)
                signs[rows, chunk] = unit_vectors @ planes[chunk].T > 0
        sketches = np.packbits(signs, axis=1)
        offsets = np.arange(len(vectors) + 1)
        salts = spaces.to_numpy().view(np.uint64)[:, None] + np.arange(
            self.count, dtype=np.uint64
        )
        buckets = mix64(mix64(salts) + self.signatures(sketches, self.count))
        return to_struct_array(
            sketch=as_binary(sketches.ravel(), offsets * sketches.shape[1]),
            buckets=to_list_array(offsets * self.count, buckets.view(np.int64).ravel()),
        )

    def signatures(self, sketches: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each packed sketch's integer signatures for the first ``n_tables`` tables."""
        signs = np.unpackbits(sketches, axis=1)[:, : n_tables * self.bits]
        weights = 1 << np.arange(self.bits, dtype=np.uint64)
        return np.einsum(
            "rtb,b->rt", signs.reshape(len(sketches), n_tables, self.bits), weights
        )


def _binomial_bound(trials: int, p: float, tail_prob: float) -> int:
    """Return the smallest success count that is exceeded with probability at most ``tail_prob``."""
    for bound in range(trials, 0, -1):
        tail_prob -= math.comb(trials, bound) * p**bound * (1 - p) ** (trials - bound)
        if tail_prob < 0:
            return bound
    return 0


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_links(
    distinct: DataFrame, threshold: float, miss_rate: float, seed: int, scratch: Scratch
) -> DataFrame:
    """Return rows of a ``node``, a partial count of its ``links`` and a connected node ``b``."""
    space_counts = distinct.groupBy("space", "length").count()
    stats = space_counts.agg(F.max("count"), F.sum("count"), F.max("length")).first()
    max_space_rows, n_vectors, max_dim = (stat or 0 for stat in stats)
    lsh = HyperplaneLsh.sized(max_space_rows, threshold, miss_rate, seed)

    @arrow_udf("sketch binary, buckets array<long>")
    def hash_vectors(vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        return lsh.hashes(vectors, spaces)

    def verify(tiles: pa.Table) -> pa.Table:
        return _find_links_in_tiles(tiles, lsh, threshold)

    hashed = distinct.withColumn("hashes", hash_vectors("embedding", "space")).select(
        "*", "hashes.*"
    )
    point_cols = "node", "copies", "sketch", "buckets"
    points = scratch.store(
        hashed.select(*point_cols, lit(None).cast("int").alias("ball"))
    )
    if (ball_id := _assign_ball_id(points, hashed, threshold)) is not None:
        points = scratch.replace(
            points, hashed.select(*point_cols, ball_id.alias("ball"))
        )

    candidates = _screen_candidates(points, n_vectors, lsh, scratch)
    embeddings = distinct.select("node", "label", "embedding", "length", "copies")
    tiles = lookup_join(candidates, embeddings, "node", "inner")
    shards = _repartition_tiles(
        tiles, candidates.count() * max_dim / SHARD_VALUES
    ).groupBy("shard", "length")
    links = shards.applyInArrow(verify, "node long, links long, b long")
    return scratch.store(links.unionByName(_find_links_in_balls(points)))


def _screen_candidates(
    points: DataFrame, n_vectors: int, lsh: HyperplaneLsh, scratch: Scratch
) -> DataFrame:
    """Return the :func:`_build_tiles` rows, across all tables, that have a new sketch match."""

    def screen(tiles: pa.Table) -> pa.Table:
        return _find_candidates_in_tiles(tiles, lsh)

    skewed_buckets = scratch.store(_find_skewed_buckets(points))
    n_tiled = (
        skewed_buckets.agg(F.sum(col("size") * 2 * col("minor_blocks"))).first()[0] or 0
    )
    bits_per_pass = TABLES_PER_PASS * (n_vectors + n_tiled / lsh.count) * lsh.signs
    results = []
    for start in range(0, lsh.count, TABLES_PER_PASS):
        tiles = _build_tiles(
            points, skewed_buckets, range(start, start + TABLES_PER_PASS)
        )
        sharded = _repartition_tiles(tiles, bits_per_pass / SHARD_SIGNS)
        results.append(
            scratch.store(sharded.groupBy("shard").applyInArrow(screen, sharded.schema))
        )
    return reduce(DataFrame.unionByName, results)


def _repartition_tiles(tiles: DataFrame, min_shards: float) -> DataFrame:
    """Distribute tiles evenly across partitions, keeping each tile within one ``shard``."""
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    n_shards = n_partitions * max(1, math.ceil(min_shards / n_partitions))
    sharded = tiles.withColumn("shard", pmod(F.hash(*_TILE_KEYS), lit(n_shards)))
    return sharded.repartitionById(n_partitions, col("shard"))


def _assign_ball_id(
    points: DataFrame, vectors: DataFrame, threshold: float
) -> Column | None:
    """Return a column with the id of the first ball, if any, containing each row of ``vectors``.

    Ball centres are the centroids of skewed buckets. At most ``MAX_BALLS`` are collected and
    broadcast. Returns None if no bucket is skewed.
    """
    members = points.select(explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").count().filter(col("count") > BLOCK_ROWS)
    top_buckets = [
        row.bucket for row in sizes.orderBy(desc("count"), "bucket").take(MAX_BALLS)
    ]
    if not top_buckets:
        return None
    means = (
        vectors.select("space", "embedding", explode("buckets").alias("bucket"))
        .filter(col("bucket").isin(top_buckets))
        .select("bucket", "space", posexplode("embedding"))
        .groupBy("bucket", "space", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("bucket", "space")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"])
        .collect()
    )
    means.sort(key=lambda row: top_buckets.index(row.bucket))
    unit_means = [
        (space, _to_unit_vectors(pa.array([mean]))) for _, space, mean in means
    ]
    centroids = points.sparkSession.sparkContext.broadcast(unit_means)
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    @arrow_udf("int")
    def find_ball_id(vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        ball_ids = np.full(len(vectors), -1, np.int32)
        centroid_spaces = np.array([space for space, _ in centroids.value])
        for space in np.intersect1d(centroid_spaces, spaces):
            rows, in_space = (
                np.flatnonzero(spaces.to_numpy() == space),
                centroid_spaces == space,
            )
            matrix = np.vstack(
                [centroids.value[i][1] for i in np.flatnonzero(in_space)]
            )
            inside = _to_unit_vectors(vectors.take(rows)) @ matrix.T >= min_cosine
            ball_ids[rows] = np.where(
                inside.any(1), np.flatnonzero(in_space)[inside.argmax(1)], -1
            )
        return pa.array(ball_ids, mask=ball_ids < 0)

    return find_ball_id("embedding", "space")


def _find_links_in_balls(points: DataFrame) -> DataFrame:
    members = points.dropna(subset="ball").select("node", "copies", "ball")
    balls = members.groupBy("ball").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("b")
    )
    links = (col("rows") - col("copies")).alias("links")
    return lookup_join(members, broadcast(balls), "ball", "inner").select(
        "node", links, "b"
    )


def _find_skewed_buckets(points: DataFrame) -> DataFrame:
    """Return each skewed bucket's largest (``major``) ball and block counts in and outside it."""
    members = points.select("ball", explode("buckets").alias("bucket"))
    counts = members.groupBy("bucket", "ball").agg(F.count("*").alias("size"))
    ball = when(col("ball").isNotNull(), struct("size", "ball"))
    buckets = counts.groupBy("bucket").agg(
        F.sum("size").alias("size"), F.max(ball).alias("top")
    )
    major_rows = coalesce("top.size", lit(0))
    return buckets.filter(col("size") > BLOCK_ROWS).select(
        "bucket",
        "size",
        col("top.ball").alias("major"),
        ceil(major_rows / BLOCK_ROWS).alias("major_blocks"),
        ceil((col("size") - major_rows) / BLOCK_ROWS).alias("minor_blocks"),
    )


def _build_tiles(points: DataFrame, skewed: DataFrame, table_range: range) -> DataFrame:
    """Replicate each sketch to every block pair (``low``, ``high``) in which it is compared.

    A bucket without skew is a single block. The blocks of a major ball are numbered last and are
    not compared with each other.
    """
    members = points.select("*", posexplode("buckets").alias("table_no", "bucket"))
    members = members.filter(col("table_no").between(table_range[0], table_range[-1]))
    members = lookup_join(members, skewed, "bucket").fillna(
        {"minor_blocks": 1, "major_blocks": 0}
    )
    minor = col("minor_blocks")
    major = col("major_blocks")
    in_major = col("ball") == col("major")
    salt = xxhash64("node")
    block_cols = {
        "block": when(in_major, minor + pmod(salt, major)).otherwise(pmod(salt, minor)),
        "partners": when(in_major, minor).otherwise(minor + major),
    }
    partner = explode(sequence(lit(0), col("partners") - 1))
    exploded = (
        members.withColumns(block_cols)
        .filter("partners > 0")
        .withColumn("partner", partner)
    )
    return exploded.select(
        *("node", "sketch", "table_no", "bucket", "block"),
        coalesce("ball", -1 - col("node")).alias("ball"),
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )


def _find_candidates_in_tiles(rows: pa.Table, lsh: HyperplaneLsh) -> pa.Table:
    """Return the rows that collide with a similar sketch for the first time in their tile."""
    rows = rows.sort_by([(name, "ascending") for name in _TILE_KEYS])
    packed_bits = (
        _to_sketch_matrix(rows)[:, : SCREEN_BITS // 8].copy().view(np.uint64).T.copy()
    )

    def is_similar(tile: slice) -> np.ndarray:
        differing_bits = np.bitwise_count(
            packed_bits[:, tile, None] ^ packed_bits[:, None, tile]
        )
        return differing_bits.sum(axis=0, dtype=np.uint16) <= lsh.max_flips

    is_candidate = np.zeros(len(rows), bool)
    for tile, pairs in _iter_new_pairs(rows, _TILE_KEYS, lsh, is_similar):
        is_candidate[tile] = pairs.any(axis=1)
    return rows.filter(is_candidate)


def _find_links_in_tiles(
    rows: pa.Table, lsh: HyperplaneLsh, threshold: float
) -> pa.Table:
    """Link vectors of equal dimension by exact cosine similarity within each tile and label."""
    label_ids = rows["label"].combine_chunks().dictionary_encode().indices
    rows = rows.append_column("label_no", label_ids)
    keys = ["label_no", *_TILE_KEYS]
    rows = rows.sort_by([(name, "ascending") for name in [*keys, "node"]])
    unit_vectors = _to_unit_vectors(rows["embedding"])
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()

    def is_similar(tile: slice) -> np.ndarray:
        return unit_vectors[tile] @ unit_vectors[tile].T >= threshold

    links = np.zeros(len(rows), np.int64)
    roots = nodes.copy()
    for tile, adjacency in _iter_new_pairs(rows, keys, lsh, is_similar):
        links[tile], roots[tile] = (
            adjacency @ copies[tile],
            nodes[tile][_label_components(adjacency)],
        )
    return pa.table({"node": nodes, "links": links, "b": roots}).filter(links > 0)


def _iter_new_pairs(
    rows: pa.Table,
    keys: list[str],
    lsh: HyperplaneLsh,
    is_similar: Callable[[slice], np.ndarray],
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice, mask of new pairs) for each run of equal ``keys`` that has similar rows.

    A pair is counted only in the first table where it collides. Pairs within the same ball are
    counted separately and excluded here.
    """
    key_values = np.column_stack([rows[name].to_numpy() for name in keys])
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    sketches = _to_sketch_matrix(rows)
    table_numbers, ball_ids, blocks, low, high = (
        rows[name].to_numpy() for name in ("table_no", "ball", "block", "low", "high")
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(rows)]):
        tile = slice(start, end)
        pairs = is_similar(tile) & _pairwise_not_equal(ball_ids[tile])
        if not pairs.any():
            continue
        if low[start] != high[start]:
            pairs &= _pairwise_not_equal(blocks[tile])
        for signatures in lsh.signatures(sketches[tile], table_numbers[start]).T:
            pairs &= _pairwise_not_equal(signatures)
        yield tile, pairs & pairs.T


def _to_sketch_matrix(rows: pa.Table) -> np.ndarray:
    data, _ = to_byte_buffer(rows["sketch"].combine_chunks())
    return data.reshape(len(rows), -1)


def _pairwise_not_equal(values: np.ndarray) -> np.ndarray:
    return values[:, None] != values


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the minimum index in its component."""
    labels = np.arange(len(adjacency))
    while (
        (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = propagated[propagated]
    return labels


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
