"""A factorisation machine for binary classification over sparse features (Rendle, 2010).

It is trained on all examples by iterative parameter mixing (McDonald, Hall and Mann, 2010): each
task trains a copy of the model on one shard, and Spark averages the resulting parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, size

from cupel.llm.words import counts_to_offsets, enumerate_groups
from cupel.llm.workers import distribute_package
from cupel.sources.scratch import Scratch


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format. Row ``i`` starts at ``bounds[i]`` and must not be empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Return the rows at the given indices, in that order."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        row_idx, offsets = enumerate_groups(sizes)
        entries = self.bounds[rows][row_idx] + offsets
        return SparseRows(
            counts_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum each row's entries along the last axis."""
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class Training:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss and for parameter mixing."""

    rank: int = 8
    mixings: int = 2
    steps: int = 300
    """Number of mini-batches per shard in each mixing round."""
    batch_rows: int = 64
    shard_entries: int = 1_500_000
    """Approximate number of non-zero feature values per task."""
    learning_rate: float = 0.3
    weight_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Per-feature weights and latent factors, whose dot products model pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    """One row per latent dimension, one column per feature."""

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int, training: Training = Training()
    ) -> FactorizationMachine:
        """Train on materialised rows with a 0/1 ``label`` and ``features`` and ``values`` arrays.

        The reproducible random ``draw`` column determines each row's shard and its order within it.
        Only the model is collected to the driver. With empty input, every probability is 0.5.
        """
        totals = examples.agg(
            count("*"), F.sum("label"), F.sum(size("features"))
        ).first()
        n_rows, n_positives, n_entries = (total or 0 for total in totals)
        n_shards = max(1, math.ceil(n_entries / training.shard_entries))
        sharded = examples.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        sharded = sharded.repartitionById(n_shards, col("shard"))

        bias = math.log((n_positives + 1) / (n_rows - n_positives + 1))
        factors = np.random.default_rng(training.seed).normal(
            0, 0.02, (training.rank, n_features)
        )
        model = cls(bias, np.zeros(n_features), factors)
        for round_no in range(training.mixings):
            model = model._mixed(sharded, training, round_no)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict each row's probability of label 1, in time linear in its number of entries."""
        return self._forward(rows)[0]

    def _mixed(
        self, sharded: DataFrame, training: Training, round_no: int
    ) -> FactorizationMachine:
        """Train per shard, then average each feature's parameters over the shards containing it.

        Features that appear in no shard get all-zero parameters.
        """
        distribute_package(sharded.sparkSession)
        broadcast_model = sharded.sparkSession.sparkContext.broadcast(self)
        columns = [f"parameter_{i}" for i in range(1 + training.rank)]

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            rows = SparseRows(
                counts_to_offsets(pc.list_value_length(shard["features"]).to_numpy()),
                *(
                    pc.list_flatten(shard[name]).to_numpy()
                    for name in ("features", "values")
                ),
            )
            rng = np.random.default_rng([training.seed, round_no])
            params = broadcast_model.value._descend(
                rows, shard["label"].to_numpy(), training, rng
            )
            seen = np.flatnonzero(np.bincount(rows.features))
            return pa.table([seen, *params.take(seen, axis=1)], ["feature", *columns])

        schema = ", ".join(["feature long", *(f"{name} double" for name in columns)])
        trained = sharded.groupBy("shard").applyInArrow(train_shard, schema)
        with Scratch() as scratch:
            seen, *means = (
                scratch.store(trained.groupBy("feature").avg(*columns))
                .toArrow()
                .columns
            )
        params = np.zeros((len(columns), len(self.weights)))
        params[:, seen.to_numpy()] = [mean.to_numpy() for mean in means]
        return FactorizationMachine(self.bias, params[0], params[1:])

    def _descend(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        training: Training,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run AdaGrad on one shard and return the weights (first row) stacked on the factors."""
        params = np.vstack([self.weights, self.factors])
        model = FactorizationMachine(self.bias, params[0], params[1:])
        accumulator = np.full(params.shape, 0.01)
        for _ in range(training.steps):
            batch_idx = rng.integers(len(labels), size=training.batch_rows)
            feature_ids, gradient = model._gradient(
                rows.take(batch_idx), labels[batch_idx]
            )
            gradient += training.weight_decay * params[:, feature_ids]
            accumulator[:, feature_ids] = sum_squares = (
                accumulator[:, feature_ids] + gradient**2
            )
            params[:, feature_ids] -= (
                training.learning_rate * gradient / np.sqrt(sum_squares)
            )
        return params

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows' feature ids and their mean loss gradients (weights, then factors)."""
        probabilities, scaled, sums = self._forward(rows)
        sizes = np.diff(rows.bounds)
        weight_grads = (
            np.repeat((probabilities - labels) / len(labels), sizes) * rows.values
        )
        factor_grads = weight_grads * (np.repeat(sums, sizes, axis=1) - scaled)
        features, inverse = np.unique(rows.features, return_inverse=True)
        return features, np.array(
            [np.bincount(inverse, g) for g in (weight_grads, *factor_grads)]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return probabilities, scaled factors and their per-row sums.

        The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2.
        """
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(scaled)
        interactions = (sums**2 - rows.sums(scaled**2)).sum(axis=0) / 2
        logits = (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled, sums
