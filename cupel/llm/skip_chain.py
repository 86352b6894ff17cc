"""A conditional random field with chain and skip edges (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word. The
graph has cycles, so both training and inference estimate marginals by loopy belief propagation.
All arrays have one row per label and one column per token or edge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Messages propagate one edge per pass. A fixed count keeps results independent of batching.
MESSAGE_PASSES = 5


@dataclass(frozen=True)
class TokenGraph:
    """Feature indices for each token, and the chain and skip edges between tokens."""

    features: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]
    """Per edge type, the earlier and later token of each edge. Tokens are unique on each side."""


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF with log potentials per (label, feature) and (edge type, label pair)."""

    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        shape: tuple[int, int],
        steps: int = 80,
        learning_rate: float = 0.4,
        weight_decay: float = 0.3,
    ) -> SkipChainCrf:
        """Train with RMSProp on one label per token. ``shape`` is (label count, feature count)."""
        targets = np.eye(shape[0])[:, labels]
        observed = np.array(
            [
                targets[:, endpoints[0]] @ targets[:, endpoints[1]].T
                for endpoints in graph.edges
            ]
        )
        model = cls(np.zeros(shape, np.float32), np.zeros(observed.shape, np.float32))
        parameters = model.weights, model.couplings
        accumulators = np.ones(shape), np.ones(observed.shape)
        for _ in range(steps):
            beliefs, cavities = model._propagate(graph)
            errors = np.tile(_softmax(beliefs) - targets, len(graph.features))
            gradients = (
                np.array(
                    [
                        np.bincount(graph.features.ravel(), row, shape[1])
                        for row in errors
                    ]
                ),
                np.array(list(map(_expected_pair_counts, model.couplings, cavities)))
                - observed,
            )
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient += weight_decay * parameter
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
                accumulator *= 0.9
                accumulator += 0.1
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(
        self, graph: TokenGraph
    ) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """Run loopy belief propagation and return the log beliefs and cavity distributions.

        A cavity distribution is an edge endpoint's belief excluding the other endpoint's message.
        """
        beliefs = sum(
            self.weights.take(features, axis=1) for features in graph.features
        )
        messages = [
            np.zeros((2, len(beliefs), endpoints.shape[1]), np.float32)
            for endpoints in graph.edges
        ]
        cavities = [[None, None] for _ in graph.edges]
        for _ in range(MESSAGE_PASSES):
            for edge_type, endpoints in enumerate(graph.edges):
                potentials = np.exp(self.couplings[edge_type])
                incoming = messages[edge_type]
                for sender, receiver, matrix in (
                    (0, 1, potentials.T),
                    (1, 0, potentials),
                ):
                    cavity = _softmax(
                        beliefs.take(endpoints[sender], axis=1) - incoming[sender]
                    )
                    message = np.log(matrix @ cavity)
                    for row, delta in zip(beliefs, message - incoming[receiver]):
                        row[endpoints[receiver]] += delta
                    incoming[receiver], cavities[edge_type][sender] = message, cavity
        return beliefs, cavities


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _expected_pair_counts(
    couplings: np.ndarray, cavities: list[np.ndarray]
) -> np.ndarray:
    """Return the expected count of each label pair over the edges of one type."""
    (earlier, later), potentials = cavities, np.exp(couplings)
    normalizers = (earlier * (potentials @ later)).sum(axis=0)
    return potentials * ((earlier / normalizers) @ later.T)
