"""A pairwise conditional random field on an arbitrary graph, using loopy belief propagation.

With edges between adjacent tokens and between distant mentions of the same word, this is the
skip-chain CRF of Sutton and McCallum (2004). Multiple texts are batched into a single graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SWEEPS = 5
_LEARNING_RATE = 0.3
_MOMENTUM = 0.7
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class Graph:
    """The node features and edges of a CRF input.

    `features` has one column per node, containing the indices of its active features. `edges` has
    one (2, n_edges) array of node indices per edge type. Edges of the same type share potentials.
    """

    features: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class Crf:
    """Log potentials, indexed by (label, feature) for nodes and (type, label, label) for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        *,
        n_features: int,
        n_labels: int,
        epochs: int,
    ) -> Crf:
        """Maximize the likelihood of `labels` with Adam, using beliefs as approximate marginals."""
        edge_shape = (len(graph.edges), n_labels, n_labels)
        crf = cls(np.zeros((n_labels, n_features)), np.zeros(edge_shape))
        weights = (crf.node_weights, crf.edge_weights)
        adam_state = [
            np.stack((np.zeros_like(param), np.ones_like(param))) for param in weights
        ]
        one_hot_labels = np.eye(n_labels)[:, labels]
        for learning_rate in np.linspace(_LEARNING_RATE, 0, epochs, endpoint=False):
            for param, moments, gradient in zip(
                weights, adam_state, crf._gradients(graph, one_hot_labels)
            ):
                gradient = gradient - _WEIGHT_DECAY * param
                moments += (1 - _MOMENTUM) * (
                    np.stack((gradient, gradient**2)) - moments
                )
                param += learning_rate * moments[0] / np.sqrt(moments[1] + 1)
        return crf

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label (row) at each node. Exact on shallow trees."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the node log beliefs and each edge's final log messages to its two endpoints."""
        unary_scores = sum(self.node_weights[:, feature] for feature in graph.features)
        messages = [
            np.zeros((2, len(unary_scores), endpoints.shape[1]))
            for endpoints in graph.edges
        ]
        beliefs = unary_scores.copy()
        for _ in range(_SWEEPS):
            for endpoints, edge_messages, potentials in zip(
                graph.edges, messages, np.exp(self.edge_weights)
            ):
                for dst, transition in ((1, potentials.T), (0, potentials)):
                    source_beliefs = _softmax(
                        beliefs[:, endpoints[1 - dst]] - edge_messages[1 - dst]
                    )
                    message = np.log(transition @ source_beliefs)
                    for belief, delta in zip(beliefs, message - edge_messages[dst]):
                        np.add.at(belief, endpoints[dst], delta)
                    edge_messages[dst] = message
        return beliefs, messages

    def _gradients(
        self, graph: Graph, one_hot_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed minus expected counts for each feature and label pair."""
        beliefs, messages = self._propagate(graph)
        node_grad = np.zeros_like(self.node_weights)
        edge_grad = np.zeros_like(self.edge_weights)
        for row, residual in zip(node_grad, one_hot_labels - _softmax(beliefs)):
            row += sum(
                np.bincount(feature, residual, len(row)) for feature in graph.features
            )
        for edge_type, (endpoints, edge_messages) in enumerate(
            zip(graph.edges, messages)
        ):
            left, right = (
                _softmax(beliefs[:, endpoints[side]] - edge_messages[side])
                for side in (0, 1)
            )
            potentials = np.exp(self.edge_weights[edge_type])
            expected = potentials * (
                left / (left * (potentials @ right)).sum(axis=0) @ right.T
            )
            edge_grad[edge_type] = (
                one_hot_labels[:, endpoints[0]] @ one_hot_labels[:, endpoints[1]].T
                - expected
            )
        return node_grad, edge_grad


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=0))
    return weights / weights.sum(axis=0)
