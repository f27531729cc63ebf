"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer, followed by a hierarchical softmax: the path from
the root to token ``t`` is given by the digits of ``t`` in base ``branching``. The probabilities
are exact and sum to 1, and need only a few small softmaxes instead of one over the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import ranges

_SCORING_BATCH = 8192


@dataclass(frozen=True)
class Architecture:
    """Network sizes: ``reach`` context tokens per side, a vocabulary of ``branching ** depth``."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 15
    branching: int = 8
    depth: int = 3

    def __post_init__(self):
        if not 4 <= self.tokens < 1 << 16:
            raise ValueError("A network must know from 4 to 65,535 tokens")

    @property
    def tokens(self) -> int:
        return self.branching**self.depth

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Weight shapes of the embeddings (with a padding row), hidden layer and softmax levels."""
        node_shape = (self.branching, self.hidden + 1)
        return [
            (self.tokens + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            *((self.branching**level, *node_shape) for level in range(self.depth)),
        ]


class WindowNetwork:
    """Stores all parameters in the flat vector ``weights``, so replicas are easy to average."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.shape = architecture
        self.weights = weights.astype(np.float32)

    @classmethod
    def untrained(
        cls, architecture: Architecture, token_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the unigram distribution of ``token_counts``."""
        network = cls(
            architecture, np.zeros(sum(np.prod(shape) for shape in architecture.shapes))
        )
        embeddings, hidden_weights, *level_weights = network._parts(network.weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        for node_weights in level_weights:
            branch_counts = (
                (token_counts + 0.5)
                .reshape(len(node_weights), architecture.branching, -1)
                .sum(axis=2)
            )
            node_weights[:, :, -1] = np.log(
                branch_counts / branch_counts.sum(axis=1, keepdims=True)
            )
        return network

    def log_probabilities(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token when only that token is masked."""
        padded_tokens, positions = self.lay_out(tokens, bounds)
        log_probs = np.empty(len(tokens), np.float32)
        for start in range(0, len(tokens), _SCORING_BATCH):
            batch = start + np.argsort(
                tokens[start : start + _SCORING_BATCH], kind="stable"
            )
            hidden = self._hidden(padded_tokens, positions[batch])[2]
            probs = np.ones(len(batch))
            for _, scores, target_indices in self._levels(hidden, tokens[batch]):
                probs *= scores.take(target_indices) / scores.sum(axis=0)
            log_probs[batch] = np.log(probs)
        return log_probs

    def train(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        batch_size: int,
        learning_rate: float,
        seed: int,
    ) -> None:
        """Run one epoch of mini-batch RMSProp, masking every token once in random order."""
        padded_tokens, positions = self.lay_out(tokens, bounds)
        np.random.default_rng(seed).shuffle(positions)
        mean_squared_grad = np.zeros_like(self.weights)
        batches = np.array_split(positions, max(len(positions) // batch_size, 1))
        for step, batch in enumerate(batches, start=1):
            gradient = self.gradient(padded_tokens, batch)
            mean_squared_grad += (gradient**2 - mean_squared_grad) / min(step, 100)
            # An epsilon of 1 damps updates to weights affected by only a few tokens in a batch.
            self.weights -= learning_rate * gradient / (np.sqrt(mean_squared_grad) + 1)

    def lay_out(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts concatenated with padding around each, and their token positions."""
        text_starts = bounds + self.shape.reach * np.arange(1, len(bounds) + 1)
        positions = ranges(text_starts[:-1], np.diff(bounds))
        padded_tokens = np.full(text_starts[-1], self.shape.tokens, np.uint16)
        padded_tokens[positions] = tokens
        return padded_tokens, positions

    def gradient(self, padded_tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood of tokens at ``positions``."""
        positions = positions[np.argsort(padded_tokens[positions], kind="stable")]
        context_tokens, inputs, hidden = self._hidden(padded_tokens, positions)
        _, hidden_weights, *level_weights = self._parts(self.weights)
        gradient = np.zeros_like(self.weights)
        grad_embeddings, grad_hidden_weights, *grad_levels = self._parts(gradient)

        grad_hidden = np.zeros_like(hidden)
        level_grad_hidden = np.empty_like(hidden)
        outputs = self._levels(hidden, padded_tokens[positions])
        for node_weights, grad_nodes, (node_slices, errors, target_indices) in zip(
            level_weights, grad_levels, outputs
        ):
            errors *= 1 / errors.sum(axis=0)
            errors.ravel()[target_indices] -= 1
            for node, columns in node_slices:
                np.matmul(
                    errors[:, columns], hidden[:, columns].T, out=grad_nodes[node]
                )
                np.matmul(
                    node_weights[node].T,
                    errors[:, columns],
                    out=level_grad_hidden[:, columns],
                )
            grad_hidden += level_grad_hidden

        grad_hidden = grad_hidden[:-1] * (np.abs(hidden[:-1]) < 1)
        np.matmul(grad_hidden, inputs, out=grad_hidden_weights)
        grad_inputs = (hidden_weights.T @ grad_hidden).reshape(
            len(context_tokens), -1, len(positions)
        )
        for tokens, grad_by_dimension in zip(context_tokens, grad_inputs):
            for column, values in zip(grad_embeddings.T, grad_by_dimension):
                column += np.bincount(tokens, values, len(column))
        return gradient

    def _parts(self, vector: np.ndarray) -> list[np.ndarray]:
        shapes = self.shape.shapes
        parts = np.split(vector, np.cumsum([np.prod(shape) for shape in shapes[:-1]]))
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def _hidden(
        self, padded_tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the context tokens, their embeddings, and hidden activations with a bias row."""
        embeddings, hidden_weights, *_ = self._parts(self.weights)
        offsets = [
            offset
            for offset in range(-self.shape.reach, self.shape.reach + 1)
            if offset
        ]
        context_tokens = padded_tokens.take(
            positions + np.array(offsets)[:, None]
        ).astype(np.int64)
        inputs = embeddings.take(context_tokens.T, axis=0).reshape(len(positions), -1)
        hidden = np.ones((self.shape.hidden + 1, len(positions)), np.float32)
        np.matmul(hidden_weights, inputs.T, out=hidden[:-1])
        return context_tokens, inputs, hidden.clip(-1, 1, out=hidden)

    def _levels(self, hidden: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Yield each level's column slices by node, unnormalized probabilities and target indices.

        ``targets`` must be sorted in ascending order, so those under one node are contiguous.
        """
        branching = self.shape.branching
        targets = targets.astype(np.int64)
        for node_weights in self._parts(self.weights)[2:]:
            tokens_per_node = self.shape.tokens // len(node_weights)
            bounds = np.searchsorted(
                targets, tokens_per_node * np.arange(len(node_weights) + 1)
            ).tolist()
            node_slices = [
                (node, slice(start, end))
                for node, (start, end) in enumerate(zip(bounds, bounds[1:]))
                if start < end
            ]
            scores = np.empty((branching, len(targets)), np.float32)
            for node, columns in node_slices:
                np.matmul(
                    node_weights[node], hidden[:, columns], out=scores[:, columns]
                )
            scores -= scores.max(axis=0)
            branches = (
                np.arange(self.shape.tokens) * branching // tokens_per_node % branching
            )[targets]
            yield node_slices, np.exp(scores, out=scores), branches * len(
                targets
            ) + np.arange(len(targets))
