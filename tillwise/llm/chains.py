"""Batched forward-backward inference for linear-chain models."""

import numpy as np

_SEGMENT_LENGTH = 64
_TOLERANCE = 1e-6


class LinearChainPosterior:
    """Posterior of a linear-chain random field over concatenated sequences.

    ``scores[k, t]`` is the score of label ``k`` at position ``t``, ``transitions[j, k]`` is the
    score of label ``k`` following ``j``, and ``bounds`` holds the sequence offsets.
    """

    def __init__(self, scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray):
        self._potentials = np.exp(scores - scores.max(axis=0), dtype=np.float32)
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float32)
        self._breaks = np.zeros(scores.shape[1] + 1, bool)
        self._breaks[bounds] = True
        self._from_left = _forward_messages(
            self._potentials, self._moves.T, self._breaks[:-1]
        )
        backward = _forward_messages(
            self._potentials[:, ::-1], self._moves, self._breaks[:0:-1]
        )
        self._from_right = backward[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        beliefs = self._from_left * self._potentials * self._from_right
        return beliefs / beliefs.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = (self._from_left * self._potentials)[:, :-1]
        backward = (self._from_right * self._potentials)[:, 1:]
        normalizers = (self._moves.T @ forward * backward).sum(axis=0)
        return self._moves * (
            (forward * ~self._breaks[1:-1] / normalizers) @ backward.T
        )


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message into each position of each sequence.

    Iterating over a long text word by word would not vectorize. Instead, positions are split into
    segments that advance in parallel, each initialized with the preceding segment's final belief
    from the previous sweep. The effect of the initial belief decays quickly, so the beliefs
    converge after a few sweeps and the messages match those of a single sequential pass.
    """
    num_labels, length = potentials.shape
    padding = -length % _SEGMENT_LENGTH
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = (
        padded.reshape(num_labels, -1, _SEGMENT_LENGTH).transpose(2, 0, 1).copy()
    )
    reset_masks = np.pad(is_start, (0, padding)).reshape(-1, _SEGMENT_LENGTH).T.copy()
    messages = np.empty_like(step_potentials)
    initial_belief = np.full(step_potentials.shape[1:], 1 / num_labels, np.float32)
    for _ in range(step_potentials.shape[2]):
        belief = initial_belief
        for message, potential, reset_mask in zip(
            messages, step_potentials, reset_masks
        ):
            np.matmul(transitions, belief, out=message)
            np.copyto(message, 1, where=reset_mask)
            belief = message * potential
            belief /= belief.sum(axis=0)
        if np.allclose(initial_belief[:, 1:], belief[:, :-1], rtol=0, atol=_TOLERANCE):
            break
        initial_belief[:, 1:] = belief[:, :-1]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
