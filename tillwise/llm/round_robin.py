"""Deficit round-robin scheduling of token queues, with random access to any round.

In each round, every queue in turn adds its quantum to its deficit and sends as many whole tokens
as the deficit covers; the remainder carries over to its next turn (Shreedhar and Varghese,
1995). The number of tokens a queue has sent is therefore the floor of its cumulative quanta, so a
task can compute the deficits at the start of any round without replaying earlier rounds.
"""

from collections.abc import Sequence

import numpy as np

from tillwise.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    ranges,
    run_start_mask,
)

# Quanta and deficits are fixed-point integers at this scale, so their sums are exact.
UNITS_PER_TOKEN = 1 << 16


def compute_quanta(weights: np.ndarray, tokens_per_round: int) -> np.ndarray:
    """Split one round's tokens in proportion to ``weights``, in fixed-point units."""
    cumulative = np.cumsum(weights, dtype=np.float64)
    return np.diff(
        np.round(cumulative / cumulative[-1] * tokens_per_round * UNITS_PER_TOKEN),
        prepend=0,
    ).astype("i8")


class RoundRobin:
    """A schedule that interleaves queues of ``lengths`` tokens into one stream.

    Each round sends ``tokens_per_round`` tokens, split by ``shares``. When a queue is exhausted, a
    new phase redistributes its quantum among the others. Queues with a zero share are sent last.
    """

    def __init__(
        self, lengths: Sequence[int], shares: Sequence[float], tokens_per_round: int
    ):
        self._lengths = np.array(lengths, np.int64)
        start_round = 0
        credit = np.zeros_like(self._lengths)
        phases = []
        while (is_active := credit < self._lengths * UNITS_PER_TOKEN).any():
            weights = np.where(is_active, shares, 0)
            quanta = compute_quanta(
                weights if weights.any() else is_active * self._lengths,
                tokens_per_round,
            )
            phases.append((start_round, credit, quanta))
            remaining_units = (self._lengths * UNITS_PER_TOKEN - credit)[quanta > 0]
            num_rounds = (-(-remaining_units // quanta[quanta > 0])).min()
            start_round = start_round + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((start_round, credit, np.zeros_like(credit)))
        self._firsts, self._credits, self._quanta = (
            np.array(part).T for part in zip(*phases)
        )

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has sent before each of ``rounds``."""
        phase = np.searchsorted(self._firsts, rounds, "right") - 1
        phase_credit = (rounds - self._firsts[phase]) * self._quanta[queue, phase]
        return np.minimum(
            (self._credits[queue, phase] + phase_credit) // UNITS_PER_TOKEN,
            self._lengths[queue],
        )

    def round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which ``queue`` sends the token at each offset from its head."""
        required_units = (token_offsets + 1) * UNITS_PER_TOKEN
        phase = np.searchsorted(self._credits[queue], required_units) - 1
        remaining_units = required_units - self._credits[queue, phase]
        return self._firsts[phase] + (remaining_units - 1) // self._quanta[queue, phase]

    def stretches(
        self, queue: int, doc_starts: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map documents, given by their token offsets and lengths in ``queue``, onto the stream.

        Returns the document index, stream offset and length of each contiguous segment, ordered
        by document and then by token.
        """
        # Probing at a stride no longer than the shortest turn hits every turn.
        quanta = self._quanta[queue]
        stride = max(quanta[quanta > 0].min() // UNITS_PER_TOKEN, 1)
        num_probes = -(-(doc_lengths - 1) // stride) + 1
        doc_indices = parent_indices(lengths_to_bounds(num_probes))
        offsets = doc_starts[doc_indices] + np.minimum(
            ranges(0, num_probes) * stride, doc_lengths[doc_indices] - 1
        )
        rounds = self.round_of(queue, offsets)
        is_new_turn = run_start_mask(rounds, lengths_to_bounds(num_probes))
        doc_indices = doc_indices[is_new_turn]
        rounds = rounds[is_new_turn]

        starts = np.maximum(self.sent(queue, rounds), doc_starts[doc_indices])
        lengths = (
            np.minimum(
                self.sent(queue, rounds + 1), (doc_starts + doc_lengths)[doc_indices]
            )
            - starts
        )
        sent_by_others = np.zeros_like(starts)
        for other in range(len(self._lengths)):
            if other != queue:
                sent_by_others += self.sent(other, rounds + (other < queue))
        boundaries = np.flatnonzero(
            run_start_mask(doc_indices) | run_start_mask(sent_by_others)
        )
        return (
            doc_indices[boundaries],
            (starts + sent_by_others)[boundaries],
            np.add.reduceat(lengths, boundaries),
        )
